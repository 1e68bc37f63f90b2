"""Test the multi-hop shuffle, and compare repeated-key detection with a naive count."""

from collections import Counter

import numpy as np
import pytest

from standin.llm import parcels
from standin.llm.near_duplicates import near_duplicate_groups
from standin.llm.parcels import (
    HOT_KEY_THRESHOLD,
    FAN_OUT,
    MultiHopShuffle,
    find_repeated_keys,
)
from standin.llm.repeats import remove_repeats
from standin.session import create_local_df
from tests.support import rows_of


def entries(spark, num_rows, num_partitions, key, is_primary="true"):
    columns = (
        f"xxhash64(bigint({key})) AS key",
        "xxhash64('owner', id) AS owner",
        "int(id) AS tag",
    )
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        *columns, f"{is_primary} AS is_primary", "'' AS text"
    )


def reported_tags(df, num_buckets):
    def extract_keys(batch):
        keys, *other_columns = (
            np.array(column.to_pylist()) for column in batch.columns[:4]
        )
        return keys.view(np.uint64), *other_columns

    repeated_df = find_repeated_keys(
        df, extract_keys, num_buckets * parcels.RECORDS_PER_BUCKET
    )
    return sorted(
        tag for (tags,) in rows_of(repeated_df.select("tags")) for tag in tags
    )


def test_shuffle_adds_second_hop_only_above_fan_out_limit():
    assert [MultiHopShuffle.to(num_buckets) for num_buckets in (1, 8, FAN_OUT)] == [
        MultiHopShuffle(1, 1),
        MultiHopShuffle(8, 1),
        MultiHopShuffle(FAN_OUT, 1),
    ]
    for num_buckets in (FAN_OUT + 1, 10**14 // parcels.RECORDS_PER_BUCKET):
        shuffle = MultiHopShuffle.to(num_buckets)
        assert (
            shuffle.hops == 2
            and shuffle.radix <= FAN_OUT
            and num_buckets <= shuffle.buckets < 1.02 * num_buckets
        )


@pytest.mark.parametrize("fan_out", [3, 6, 27])
def test_repeated_keys_match_naive_count_for_any_hop_count(spark, monkeypatch, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 ELSE id % 2003 END"
    )
    df = entries(spark, 3000, 8, key_expr, is_primary="id % 4 < 2")
    rows = rows_of(df.select("tag", "key", "is_primary"))
    key_counts = Counter(key for _, key, _ in rows)
    primary_entry_keys = {key for _, key, is_primary in rows if is_primary}
    assert reported_tags(df, 27) == [
        tag for tag, key, _ in rows if key_counts[key] > 1 and key in primary_entry_keys
    ]


def test_multi_hop_shuffle_spreads_skewed_key_below_per_task_hot_key_threshold(
    spark, monkeypatch
):
    captured_dfs = []
    original_map_groups = parcels.map_groups
    monkeypatch.setattr(
        parcels,
        "map_groups",
        lambda df, *args: captured_dfs.append(df) or original_map_groups(df, *args),
    )
    monkeypatch.setattr(parcels, "FAN_OUT", 6)
    assert reported_tags(
        entries(spark, 36 * HOT_KEY_THRESHOLD, 36, key="7"), 36
    ) == list(range(36 * HOT_KEY_THRESHOLD))
    for df in captured_dfs[:2]:
        bucket_sizes = Counter()
        for bucket, records in rows_of(df):
            bucket_sizes[bucket] += len(records)
        assert max(bucket_sizes.values()) < 0.4 * bucket_sizes.total()


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeats])
def test_multi_hop_results_match_single_hop(spark, monkeypatch, operator):
    def make_text(doc_id):
        return " ".join(
            [
                *(f"word{doc_id % 7}x{position}" for position in range(60)),
                f"end{doc_id % 90}",
            ]
        )

    unique_rows = [
        (200 + n, " ".join(f"only{n}x{position}" for position in range(40)))
        for n in range(20)
    ]
    docs_df = create_local_df(
        spark,
        [*((n, make_text(n)) for n in range(100)), *unique_rows, (300, None)],
        "doc_id long, text string",
    )
    single_hop_rows = rows_of(operator(docs_df))
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    assert rows_of(operator(docs_df)) == single_hop_rows
