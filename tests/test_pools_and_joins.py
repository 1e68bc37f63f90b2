"""Key pools and the skew-safe lookup join, below and above their broadcast thresholds."""

import pytest

from standin import KeyPool
from standin.functions.draws import RandomStream
from standin.operators import joins, pools
from standin.session import create_local_df
from tests.support import assert_proportions, get_physical_plan, rows_of


def test_pool_assigns_contiguous_ordinals_to_distinct_valid_keys(spark):
    df1 = create_local_df(
        spark,
        [(1, "a"), (1, "a"), (1, "A"), (None, "b"), (2, ""), (2**40, " ")],
        "x long, y string",
    )
    df2 = create_local_df(
        spark, [(1, "a"), (-7, "z"), (3, None)], "other int, names string"
    )
    pool = KeyPool.of(df1, df2)
    ordinals, *key_columns = zip(*rows_of(pool.keys))
    assert (pool.size, ordinals) == (4, (0, 1, 2, 3))
    assert set(zip(*key_columns)) == {(1, "a"), (1, "A"), (2**40, " "), (-7, "z")}


def test_ordinals_are_independent_of_partitioning_and_duplicates(spark):
    keys_df = spark.range(20_000).selectExpr("id * id AS key")
    indexed_keys = rows_of(KeyPool.of(keys_df).keys)
    assert [ordinal for ordinal, _ in indexed_keys] == list(range(20_000))
    assert (
        rows_of(KeyPool.of(keys_df.repartition(3), keys_df.filter("key < 99")).keys)
        == indexed_keys
    )


def test_rejects_empty_pool(spark):
    with pytest.raises(ValueError, match="empty"):
        KeyPool.of(create_local_df(spark, zip([None, ""]), "key string"))


def test_large_pool_samples_the_same_keys_without_broadcasting(
    spark, monkeypatch, without_automatic_broadcasts
):
    pool = KeyPool.of(spark.range(0, 500, 5))
    random_stream = RandomStream("d", "id")
    broadcast_df = pool.draw(spark.range(5000), random_stream, ["key"])
    monkeypatch.setattr(pools, "BROADCAST_BYTES", pool.byte_size - 1)
    shuffled_df = pool.draw(spark.range(5000), random_stream, ["key"])
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert "SinglePartition" not in get_physical_plan(shuffled_df)
    assert rows_of(shuffled_df) == rows_of(broadcast_df)
    assert_proportions([key for _, key in rows_of(shuffled_df)], range(0, 500, 5))


def test_lookup_join_matches_left_join_with_hot_null_and_missing_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS a", "id % 2 AS b", "id"
    )
    lookup_df = spark.range(60).selectExpr(
        "id div 2 AS a", "id % 2 AS b", "id AS found"
    )
    expected = rows_of(df.join(lookup_df, ["a", "b"], "left"))
    for lookup_count in (60, joins.BROADCAST_BYTES):
        assert (
            rows_of(joins.lookup_join(df, lookup_df, ["a", "b"], lookup_count))
            == expected
        )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    salted_df = joins.lookup_join(
        df.selectExpr("int(a)", "b", "id"), lookup_df, ["a", "b"], 60
    )
    assert rows_of(salted_df) == expected and "salt_" in get_physical_plan(salted_df)


def test_broadcast_threshold_accounts_for_row_width(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    wide_df = spark.range(20).selectExpr("id", "repeat('x', 1000) AS text")
    assert joins.fits_broadcast(wide_df.select("id"), 20) and joins.fits_broadcast(
        wide_df, 5
    )
    assert not joins.fits_broadcast(wide_df, 20) and not joins.fits_broadcast(
        wide_df.selectExpr("array(text)"), 20
    )
