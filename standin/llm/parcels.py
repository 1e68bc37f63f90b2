"""Packed shuffles of numpy records, and duplicate key detection built on top of them.

A corpus has nearly as many fingerprints as words, so shuffling them as individual Spark rows would cost
more than shuffling the corpus. Instead, each task packs all its records for a bucket into one binary row,
and Spark groups those rows. When there are too many buckets for packing to pay off, records are routed
through intermediate (relay) buckets, as in a butterfly network.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_strings,
    mix64,
    find_run_offsets,
    sum_runs,
)
from standin.llm.execution import (
    Columns,
    iter_blocks,
    compute_bucket_count,
    map_batches,
    map_groups,
)

RECORDS_PER_BUCKET = 2**19
FAN_OUT = 2**14
HOT_KEY_THRESHOLD = 8

PACKED_RECORDS_SCHEMA = "bucket long, records binary"

SkewHandler = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]
"""Rewrites a relay's records and target buckets. Each target must stay in its aligned bucket range of the given size."""

_ENTRY_DTYPE = np.dtype(
    [
        ("key", "u4"),
        ("owner", "i8"),
        ("tag", "i4"),
        ("weight", "u2"),
        ("is_primary", "?"),
    ]
)
_MATCH_DTYPE = np.dtype(
    [("owner", "i8"), ("tags", "i4"), ("primaries", "i4"), ("secondaries", "i4")]
)


def pack_records(records: np.ndarray, hashes: np.ndarray, num_buckets: int) -> Columns:
    """Partition records by their 64-bit hashes into one ``PACKED_RECORDS_SCHEMA`` row per non-empty bucket."""
    bucket_ids = (hashes.view(np.uint64) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = find_run_offsets(bucket_ids[order])
    data = records.take(order).view(np.uint8)
    return {
        "bucket": bucket_ids[order[offsets[:-1]]],
        "records": to_binary_array(data, offsets * records.itemsize),
    }


def unpack_records(group: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack ``PACKED_RECORDS_SCHEMA`` rows into a structured array."""
    return flatten_strings(group["records"].combine_chunks())[0].view(dtype)


def build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns. The first column must be an array; the rest may be scalars."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


@dataclass(frozen=True)
class MultiHopShuffle:
    """Routes records to ``radix ** hops`` buckets. Each hop is a shuffle that resolves one digit of the bucket id.

    The unresolved digits of a relay's id come from the sender's id. There are therefore as many relays
    as buckets, and each receives and sends about ``radix`` packed rows, regardless of corpus size.
    """

    radix: int
    hops: int

    @classmethod
    def to(cls, min_buckets: int) -> MultiHopShuffle:
        """Plan the fewest hops that reach at least ``min_buckets`` buckets with a fan-out of at most ``FAN_OUT``."""
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= min_buckets)
        return cls(
            next(radix for radix in count(1) if radix**hops >= min_buckets), hops
        )

    @property
    def buckets(self) -> int:
        """The number of target buckets."""
        return self.radix**self.hops

    def send(self, records: np.ndarray, hashes: np.ndarray, sender_id: int) -> Columns:
        """Pack records for the first hop. Sender ids should be distinct, and stable across task retries."""
        return self._hop(
            records,
            hashes.view(np.uint64) % np.uint64(self.buckets),
            sender_id,
            self.buckets // self.radix,
        )

    def delivered(
        self,
        packed_df: DataFrame,
        dtype: np.dtype,
        skew_handler: SkewHandler | None = None,
    ) -> DataFrame:
        """Run the remaining hops, so that each row's ``bucket`` is the target bucket of its records."""
        for hops_left in reversed(range(self.hops - 1)):
            packed_df = map_groups(
                packed_df,
                "bucket",
                partial(self._relay, dtype, self.radix**hops_left, skew_handler),
                PACKED_RECORDS_SCHEMA,
            )
        return packed_df

    def _relay(
        self,
        dtype: np.dtype,
        stride: int,
        skew_handler: SkewHandler | None,
        group: pa.Table,
    ) -> Columns:
        routed = unpack_records(group, _make_routed_dtype(dtype))
        records = routed["record"]
        targets = routed["goal"].astype(np.uint64)
        if skew_handler:
            records, targets = skew_handler(records, targets, stride * self.radix)
        return self._hop(records, targets, group["bucket"][0].as_py(), stride)

    def _hop(
        self, records: np.ndarray, targets: np.ndarray, sender_id: int, stride: int
    ) -> Columns:
        if stride == 1:
            return pack_records(records, targets, self.buckets)
        relay_ids = (
            targets - targets % np.uint64(stride) + np.uint64(sender_id % stride)
        )
        return pack_records(
            build_records(_make_routed_dtype(records.dtype), records, targets),
            relay_ids,
            self.buckets,
        )


def find_repeated_keys(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
    expected_keys: int,
) -> DataFrame:
    """Find each owner's keys that also occur elsewhere. A few false positives are possible, false negatives are not.

    A primary key is reported if any other entry has it, a secondary key only if a primary entry
    has it. Identical entries count as one.

    A key that occurs more than ``HOT_KEY_THRESHOLD`` times within a task is hot and known to repeat.
    One entry is kept as its representative and the rest are salted; their counts are estimates. Relays
    do the same. A key therefore adds at most about ``HOT_KEY_THRESHOLD * FAN_OUT`` entries of skew to
    its bucket, regardless of corpus size.

    Args:
        rows: DataFrame with a ``text`` column.
        extract_keys: Returns a block's entries as four arrays: the key (a 64-bit hash); the owner (a
            64-bit hash); a 32-bit tag that identifies the entry within its owner; and whether it is primary.
        expected_keys: Estimated total number of entries.

    Returns:
        ``owner``, its reported ``tags`` in ascending order, and for each tag the number of other
        ``primaries`` and ``secondaries`` with that key.
    """
    shuffle = MultiHopShuffle.to(
        compute_bucket_count(rows.sparkSession, expected_keys, RECORDS_PER_BUCKET)
    )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        [first_sender_id] = mix64(
            np.array([TaskContext.get().partitionId()], np.int64)
        ).tolist()
        for sender_id, entries in enumerate(
            _coalesce_batches(map(extract_keys, iter_blocks(batches))), first_sender_id
        ):
            yield shuffle.send(*_salt_hot_keys(*entries), sender_id)

    def match_bucket(group: pa.Table) -> Columns:
        matches = _find_key_matches(
            unpack_records(group, _ENTRY_DTYPE), shuffle.buckets
        )
        return shuffle.send(
            matches, matches["owner"].copy(), group["bucket"][0].as_py()
        )

    # Hot key detection depends on how rows are batched, so sort to ensure a retried task produces the same output.
    sorted_df = rows.sortWithinPartitions(F.xxhash64(*rows.columns))
    entries_df = shuffle.delivered(
        map_batches(sorted_df, pack_entries, PACKED_RECORDS_SCHEMA),
        _ENTRY_DTYPE,
        _redistribute_hot_keys,
    )
    matches_df = shuffle.delivered(
        map_groups(entries_df, "bucket", match_bucket, PACKED_RECORDS_SCHEMA),
        _MATCH_DTYPE,
    )
    schema = "owner long, tags array<int>, primaries array<int>, secondaries array<int>"
    return map_groups(matches_df, "bucket", _group_matches_by_owner, schema)


def _make_routed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([("record", dtype), ("goal", "u4")])


def _coalesce_batches(
    batches: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate small column batches until they are large enough to pack efficiently."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(columns[0]) for columns in buffer) >= RECORDS_PER_BUCKET:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _deduplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct entries sorted by key, and their original indices. Each keeps its duplicates' max weight."""
    entry_hashes = mix64(entries["owner"] + entries["tag"])
    order = np.argsort(
        entries["key"].astype(np.uint64) << np.uint64(32)
        | entry_hashes >> np.uint64(32)
    )
    entries = entries.take(order)
    run_starts = find_run_offsets(entries["key"], entries["owner"], entries["tag"])[:-1]
    distinct = entries.take(run_starts)
    distinct["weight"] = np.maximum.reduceat(entries["weight"], run_starts)
    return distinct, order[run_starts]


def _salt_hot_keys(
    keys: np.ndarray, owners: np.ndarray, tags: np.ndarray, is_primary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return deduplicated entries and their partitioning hashes, salted for hot keys.

    Entries store only the upper 32 bits of a key, which distinguish keys well enough within a bucket.
    """
    entries, order = _deduplicate_entries(
        build_records(_ENTRY_DTYPE, keys >> np.uint64(32), owners, tags, 1, is_primary)
    )
    keys = keys[order]
    offsets = find_run_offsets(keys)
    sizes = np.diff(offsets)
    is_hot = np.repeat(sizes > HOT_KEY_THRESHOLD, sizes)
    entries["weight"][is_hot] = np.minimum(np.repeat(sizes, sizes)[is_hot], 2**16 - 1)
    is_hot[offsets[:-1]] = False
    keys[is_hot] ^= mix64(entries["owner"][is_hot] + entries["tag"][is_hot])
    return entries, keys


def _redistribute_hot_keys(
    entries: np.ndarray, targets: np.ndarray, range_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Salt keys that only become hot at a relay because each task held just a few entries. A ``SkewHandler``."""
    order = np.lexsort(
        [entries["weight"], entries["tag"], entries["owner"], targets, entries["key"]]
    )
    entries = entries.take(order)
    targets = targets[order]
    max_weight_indices = (
        find_run_offsets(entries["key"], targets, entries["owner"], entries["tag"])[1:]
        - 1
    )
    entries = entries.take(max_weight_indices)
    targets = targets[max_weight_indices]

    offsets = find_run_offsets(entries["key"], targets)
    sizes = np.diff(offsets)
    weights = sum_runs(entries["weight"].astype(np.int64), offsets)
    is_hot = np.repeat(sizes > HOT_KEY_THRESHOLD, sizes)
    entries["weight"][is_hot] = np.minimum(np.repeat(weights, sizes)[is_hot], 2**16 - 1)
    is_hot[offsets[:-1]] = False
    salted = (
        targets
        - targets % np.uint64(range_size)
        + mix64(entries["owner"] + entries["tag"] + range_size) % np.uint64(range_size)
    )
    return entries, np.where(is_hot, salted, targets)


def _find_key_matches(entries: np.ndarray, num_buckets: int) -> np.ndarray:
    entries, _ = _deduplicate_entries(entries)
    offsets = find_run_offsets(entries["key"])
    sizes = np.diff(offsets)
    entries = entries[np.repeat(sizes > 1, sizes) | (entries["weight"] > 1)]

    # A hot key counts as both primary and secondary, and its count is estimated as if it were equally hot in every task.
    offsets = find_run_offsets(entries["key"])
    is_hot = entries["weight"] > 1
    is_primary = entries["is_primary"]
    weights = entries["weight"].astype(np.int64)
    match_counts = []
    for own_weights in (
        weights * (is_primary | is_hot),
        weights * (~is_primary | is_hot),
    ):
        counts = (
            np.repeat(sum_runs(own_weights, offsets), np.diff(offsets)) - own_weights
        )
        match_counts.append(
            np.minimum(np.where(is_hot, weights * num_buckets, counts), 2**31 - 1)
        )
    matches = build_records(
        _MATCH_DTYPE, entries["owner"], entries["tag"], *match_counts
    )
    return matches[(match_counts[0] > 0) | is_primary & (match_counts[1] > 0)]


def _group_matches_by_owner(group: pa.Table) -> Columns:
    matches = unpack_records(group, _MATCH_DTYPE)
    matches = matches.take(np.lexsort([matches["tags"], matches["owner"]]))
    offsets = find_run_offsets(matches["owner"])
    list_columns = {
        name: to_list_array(matches[name].copy(), offsets)
        for name in _MATCH_DTYPE.names[1:]
    }
    return {"owner": matches["owner"][offsets[:-1]], **list_columns}
