"""Exact substring deduplication using a distributed merge sort of suffixes (after Lee et al., 2022).

Equal byte windows have their anchor at the same offset. It is therefore enough to sort the suffixes that
start at anchors, each truncated after its last window and stored with its context (the preceding bytes,
back to the start of its first window):

1. Duplicate detection on seed hashes filters out anchors whose seed occurs only once.
2. Each task sorts the suffixes of its remaining anchors and shuffles them as front-coded runs. Ranges are
   assigned by seed hash, so they are balanced and still co-locate all suffixes that can match.
   If a hot seed would overload its range, its suffixes are split into several with longer seeds.
3. Each range resolves exact duplicates and filters out suffixes with no candidate match. A loser tree
   merges the rest of its runs into a sparse suffix array and its LCP array.
4. The LCPs and contexts determine which windows are equal. All but the first occurrence are removed.

Hash collisions only add work. Removal is always decided by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm import sorted_runs
from standin.llm.anchors import Anchors, find_anchors
from standin.llm.arrays import (
    to_binary_array,
    to_list_array,
    first_occurrence_indices,
    flatten_strings,
    flatten_lists,
    hash_byte_windows,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    factorize_pairs,
    concat_ranges,
    find_run_offsets,
    sum_runs,
    gather_byte_slices,
)
from standin.llm.execution import (
    Columns,
    iter_blocks,
    compute_bucket_count,
    map_batches,
    map_blocks,
    map_groups,
)
from standin.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    pack_records,
    build_records,
    find_repeated_keys,
    unpack_records,
)

SUFFIXES_PER_RANGE = 2**18
SUFFIXES_PER_SORT = 2**17

# A seed is hot if a 1-in-N sample of distinct texts suggests it fills a quarter of a range. The hottest are broadcast.
HOT_SEED_SAMPLE = 64
HOT_SEED_THRESHOLD = SUFFIXES_PER_RANGE // (4 * HOT_SEED_SAMPLE)
MAX_HOT_SEEDS = 2**18
SPLIT_FACTOR = 5

_SUFFIX_DTYPE = np.dtype(
    [
        ("length", "i4"),
        ("reach", "i4"),
        ("place", "i4"),
        ("rank", "i8"),
        ("owner", "i8"),
    ]
)
_SPAN_DTYPE = np.dtype(
    [("owner", "i8"), ("rank", "i8"), ("start", "i4"), ("end", "i4")]
)

_RUNS_SCHEMA = "range long, lcps binary, tails binary, suffixes binary, contexts binary, spans binary"
_SPANS_SCHEMA = "owner long, span_rank long, starts array<int>, ends array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Substrings never
    cross documents, may overlap, and are matched against the original input. A null text is treated as
    empty. Null ids sort last; different texts with the same id are ordered by hash. Rows with the same
    id and text count as one document, and each receives its result. Other columns are ignored.

    Returns:
        One row per input row with ``doc_id``; ``n_bytes``; ``n_removed``; ``spans``, the ``start`` and
        exclusive ``end`` of each maximal removed run; and ``kept``, the remaining bytes. A span can end
        inside a multi-byte character.
    """
    if window < 1:
        raise ValueError("window must be positive")
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rank = F.coalesce(doc_id, F.lit(2**63 - 1))
    # Both joins below read the same columns and use the same join key, so the texts are shuffled only once.
    input_df = docs.select(doc_id, rank, F.xxhash64(rank, text), text).toDF(
        "doc_id", "rank", "owner", "text"
    )
    expected_anchors = (
        3 * (input_df.agg(F.sum(F.length("text"))).first()[0] or 0) // (window + 2)
    )
    num_ranges = compute_bucket_count(
        docs.sparkSession, expected_anchors, SUFFIXES_PER_RANGE
    )
    hot_seeds = docs.sparkSession.sparkContext.broadcast(_hot_seeds(input_df, window))

    def extract_seeds(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        data, bounds = flatten_strings(block["text"])
        anchors = find_anchors(data, bounds, window)
        owners = block["owner"].to_numpy()[anchors.texts]
        return (
            anchors.seeds,
            owners,
            anchors.places - bounds[anchors.texts],
            np.ones(len(owners), bool),
        )

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sorter = _RunSorter(window, hot_seeds.value, num_ranges)
        for block in iter_blocks(batches):
            yield from sorter.add(block)
        yield from sorter.flush()

    def merge_range(runs: pa.Table) -> Columns:
        spans = _merge_overlapping_spans(_find_repeated_spans(runs, window))
        return pack_records(spans, spans["owner"].copy(), num_ranges)

    repeated_df = find_repeated_keys(
        input_df.select("owner", "text"), extract_seeds, expected_anchors
    ).select("owner", "tags")
    # Runs depend on how rows are batched, so sort to ensure a retried task produces the same runs.
    candidates_df = input_df.join(
        repeated_df.hint("shuffle_hash"), "owner"
    ).sortWithinPartitions("owner", "rank")
    runs_df = map_batches(candidates_df, sort_partition, _RUNS_SCHEMA)
    spans_df = map_groups(
        map_groups(runs_df, "range", merge_range, PACKED_RECORDS_SCHEMA),
        "bucket",
        _group_spans_by_document,
        _SPANS_SCHEMA,
    )
    spans_df = spans_df.withColumnRenamed("owner", "span_owner").hint("shuffle_hash")
    # Use between() because an equality would make rank part of the join key.
    join_condition = (F.col("owner") == F.col("span_owner")) & F.col("rank").between(
        F.col("span_rank"), F.col("span_rank")
    )
    return map_blocks(
        input_df.join(spans_df, join_condition, "left"), _cut, _RESULT_SCHEMA
    )


def _iter_split_strides(window: int) -> Iterator[int]:
    """Yield the stride of each successive split, which is the maximum number of windows per resulting suffix."""
    while window > 1:
        window = -(-window // SPLIT_FACTOR)
        yield window


def _hot_seeds(df: DataFrame, window: int) -> np.ndarray:
    """Find seeds of any length whose suffixes would overload a range. The result affects only load balancing."""
    sample_df = (
        df.select("text")
        .where(F.pmod(F.xxhash64("text"), F.lit(HOT_SEED_SAMPLE)) == 0)
        .distinct()
    )
    sample_df = sample_df.withColumns({"rank": F.lit(0), "owner": F.xxhash64("text")})

    def find_hot_after_split(known_hot_seeds: np.ndarray) -> np.ndarray:
        def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in iter_blocks(batches):
                for suffixes in _extract_suffixes(
                    block, find_anchors(*flatten_strings(block["text"]), window), window
                ):
                    for _, records, hashes in _split_hot_suffixes(
                        suffixes,
                        known_hot_seeds,
                        window,
                        list(_iter_split_strides(window)),
                    ):
                        yield {
                            "seed": hashes[
                                find_run_offsets(hashes, records["owner"])[:-1]
                            ].view(np.int64)
                        }

        counts_df = (
            map_batches(sample_df, extract_seeds, "seed long").groupBy("seed").count()
        )
        hottest_df = (
            counts_df.where(F.col("count") >= HOT_SEED_THRESHOLD)
            .orderBy(F.desc("count"), "seed")
            .limit(MAX_HOT_SEEDS)
        )
        return np.array([row.seed for row in hottest_df.collect()], np.int64).view(
            np.uint64
        )

    hot_seeds = np.zeros(0, np.uint64)
    for _ in _iter_split_strides(window):
        if not len(found := find_hot_after_split(hot_seeds)):
            break
        hot_seeds = np.union1d(hot_seeds, found)
    return hot_seeds


class _SuffixBatch(NamedTuple):
    """A batch of *passages* (context plus truncated suffix) with their ``_SUFFIX_DTYPE`` records and seed hashes."""

    passages: pa.Array
    records: np.ndarray
    hashes: np.ndarray

    def take(self, indices: np.ndarray) -> _SuffixBatch:
        return _SuffixBatch(*(column.take(indices) for column in self))

    @classmethod
    def joined(cls, batches: list[_SuffixBatch]) -> _SuffixBatch:
        passages, records, hashes = zip(*batches)
        return cls(
            pa.concat_arrays(passages), np.concatenate(records), np.concatenate(hashes)
        )


def _extract_suffixes(
    block: pa.RecordBatch, anchors: Anchors, window: int
) -> Iterator[_SuffixBatch]:
    """Yield the suffixes at the given anchors of a block, in batches of at most ``SUFFIXES_PER_SORT``."""
    data, bounds = flatten_strings(block["text"])
    for start in range(0, len(anchors.places), SUFFIXES_PER_SORT):
        doc_indices, positions, seeds, first_starts, last_starts = (
            column[start : start + SUFFIXES_PER_SORT] for column in anchors
        )
        ends = last_starts + window
        location_columns = [
            positions - bounds[doc_indices],
            block["rank"].to_numpy()[doc_indices],
            block["owner"].to_numpy()[doc_indices],
        ]
        records = build_records(
            _SUFFIX_DTYPE, ends - positions, positions - first_starts, *location_columns
        )
        yield _SuffixBatch(
            gather_byte_slices(data, first_starts, ends - first_starts), records, seeds
        )


def _extend_seeds(
    passages: pa.Array, records: np.ndarray, window: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Compute longer seeds by grouping each suffix's windows by how many whole strides before the anchor they start.

    A group's seed is the bytes covered by every window of a full group. Equal windows start at the same
    distance before their anchors, so they share this seed too.

    Returns:
        For each group, its suffix index, the distance from its seed's start to the anchor, and a hash of both
        seed and distance.
    """
    (data, offsets), context_lengths, seed_length = (
        flatten_strings(passages),
        records["reach"],
        window - stride + 1,
    )
    first_groups = (window - records["length"]) // stride
    group_counts = context_lengths // stride - first_groups + 1
    suffix_indices = counts_to_run_ids(group_counts)
    distances = concat_ranges(first_groups, group_counts) * stride
    return (
        suffix_indices,
        distances,
        hash_byte_windows(
            data,
            (offsets[:-1] + context_lengths)[suffix_indices] - distances,
            seed_length,
        )
        ^ mix64(distances),
    )


def _split_suffixes(suffixes: _SuffixBatch, window: int, stride: int) -> _SuffixBatch:
    """Split suffixes into ones that cover the same windows but start at the seeds from ``_extend_seeds``."""
    suffix_indices, distances, hashes = _extend_seeds(
        suffixes.passages, suffixes.records, window, stride
    )
    (data, offsets), parents = flatten_strings(
        suffixes.passages
    ), suffixes.records.take(suffix_indices)
    context_lengths = np.minimum(parents["reach"] - distances, stride - 1)
    lengths = np.minimum(parents["length"] + distances, window)
    passages = gather_byte_slices(
        data,
        offsets[suffix_indices] + parents["reach"] - distances - context_lengths,
        context_lengths + lengths,
    )
    records = build_records(
        _SUFFIX_DTYPE,
        lengths,
        context_lengths,
        parents["place"] - distances,
        parents["rank"],
        parents["owner"],
    )
    return _SuffixBatch(passages, records, hashes)


def _split_hot_suffixes(
    suffixes: _SuffixBatch, hot_seeds: np.ndarray, window: int, strides: list[int]
) -> Iterator[_SuffixBatch]:
    """Yield batches of suffixes, recursively splitting each suffix by successive strides while its seed is hot."""
    is_hot = np.isin(suffixes.hashes, hot_seeds)
    if not strides or not is_hot.any():
        yield suffixes
        return
    yield suffixes.take(np.flatnonzero(~is_hot))
    hot_indices = np.flatnonzero(is_hot)
    batch_size = -(-SUFFIXES_PER_SORT // SPLIT_FACTOR)
    for start in range(0, len(hot_indices), batch_size):
        split_batch = _split_suffixes(
            suffixes.take(hot_indices[start : start + batch_size]), window, strides[0]
        )
        yield from _split_hot_suffixes(split_batch, hot_seeds, window, strides[1:])


class _RunSorter:
    """Buffers a task's suffixes and flushes them as one sorted run per range whenever the buffer is full."""

    def __init__(self, window: int, hot_seeds: np.ndarray, num_ranges: int):
        self._window = window
        self._hot_seeds = hot_seeds
        self._ranges = np.uint64(num_ranges)
        self._held: list[_SuffixBatch] = []
        self._count = 0

    def add(self, block: pa.RecordBatch) -> Iterator[Columns]:
        """Buffer the suffixes at the anchor positions listed in the block's ``tags``, yielding any flushed runs."""
        data, bounds = flatten_strings(block["text"])
        positions, offsets = flatten_lists(block["tags"])
        is_candidate = np.zeros(len(data), bool)
        anchors = find_anchors(data, bounds, self._window)
        is_candidate[positions + bounds[counts_to_run_ids(np.diff(offsets))]] = True
        for suffixes in _extract_suffixes(
            block, anchors.take(is_candidate[anchors.places]), self._window
        ):
            for batch in _split_hot_suffixes(
                suffixes,
                self._hot_seeds,
                self._window,
                list(_iter_split_strides(self._window)),
            ):
                self._held.append(batch)
                self._count += len(batch.records)
                if self._count >= SUFFIXES_PER_SORT:
                    yield from self.flush()

    def flush(self) -> Iterator[Columns]:
        """Yield all buffered suffixes as sorted runs and clear the buffer."""
        if self._count:
            suffixes, spans = _deduplicate_suffixes(_SuffixBatch.joined(self._held))
            self._held, self._count = [], 0
            yield self._runs(suffixes, spans)

    def _runs(self, suffixes: _SuffixBatch, spans: np.ndarray) -> Columns:
        """Build one front-coded run per range. Spans found so far are sent in the same rows, partitioned by owner."""
        contexts, strings = _split_passages(suffixes.passages, suffixes.records)
        sort_keys = pa.record_batch(
            {"range": suffixes.hashes % self._ranges, "string": strings}
        )
        order = (
            pc.sort_indices(
                sort_keys, [(name, "ascending") for name in sort_keys.column_names]
            )
            .to_numpy()
            .astype(np.intp)
        )
        records = suffixes.records.take(order)
        spans = _merge_overlapping_spans(spans)
        spans = spans.take(np.argsort(spans["owner"].view(np.uint64) % self._ranges))
        suffix_range_ids = suffixes.hashes[order] % self._ranges
        span_range_ids = spans["owner"].view(np.uint64) % self._ranges
        range_ids = np.union1d(suffix_range_ids, span_range_ids)
        run_offsets, span_offsets = (
            np.append(np.searchsorted(ids, range_ids), len(ids))
            for ids in (suffix_range_ids, span_range_ids)
        )

        lcps, tails = sorted_runs.front_encode(
            strings.take(order), find_run_offsets(suffix_range_ids)[:-1]
        )
        context_bytes, context_offsets = flatten_strings(contexts.take(order))
        columns = {
            "lcps": to_binary_array(lcps, run_offsets),
            "tails": to_binary_array(
                np.frombuffer(tails, np.uint8),
                counts_to_offsets(records["length"] - lcps)[run_offsets],
            ),
            "suffixes": to_binary_array(records, run_offsets),
            "contexts": to_binary_array(context_bytes, context_offsets[run_offsets]),
        }
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed = {
            name: list(map(compress, column.to_pylist()))
            for name, column in columns.items()
        }
        return {
            "range": range_ids,
            "spans": to_binary_array(spans, span_offsets),
            **compressed,
        }


def _split_passages(
    passages: pa.Array, records: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Split each passage into its context and its suffix."""
    data, offsets = flatten_strings(passages)
    boundaries = np.append(
        np.column_stack([offsets[:-1], offsets[:-1] + records["reach"]]), offsets[-1]
    )
    segments = to_binary_array(data, boundaries)
    context_indices = 2 * np.arange(len(records))
    return segments.take(context_indices), segments.take(context_indices + 1)


def _argsort_by_corpus_position(records: np.ndarray) -> np.ndarray:
    return np.lexsort([records["place"], records["owner"], records["rank"]])


def _build_spans(
    records: np.ndarray, bytes_before: np.ndarray, bytes_after: np.ndarray
) -> np.ndarray:
    return build_records(
        _SPAN_DTYPE,
        records["owner"],
        records["rank"],
        records["place"] - bytes_before,
        records["place"] + bytes_after,
    )


def _find_first_occurrences(
    passages: pa.Array, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending indices of each distinct passage's earliest occurrence, and the spans of later duplicates."""
    passage_ids = passages.dictionary_encode().indices.to_numpy()
    is_earliest = np.ones(len(records), bool)
    for name in ("rank", "owner", "place"):
        values = records[name].astype(np.int64)
        min_values = np.full(len(records), np.iinfo(np.int64).max)
        np.minimum.at(min_values, passage_ids[is_earliest], values[is_earliest])
        is_earliest &= values == min_values[passage_ids]
    # Duplicate input rows tie for the earliest occurrence, so keep only one of them.
    earliest = np.flatnonzero(is_earliest)
    duplicates = records.take(np.flatnonzero(~is_earliest))
    return earliest[~pd.Index(passage_ids[earliest]).duplicated()], _build_spans(
        duplicates, duplicates["reach"], duplicates["length"]
    )


def _deduplicate_suffixes(suffixes: _SuffixBatch) -> tuple[_SuffixBatch, np.ndarray]:
    first_indices, spans = _find_first_occurrences(suffixes.passages, suffixes.records)
    return suffixes.take(first_indices), spans


def _has_candidate_match(
    passages: pa.Array, records: np.ndarray, window: int
) -> np.ndarray:
    """Return whether each suffix shares an extended seed with another, a necessary condition for equal windows."""
    suffix_indices, _, hashes = _extend_seeds(
        passages, records, window, next(_iter_split_strides(window), 1)
    )
    return (
        np.bincount(
            suffix_indices[pd.Index(hashes).duplicated(keep=False)],
            minlength=len(records),
        )
        > 0
    )


def _merge_sorted_runs(
    strings: pa.Array, lengths: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted runs delimited by ``run_offsets``. Return each string's suffix array position and the LCP array."""
    lcps, tails = sorted_runs.front_encode(strings, run_offsets[:-1])
    tail_offsets = counts_to_offsets(lengths - lcps)
    decoded_runs = [
        sorted_runs.front_decode_run(
            lcps[start:end].tolist(),
            lengths[start:end].tolist(),
            tails[tail_offsets[start] : tail_offsets[end]],
        )
        for start, end in pairwise(run_offsets.tolist())
    ]
    run_ids, lcps = (
        np.fromiter(chain.from_iterable(sorted_runs.merge(decoded_runs)), np.int32)
        .reshape(-1, 2)
        .T
    )
    return np.argsort(run_ids, kind="stable"), lcps


def _decode_runs(runs: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode ``_RUNS_SCHEMA`` rows into passages, records and the source row index of each record."""
    decompress = zstandard.ZstdDecompressor().decompress
    (lcps, _), (tails, _), (records, offsets), (contexts, _) = (
        flatten_strings(
            pa.array(map(decompress, runs[name].to_pylist()), pa.large_binary())
        )
        for name in ("lcps", "tails", "suffixes", "contexts")
    )
    records = records.view(_SUFFIX_DTYPE)
    strings = sorted_runs.front_decode_all(
        lcps.view(np.int32), records["length"], tails
    )
    contexts = to_binary_array(contexts, counts_to_offsets(records["reach"]))
    passages = pc.binary_join_element_wise(
        contexts, strings, pa.scalar(b"", pa.large_binary())
    )
    return (
        passages,
        records,
        counts_to_run_ids(np.diff(offsets) // _SUFFIX_DTYPE.itemsize),
    )


def _find_repeated_spans(runs: pa.Table, window: int) -> np.ndarray:
    """Merge the runs of a range and return the span of repeated windows around each of its anchors."""
    passages, records, run_ids = _decode_runs(runs)
    candidates, duplicate_spans = _find_first_occurrences(passages, records)
    candidates = candidates[
        _has_candidate_match(
            passages.take(candidates), records.take(candidates), window
        )
    ]
    records = records.take(candidates)
    contexts, strings = _split_passages(passages.take(candidates), records)
    sorted_positions, lcps = _merge_sorted_runs(
        strings, records["length"], find_run_offsets(run_ids[candidates])
    )

    order = _argsort_by_corpus_position(records)
    sorted_positions = sorted_positions[order]
    context_ends = np.cumsum(records["reach"])[order]
    records = records.take(order)
    contexts = flatten_strings(contexts)[0]
    context_lengths = records["reach"].copy()
    lengths = records["length"].copy()

    # Two windows that start ``distance`` bytes before their anchors are equal if those context bytes match and
    # no LCP between the two suffixes is shorter than the rest of the window.
    bytes_before, bytes_after = np.zeros((2, len(records)), np.int32)
    active = np.arange(len(records))
    context_ids = np.zeros(len(records), np.int64)
    for distance in range(context_lengths.max(initial=-1) + 1):
        if distance:
            has_context = context_lengths[active] >= distance
            active = active[has_context]
            context_ids = factorize_pairs(
                context_ids[has_context], contexts[context_ends[active] - distance]
            )
        has_window = lengths[active] >= window - distance
        suffix_indices = active[has_window]
        window_ids = factorize_pairs(
            context_ids[has_window],
            np.cumsum(lcps < window - distance)[sorted_positions[suffix_indices]],
        )
        repeats = np.delete(suffix_indices, first_occurrence_indices(window_ids))
        bytes_before[repeats], bytes_after[repeats] = distance, np.maximum(
            bytes_after[repeats], window - distance
        )
    known_spans = np.frombuffer(b"".join(runs["spans"].to_pylist()), _SPAN_DTYPE)
    return np.concatenate(
        [
            known_spans,
            duplicate_spans,
            _build_spans(records, bytes_before, bytes_after)[bytes_after > 0],
        ]
    )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge those that overlap or are adjacent within a document."""
    spans = spans[np.lexsort([spans["start"], spans["rank"], spans["owner"]])]
    doc_offsets = (
        counts_to_run_ids(np.diff(find_run_offsets(spans["owner"], spans["rank"])))
        << 32
    )
    running_max_end = np.maximum.accumulate(spans["end"] + doc_offsets)
    first_indices = np.flatnonzero(
        spans["start"] + doc_offsets > np.append(-1, running_max_end)[:-1]
    )
    merged = spans[first_indices]
    merged["end"] = (running_max_end - doc_offsets)[
        np.append(first_indices, len(spans))[1:] - 1
    ]
    return merged


def _group_spans_by_document(group: pa.Table) -> Columns:
    spans = _merge_overlapping_spans(unpack_records(group, _SPAN_DTYPE))
    offsets = find_run_offsets(spans["owner"], spans["rank"])
    starts, ends = (
        to_list_array(spans[name].copy(), offsets) for name in ("start", "end")
    )
    first_spans = spans[offsets[:-1]]
    return {
        "owner": first_spans["owner"].copy(),
        "span_rank": first_spans["rank"].copy(),
        "starts": starts,
        "ends": ends,
    }


def _cut(block: pa.RecordBatch) -> Columns:
    data, bounds = flatten_strings(block["text"])
    (starts, offsets), (ends, _) = flatten_lists(block["starts"]), flatten_lists(
        block["ends"]
    )
    doc_offsets = bounds[counts_to_run_ids(np.diff(offsets))]
    boundaries = np.concatenate(
        [
            [0],
            np.column_stack([starts + doc_offsets, ends + doc_offsets]).ravel(),
            [len(data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    byte_counts = np.diff(bounds)
    removed_counts = sum_runs(ends - starts, offsets)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int64), ends.astype(np.int64)], ["start", "end"]
    )
    return {
        "n_bytes": byte_counts,
        "n_removed": removed_counts,
        "spans": to_list_array(spans, offsets),
        "kept": to_binary_array(
            data[keep_mask], counts_to_offsets(byte_counts - removed_counts)
        ),
    }
