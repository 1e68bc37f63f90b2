"""Measure term distribution divergence between the sources of a language using one-hot matrix products.

A term's smoothed frequency in a source depends only on its count in that source (its *level*). Any
divergence between two sources is therefore a weighted sum over their joint histogram, which holds the
number of terms at each pair of levels. Given a matrix with one row per term and one indicator column
per (source, level), its Gram matrix contains the joint histograms of all source pairs at once.

The product is computed in blocks of terms and tiles of sources, so each task's matrices stay bounded
regardless of the vocabulary size and source count. The cells are then weighted and summed in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from standin.llm.arrays import factorize_pairs, find_run_offsets
from standin.llm.execution import (
    LARGE_BLOCK_BYTES,
    Columns,
    iter_blocks,
    map_batches,
    map_groups,
    sanitized_text,
)
from standin.llm.words import TokenizedTexts
from standin.operators.joins import lookup_join
from standin.operators.numbering import add_row_numbers
from standin.session import checkpoint_with_metrics, materialize

TALLY_ROWS = 2**21
BLOCK_TERMS = 2048
TILE_SOURCES = 32
PRODUCT_COLUMNS = 768

_GROUP_COLUMNS = ["lang", "source"]
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, uses long, documents long"
)
_CELL_COLUMNS = ("id", "other_id", "level", "other_level", "terms")
_ROWS_PER_BATCH = 2**16


@dataclass(frozen=True)
class AuditSettings:
    """Settings for the source divergence audit.

    Attributes:
        min_documents: Minimum document frequency for a term to be included in a language's vocabulary.
        smoothing: Additive smoothing applied to the count of every vocabulary term in every source.
        scale: Fixed-point scale. Relative frequencies are multiplied by it, floored and incremented by 1.
        top_terms: Number of overrepresented terms to report per source.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 10**9
    top_terms: int = 50

    def __post_init__(self) -> None:
        if self.smoothing < 0 or not 1 <= self.scale <= 10**17:
            raise ValueError(
                "smoothing cannot be negative, and scale must be from 1 to 1e17"
            )

    def share(self, count: str, total: str) -> str:
        """Build the SQL expression for a term's exact smoothed frequency.

        Requires the language's ``vocabulary`` column. Very large counts use decimals to avoid overflow.
        """
        numerator = f"({count} + {self.smoothing}L)"
        denominator = f"greatest({total} + {self.smoothing}L * vocabulary, 1L)"
        decimal_expr = (
            f"CAST({numerator} AS DECIMAL(19, 0)) * {self.scale}BD div {denominator}"
        )
        return f"(1 + IF({numerator} < {(2**63 - 1) // self.scale}L, {numerator} * {self.scale}L div {denominator}, {decimal_expr}))"


def audit_sources(
    docs: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Compute each source's distance to the other sources of its language, and its overrepresented terms.

    A term is a run of letters and non-ASCII characters in the sanitized text, with A-Z lowercased. A null
    text, language or source is treated as an empty string. Every row counts as a document, including
    duplicates; other columns, including ids, are ignored. A source with no terms has a uniform
    distribution, and all distances are 0 in a language with an empty vocabulary. Empty input produces
    empty output. All arithmetic is exact.

    Returns:
        Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` holds
        ``CorpusTermCounts.distances`` and part ``term`` holds ``CorpusTermCounts.telling_terms``. Ranks
        start at 1 within each source and part, by descending value; ties are broken by the item's
        UTF-8 bytes.
    """
    term_counts = CorpusTermCounts.of(docs, settings)
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    )

    def rank_items(part: str, rows: DataFrame) -> DataFrame:
        renamed_df = rows.toDF(*_GROUP_COLUMNS, "item", "value")
        return renamed_df.select(
            *_GROUP_COLUMNS,
            F.lit(part).alias("part"),
            "item",
            "value",
            rank.alias("rank"),
        )

    top_terms_df = rank_items("term", term_counts.telling_terms()).filter(
        F.col("rank") <= settings.top_terms
    )
    return rank_items("pair", term_counts.distances()).unionByName(top_terms_df)


@dataclass(frozen=True)
class CorpusTermCounts:
    """Materialized counts of a corpus's vocabulary terms, computed in a single pass over the texts.

    Attributes:
        counts: One row per source and vocabulary term it contains, with the term's count in the source
            (``uses``) and in the language (``lang_uses``).
        groups: One row per source, with its ``id``, its ``total`` term count and its language's
            statistics: the id range ``first_id`` to ``last_id``, ``lang_total`` and ``vocabulary`` size.
    """

    counts: DataFrame
    groups: DataFrame
    group_count: int
    settings: AuditSettings

    @classmethod
    def of(
        cls, docs: DataFrame, settings: AuditSettings = AuditSettings()
    ) -> CorpusTermCounts:
        """Count the terms in all texts. Map-side aggregation keeps the shuffle small even for frequent terms."""
        group_cols = [
            F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
                name
            )
            for name in _GROUP_COLUMNS
        ]
        partial_counts = map_batches(
            docs.select(*group_cols, sanitized_text().alias("text")),
            partial(_count_terms, TALLY_ROWS),
            _TERM_COUNTS_SCHEMA,
        )
        term_window = Window.partitionBy("lang", "term")
        counts, _ = materialize(
            partial_counts.repartition("lang", "term")
            .groupBy(*_GROUP_COLUMNS, "term")
            .agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
            .select(
                *_GROUP_COLUMNS,
                "term",
                "uses",
                F.sum("uses").over(term_window).alias("lang_uses"),
                F.sum("documents").over(term_window).alias("documents"),
                (F.col("source") == F.min("source").over(term_window)).alias(
                    "is_first"
                ),
            )
            .filter(F.col("documents") >= settings.min_documents)
        )

        sources = (
            docs.select(*group_cols)
            .unionByName(counts, allowMissingColumns=True)
            .groupBy(*_GROUP_COLUMNS)
        )
        sources = sources.agg(
            F.expr("nvl(sum(uses), 0) AS total"), F.count_if("is_first").alias("terms")
        )
        sources, metrics = add_row_numbers(sources, _GROUP_COLUMNS, "id")
        agg_exprs = (
            "min(id) AS first_id",
            "max(id) AS last_id",
            "sum(total) AS lang_total",
            "sum(terms) AS vocabulary",
        )
        languages = sources.groupBy("lang").agg(*map(F.expr, agg_exprs))
        groups, _ = checkpoint_with_metrics(
            lookup_join(sources.drop("terms"), languages, ["lang"], metrics["rows"])
        )
        return cls(
            counts.drop("documents", "is_first"), groups, metrics["rows"], settings
        )

    def joint_tables(self) -> DataFrame:
        """Count the ``terms`` at each pair of levels for every ``source`` and later ``other_source`` of a language."""
        cells = (
            self._cells()
            .groupBy(*_CELL_COLUMNS[:-1])
            .agg(F.sum("terms").alias("terms"))
            .filter("terms > 0")
        )
        return self._named(cells).select(
            *_GROUP_COLUMNS, "other_source", *_CELL_COLUMNS[2:]
        )

    def distances(self) -> DataFrame:
        """Return the L1 ``distance`` between the term frequencies of each source and each ``other_source``."""
        cells = self._with(self._cells(), "id", "total", "vocabulary")
        cells = self._with(cells, "id AS other_id", "total AS other_total")
        abs_diff = f"abs({self.settings.share('level', 'total')} - {self.settings.share('other_level', 'other_total')})"
        pairs = cells.groupBy("id", "other_id").agg(
            F.expr(f"sum(terms * {abs_diff}) AS distance")
        )
        symmetric_pairs = pairs.selectExpr(
            "stack(2, id, other_id, other_id, id) AS (id, other_id)", "distance"
        )
        return self._named(symmetric_pairs).select(
            *_GROUP_COLUMNS, "other_source", "distance"
        )

    def telling_terms(self) -> DataFrame:
        """Return each ``term`` that is more frequent in a source than in its language, with the ``excess``."""
        excess = f"{self.settings.share('uses', 'total')} - {self.settings.share('lang_uses', 'lang_total')}"
        return (
            self._placed()
            .selectExpr(*_GROUP_COLUMNS, "term", f"{excess} AS excess")
            .filter("excess > 0")
        )

    def _placed(self) -> DataFrame:
        return lookup_join(self.counts, self.groups, _GROUP_COLUMNS, self.group_count)

    def _with(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Join the given ``groups`` columns onto the rows, using the first column as the join key."""
        lookup_df = self.groups.selectExpr(*columns)
        return lookup_join(rows, lookup_df, lookup_df.columns[:1], self.group_count)

    def _named(self, pairs: DataFrame) -> DataFrame:
        return self._with(
            self._with(pairs, "id", *_GROUP_COLUMNS),
            "id AS other_id",
            "source AS other_source",
        )

    def _cells(self) -> DataFrame:
        """Return partial counts, with columns ``_CELL_COLUMNS``, that sum to the joint histograms.

        Every histogram starts with all terms at levels (0, 0). Each product emits deltas that move its
        terms from there to their actual cells, so terms absent from a tile's sources need no processing.
        """
        source_tile = f"(id - (id - first_id) % {TILE_SOURCES})"
        task_expr = (
            f"named_struct('left', least({source_tile}, tile), 'right', greatest({source_tile}, tile), 'last', last_id, "
            f"'block', pmod(xxhash64(term), vocabulary div {BLOCK_TERMS} + 1)) AS task"
        )
        tiled_df = self._placed().filter("first_id < last_id")
        tiled_df = tiled_df.selectExpr(
            "*", f"explode(sequence(first_id, last_id, {TILE_SOURCES})) AS tile"
        )
        multiply = partial(_multiply_tiles, TILE_SOURCES, PRODUCT_COLUMNS)
        schema = ", ".join(f"{name} long" for name in _CELL_COLUMNS)
        deltas_df = map_groups(
            tiled_df.selectExpr(task_expr, "id", "term", "uses"),
            "task",
            multiply,
            schema,
        )
        other_id_expr = "explode(sequence(id + 1, last_id))"
        return deltas_df.union(
            self.groups.filter("id < last_id").selectExpr(
                "id", other_id_expr, "0L", "0L", "vocabulary"
            )
        )


def compute_joint_histograms(
    counts: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    max_columns: int = PRODUCT_COLUMNS,
) -> Iterator[np.ndarray]:
    """Yield partial joint histograms for each left column and later right column of a term count matrix.

    Each array has five rows matching ``_CELL_COLUMNS``, with column indices as ids. The number of terms
    is subtracted from the cells at levels (0, 0). Terms are split in half recursively until their
    indicators fit in ``max_columns``, so fewer products are needed when adjacent terms have similar counts.
    """
    num_sources = counts.shape[1]
    labels, label_indices = np.unique(
        counts * num_sources + np.arange(num_sources), return_inverse=True
    )
    if len(labels) > max(max_columns, num_sources):
        for half in np.array_split(counts, 2):
            yield from compute_joint_histograms(half, is_left, is_right, max_columns)
        return
    # float32 is exact for sums of fewer than 2 ** 24 ones.
    indicators = np.zeros((len(labels), len(counts)), np.float32)
    indicators[label_indices, np.arange(len(counts))[:, None]] = 1
    levels, source_indices = np.divmod(labels, num_sources)
    left = np.flatnonzero(is_left[source_indices])
    right = np.flatnonzero(is_right[source_indices])
    product = indicators[left] @ indicators[right].T
    rows, cols = np.nonzero(
        (product > 0) & (source_indices[left, None] < source_indices[right])
    )
    term_counts = product[rows, cols].astype(np.int64)
    rows = left[rows]
    cols = right[cols]
    yield np.array(
        [
            source_indices[rows],
            source_indices[cols],
            levels[rows],
            levels[cols],
            term_counts,
        ]
    )
    pairs = np.argwhere(np.triu(np.outer(is_left, is_right), 1)).T
    yield np.vstack(
        [pairs, np.zeros_like(pairs), np.full(pairs.shape[1], -len(counts))]
    )


def _multiply_tiles(tile_size: int, max_columns: int, entries: pa.Table) -> Columns:
    task = entries["task"][0].as_py()
    tiles = [
        np.arange(task[side], min(task[side] + tile_size, task["last"] + 1))
        for side in ("left", "right")
    ]
    source_ids = np.union1d(*tiles)
    terms = pc.dictionary_encode(entries["term"].combine_chunks())
    counts = np.zeros((len(terms.dictionary), len(source_ids)), np.int64)
    counts[
        terms.indices.to_numpy(), np.searchsorted(source_ids, entries["id"].to_numpy())
    ] = entries["uses"].to_numpy()
    sorted_counts = counts[np.argsort(counts.sum(axis=1))]
    cells = np.hstack(
        list(
            compute_joint_histograms(
                sorted_counts,
                *(np.isin(source_ids, tile) for tile in tiles),
                max_columns,
            )
        )
    )
    cells[:2] = source_ids[cells[:2]]
    return dict(zip(_CELL_COLUMNS, cells))


def _count_terms(
    max_buffered_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield ``_TERM_COUNTS_SCHEMA`` rows for a partition, merging and flushing at ``max_buffered_rows``."""
    buffer = []
    for block in iter_blocks(batches, LARGE_BLOCK_BYTES):
        buffer.append(_count_block_terms(block))
        if sum(map(len, buffer)) >= max_buffered_rows:
            yield from _merge_term_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_term_counts(buffer)


def _count_block_terms(block: pa.RecordBatch) -> pa.Table:
    tokens = TokenizedTexts.of(pc.ascii_lower(block["text"]), _NON_LETTER_BYTES)
    group_cols = {name: pc.dictionary_encode(block[name]) for name in _GROUP_COLUMNS}
    group_ids = factorize_pairs(
        *(column.indices.to_numpy() for column in group_cols.values())
    )
    # Rank texts by group so that one sort makes a term's occurrences contiguous per group and per text.
    group_order = np.argsort(group_ids)
    packed_keys = np.sort(
        tokens.ids.astype(np.int64) << 32 | np.argsort(group_order)[tokens.owners]
    )
    term_ids = packed_keys >> 32
    text_indices = group_order[packed_keys & 2**32 - 1]
    run_offsets = find_run_offsets(term_ids, group_ids[text_indices])
    return pa.table(
        {
            **{
                name: column.take(text_indices[run_offsets[:-1]])
                for name, column in group_cols.items()
            },
            "term": pa.DictionaryArray.from_arrays(
                term_ids[run_offsets[:-1]].astype(np.int32), tokens.spellings
            ),
            "uses": np.diff(run_offsets),
            "documents": np.diff(
                np.searchsorted(find_run_offsets(packed_keys), run_offsets)
            ),
        }
    )


def _merge_term_counts(partial_counts: list[pa.Table]) -> Iterator[Columns]:
    key_cols = [*_GROUP_COLUMNS, "term"]
    sum_cols = ["uses", "documents"]
    grouped = (
        pa.concat_tables(partial_counts)
        .unify_dictionaries()
        .group_by(key_cols, use_threads=False)
    )
    for batch in grouped.aggregate([(name, "sum") for name in sum_cols]).to_batches(
        _ROWS_PER_BATCH
    ):
        yield {name: batch[name].dictionary_decode() for name in key_cols} | {
            name: batch[f"{name}_sum"] for name in sum_cols
        }
