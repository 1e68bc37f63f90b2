"""Mix sources to target weights with hash-based sampling, in pure Spark SQL and without sorting documents.

Each document gets a uniform hash (the ``draw`` column). A source is repeated for as many full epochs as
its target allows, plus one extra copy of each document whose hash is below a threshold. To find that threshold:

1. Build a histogram of document sizes by source and by the leading bits of the hash.
2. Use each source's cumulative sum to find the bucket in which its target is reached.
3. Repeat on the next bits for the documents in that bucket, until a single hash value remains.

All budgets share the same hashes and histograms. Their thresholds are nested, so the mix for a smaller
budget is a subset of the mix for any larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standin.llm.execution import unique_column_name, sanitized_text
from standin.operators.joins import lookup_join
from standin.operators.numbering import add_row_numbers
from standin.session import checkpoint_with_metrics, materialize, union_all

DRAW_BITS = 56
BUCKET_BITS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for allocating a budget across sources.

    Attributes:
        weights: A mapping of source to weight, where unlisted sources get weight 0. Alternatively a
            sequence, which is assigned round-robin to the sources in code point order, nulls last.
        max_repeats: The maximum number of copies of a document. Any budget a source cannot fill
            within this limit is redistributed to the other sources by weight.
        seed: Hash seed that determines which documents of a source get an extra copy.
        size_column: A column of token counts to use as document sizes instead of word counts.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    max_repeats: int = 2
    seed: int = 0
    size_column: str | None = None

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or not all(0 <= weight < 1e12 for weight in weights)
            or self.max_repeats < 1
        ):
            raise ValueError(
                "a recipe needs weights from 0 to below 1e12, and max_repeats of 1 or more"
            )


def plan_mix(
    docs: DataFrame, recipe: MixRecipe, budgets: Sequence[float] = (1,)
) -> DataFrame:
    """Compute the number of copies of each document for each budget, given as a multiple of the corpus size.

    Documents are never split. A source deviates from its target by at most half a document, plus
    rounding. If all sources reach their repeat limit, the remaining budget is left unused. The result
    depends only on the rows and the recipe, not on partitioning.

    Each input row produces one output row, including null ids, and empty input gives empty output; other
    columns are ignored. A document's size is its number of words, split on ASCII whitespace, and 0 for a
    null text or a null or negative count. Null is treated as a separate source, and a source with no
    words is not sampled. Identical texts with different ids are sampled independently. Rows with the same
    id, source and text share a hash and act as one large document: all get the same number of copies.

    Returns:
        ``doc_id``, ``source``, ``size``, ``source_size``, and two arrays with one entry per budget:
        the source's ``targets`` and the document's ``copies``.
    """
    doc_sizes = _compute_document_sizes(docs, recipe)
    cutoffs, num_sources = _compute_source_cutoffs(doc_sizes, recipe, budgets)
    return lookup_join(doc_sizes, cutoffs, ["key"], num_sources).select(
        "doc_id",
        _decode_source_key("key").alias("source"),
        "size",
        "source_size",
        F.col("cuts.target").alias("targets"),
        F.transform("cuts", lambda cutoff: _copies(cutoff, F.col("draw"))).alias(
            "copies"
        ),
    )


def mix_sources(docs: DataFrame, recipe: MixRecipe, budget: float = 1) -> DataFrame:
    """Return the mixed dataset: each row, with all its columns, repeated as many times as ``plan_mix`` specifies.

    Adds an ``epoch`` column that numbers each row's copies from 0, replacing any existing column of
    that name. Rows are filtered within their partitions, in a second scan of the input.
    """
    cutoffs, num_sources = _compute_source_cutoffs(
        _compute_document_sizes(docs, recipe), recipe, [budget]
    )
    key_col = unique_column_name(docs, "key")
    cutoff_col = unique_column_name(docs, "cut")
    cutoffs = cutoffs.select(
        F.col("key").alias(key_col), F.col("cuts")[0].alias(cutoff_col)
    )
    joined = lookup_join(
        docs.withColumn(key_col, _encode_source_key()), cutoffs, [key_col], num_sources
    )
    epochs = F.slice(
        F.sequence(F.lit(0), F.lit(recipe.max_repeats)),
        1,
        _copies(F.col(cutoff_col), _draw(recipe)),
    )
    return joined.withColumn("epoch", F.explode(epochs)).drop(key_col, cutoff_col)


def _encode_source_key() -> Column:
    """Encode the source as a non-null string join key that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))


def _decode_source_key(key: str) -> Column:
    return F.when(F.col(key) != "-", F.substr(key, F.lit(2)))


def _draw(recipe: MixRecipe) -> Column:
    doc_hash = F.xxhash64(
        F.lit(recipe.seed).cast("long"), F.col("doc_id").cast("long"), sanitized_text()
    )
    return F.shiftrightunsigned(doc_hash, 64 - DRAW_BITS)


def _copies(cutoff: Column, sample_hash: Column) -> Column:
    return (cutoff["epochs"] + (sample_hash < cutoff["threshold"]).cast("int")).cast(
        "int"
    )


def _compute_document_sizes(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Materialize each document's id, source key, hash and size, so that the text is scanned only once."""
    size = (
        docs[recipe.size_column]
        if recipe.size_column
        else F.regexp_count(sanitized_text(), F.lit(_WORD_PATTERN))
    )
    columns = [
        F.col("doc_id").cast("long"),
        _encode_source_key(),
        _draw(recipe),
        F.greatest(size.cast("long"), F.lit(0)),
    ]
    return materialize(docs.select(*columns).toDF("doc_id", "key", "draw", "size"))[0]


def _compute_source_cutoffs(
    doc_sizes: DataFrame, recipe: MixRecipe, budgets: Sequence[float]
) -> tuple[DataFrame, int]:
    """Return each source's ``source_size`` and ``cuts`` (one cutoff per budget), and the number of sources."""
    if not budgets or min(budgets) < 0:
        raise ValueError("give one or more budgets, none of them negative")
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources, metrics = add_row_numbers(
        source_sizes, ["key"], "number", total=F.sum("source_size")
    )
    sources = sources.withColumn("weight", _source_weight(recipe))
    targets = [
        _target(
            sources, Fraction(str(budget)) * (metrics["total"] or 0), recipe.max_repeats
        )
        for budget in budgets
    ]
    source_targets = sources.select(
        "key", "source_size", F.posexplode(F.array(*targets)).alias("budget", "target")
    )
    source_targets = source_targets.selectExpr(
        "*",
        "floor(target + 0.5D) div greatest(source_size, 1) AS epochs",
        "floor(target + 0.5D) % greatest(source_size, 1) AS rest",
    )
    cutoffs = F.sort_array(
        F.collect_list(F.struct("budget", "target", "epochs", "threshold"))
    ).alias("cuts")
    return (
        checkpoint_with_metrics(
            _with_thresholds(source_targets, doc_sizes)
            .groupBy("key", "source_size")
            .agg(cutoffs)
        )[0],
        metrics["rows"],
    )


def _source_weight(recipe: MixRecipe) -> Column:
    """Return the source's weight as a decimal, so that sums do not depend on aggregation order."""
    if isinstance(recipe.weights, Mapping):
        keys = ["-" if source is None else f"+{source}" for source in recipe.weights]
        weight_map = F.map_from_arrays(
            F.lit(keys), F.lit(list(map(float, recipe.weights.values())))
        )
        weight = F.coalesce(weight_map[F.col("key")], F.lit(0.0))
    else:
        weight = F.lit(list(map(float, recipe.weights)))[
            F.col("number") % len(recipe.weights)
        ]
    return weight.cast("decimal(28, 16)")


def _target(sources: DataFrame, budget: Fraction, max_repeats: int) -> Column:
    """Compute each source's share of the budget, redistributing the excess of capped sources until convergence."""
    limit = F.col("source_size") * max_repeats
    share = F.lit(0.0)
    prev_num_capped = -1
    while True:
        is_capped = share >= limit
        num_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return F.least(share, limit.cast("double"))
        share = (
            F.col("weight").cast("double")
            * float(max(budget - capped_size, 0))
            / float(uncapped_weight)
        )
        prev_num_capped = num_capped


def _with_thresholds(source_targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add the hash ``threshold`` below which the source's document sizes sum closest to the remainder (``rest``)."""
    cutoffs = source_targets.withColumns(
        {"bucket": F.lit(0).cast("long"), "threshold": F.expr("IF(rest = 0, 0L, NULL)")}
    )
    candidates = doc_sizes.filter("size > 0").drop("doc_id")
    round_results = [cutoffs]
    for shift in reversed(range(0, DRAW_BITS, BUCKET_BITS)):
        is_unresolved = F.col("threshold").isNull()
        cutoffs, metrics = checkpoint_with_metrics(
            _refine_cutoffs(cutoffs.filter(is_unresolved), candidates, shift),
            open=F.count_if(is_unresolved),
        )
        round_results.append(cutoffs)
        if not metrics["open"]:
            break
        boundary_buckets = (
            cutoffs.filter(is_unresolved)
            .selectExpr("key", "bucket", "true AS is_inside")
            .distinct()
        )
        bucketed = candidates.withColumn("bucket", F.shiftright("draw", shift))
        joined = lookup_join(
            bucketed, boundary_buckets, ["key", "bucket"], metrics["open"]
        )
        candidates, _ = checkpoint_with_metrics(
            joined.filter("is_inside").select(*candidates.columns)
        )
    return union_all(round_results).filter("threshold IS NOT NULL")


def _refine_cutoffs(cutoffs: DataFrame, rows: DataFrame, shift: int) -> DataFrame:
    """Narrow each cutoff to the sub-bucket where the cumulative size exceeds its remainder (``rest``).

    The threshold is set once that sub-bucket contains a single hash value. Sizes are pre-aggregated
    before the shuffle, and each window partition has at most ``2 ** BUCKET_BITS`` rows.
    """
    histogram = (
        rows.groupBy("key", F.shiftright("draw", shift).alias("part"))
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        .withColumn("bucket", F.shiftright("part", BUCKET_BITS))
        .withColumn(
            "before",
            F.sum("size").over(Window.partitionBy("key", "bucket").orderBy("part"))
            - F.col("size"),
        )
    )
    updated_columns = {
        "bucket": F.col("part"),
        "rest": F.expr("rest - before"),
        "threshold": F.expr(
            "IF(low = high, low + int(2 * (rest - before) >= size), NULL)"
        ),
    }
    boundary_buckets = histogram.join(cutoffs, ["key", "bucket"]).filter(
        "before <= rest AND rest < before + size"
    )
    return boundary_buckets.withColumns(updated_columns).select(*cutoffs.columns)
