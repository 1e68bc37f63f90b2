"""Predefined jobs that each run one operator on a corpus directory with its production settings.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels.parquet`` (``doc_id``, ``quality``, ``toxic``), ``benchmark.parquet`` (``item_id``, ``text``) and
``embeddings.parquet`` (``vec_id``, ``embedding``). Tokenizers are loaded from the directory set by
``TOKENIZER_DIR``. See each operator's documentation for how it handles malformed rows and edge cases.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.llm.compression import apply_quality_rules
from standin.llm.decontamination import find_contamination
from standin.llm.divergence import audit_sources
from standin.llm.licenses import scan_licenses
from standin.llm.mixing import MixRecipe, plan_mix
from standin.llm.near_duplicates import near_duplicate_groups
from standin.llm.packing import pack_pieces
from standin.llm.quality_model import (
    FactorisationMachineSettings,
    fit_quality,
    score_quality,
)
from standin.llm.repeats import remove_repeats
from standin.llm.secret_scans import BASE_RULES, find_secrets
from standin.llm.token_counts import count_tokens, resolve_tokenizer_path
from standin.llm.token_pieces import token_pieces
from standin.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from standin.llm.whitening import fit_whitening, whiten

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

# The fold held out from each classifier's training data, as (number of folds, fold index).
TOXICITY_HOLDOUT_FOLD = (5, 0)
QUALITY_HOLDOUT_FOLD = (3, 1)

MIX_RECIPE = MixRecipe(weights=(3, 1, 2), max_repeats=2)
FULL_BUDGET, PILOT_BUDGET = 1.5, 0.15
WHITENED_COMPONENTS = 4

SOURCE_DIVERGENCES_SQL = (
    resources.files(__package__)
    .joinpath("source_divergences.sql")
    .read_text(encoding="utf-8")
)
"""DuckDB SQL equivalent of ``source_divergences``."""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the word and compression ratio filters."""
    return apply_quality_rules(read_table(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates, using a Jaccard similarity threshold of 0.8 on 5-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    return count_tokens(
        read_table(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    return build_packing_plan(read_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` fold (one of five)."""
    docs = read_table(spark, data_dir)
    return _with_predictions(
        score_toxicity(docs, fit_toxicity_model(docs, data_dir)), TOXICITY_HOLDOUT_FOLD
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier 100-byte spans, and a hash of the remaining text."""
    return remove_repeats(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document mentions or quotes."""
    return scan_licenses(read_table(spark, data_dir)).drop("matches")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` fold (one of three).

    ``n_chars`` is the only metadata feature, to avoid bias towards any language or source.
    """
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality(
        docs,
        labels.filter(~_is_in_fold(QUALITY_HOLDOUT_FOLD)),
        settings=FactorisationMachineSettings(metadata=("n_chars",)),
    )
    return _with_predictions(score_quality(docs, model), QUALITY_HOLDOUT_FOLD)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item with at most 10% of it edited, and report the closest match."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "get(leaks, 0).item_id AS closest_item",
        "get(leaks, 0).distance AS edit_distance",
        "get(leaks, 0).length AS item_length",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5x the corpus size and a nested pilot mix."""
    return plan_mix(
        read_table(spark, data_dir), MIX_RECIPE, [FULL_BUDGET, PILOT_BUDGET]
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "targets[0] AS target",
        "size * copies[0] AS taken",
        "size * copies[1] AS pilot_taken",
        "source",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances within each language, and each source's 50 most overrepresented terms."""
    return audit_sources(read_table(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid embedding onto the top four principal components, in units of standard deviation.

    With roughly ten million vectors or more, ``deviation`` can overflow a long. It is then null, and
    ``wide_deviation`` holds the value.
    """
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(embeddings, components=WHITENED_COMPONENTS)
    exploded_df = whiten(embeddings, model).selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    )
    return exploded_df.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.centre.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.lit(model.explained).cast("array<double>")[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
        F.col("deviation").alias("wide_deviation"),
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled in ``data_dir``, excluding ``TOXICITY_HOLDOUT_FOLD``."""
    return fit_toxicity(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            ~_is_in_fold(TOXICITY_HOLDOUT_FOLD)
        ),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a CRC32 checksum."""
    pieces = token_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_in_fold(fold: tuple[int, int]) -> Column:
    num_folds, fold_index = fold
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def _with_predictions(scores: DataFrame, fold: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        _is_in_fold(fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
