"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory described in
``standin.llm.jobs``, and processes the full output of the previous stage. All stages but the last
preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.llm.decontamination import drop_contaminated
from standin.llm.execution import unique_column_name
from standin.llm.jobs import build_packing_plan, read_table, fit_toxicity_model
from standin.llm.near_duplicates import drop_near_duplicates
from standin.llm.secret_scans import redact_secrets
from standin.llm.toxicity import drop_toxic
from standin.session import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more.

    Null text is scored as an empty string. If there are no labels, all rows are kept.
    """
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Rows with no words are always kept."""
    return drop_near_duplicates(docs)


def reject_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` where the text changed. No rows are dropped."""
    original_text_col = unique_column_name(docs, "original")
    masked_df = redact_secrets(docs.withColumn(original_text_col, F.col("text")))
    if "n_chars" in docs.columns:
        is_unchanged = F.col("text").eqNullSafe(F.col(original_text_col))
        masked_df = masked_df.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
    return masked_df.drop(original_text_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence. Null text counts as a single EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", reject_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir))
    return docs
