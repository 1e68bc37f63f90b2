"""Secret scanning with a trigram inverted index, using only Spark SQL functions.

Each rule's regular expression implies a Boolean query over trigrams. Intersecting the posting lists
of those trigrams gives a small set of candidate texts to run the rule on. A rule without a required
trigram, such as "a long hexadecimal number", is run on every text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.llm.execution import unique_column_name, select_id_and_text, sanitized_text
from standin.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query
from standin.operators.joins import lookup_join
from standin.session import checkpoint_with_metrics


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match is dropped if its capture ``group`` has fewer
    than ``min_length`` characters. Group 0 is the whole match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule("github", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)(?<!\w)bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s:/@]{3,}@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_SCAN_BLOCK_SIZE = 256


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Build an inverted index of distinct (``trigram``, ``text_hash``) pairs from the lowercased text bytes.

    The index can be persisted and reused across scans. If left lazy, it is built only for the queried trigrams.
    """
    bytes_df = docs.select(
        F.xxhash64(sanitized_text()).alias("text_hash"),
        F.lower(sanitized_text()).cast("binary").alias("bytes"),
    )
    positions_df = bytes_df.selectExpr(
        "*", "explode(sequence(1, greatest(1, length(bytes) - 2))) AS place"
    )
    return positions_df.selectExpr(
        "string(substring(bytes, place, 3)) AS trigram", "text_hash"
    ).distinct()


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Scan each text in full and return ``doc_id`` with an array of ``secrets``.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. Secrets
    are sorted by start, then by rule order; matches from different rules may overlap. Each input row
    produces one output row, including duplicate rows and null ids; other columns are ignored. A null
    text is treated as empty and has no secrets.

    Args:
        postings: A persisted result of ``build_trigram_postings`` that covers all of ``docs``.
    """
    scanned_df, secrets_col = _with_secrets(select_id_and_text(docs), rules, postings)
    return scanned_df.select("doc_id", F.col(secrets_col).alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``text`` with ``replacement``.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    scanned_df, secrets_col = _with_secrets(docs, rules, None)
    fragments = _let(
        F.split(sanitized_text(), ""),
        lambda characters: _text_between_secrets(characters, F.col(secrets_col)),
    )
    redacted_text = F.when(
        F.size(secrets_col) > 0, F.array_join(fragments, replacement)
    ).otherwise(F.col("text"))
    return scanned_df.withColumn("text", redacted_text).drop(secrets_col)


def _with_secrets(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> tuple[DataFrame, str]:
    """Add a column of detected secrets and return the DataFrame with the new column's name."""
    if not rules:
        raise ValueError("there are no rules to scan for")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    candidates_df = _find_candidate_texts(
        build_trigram_postings(docs) if postings is None else postings, queries
    )
    candidates_df, metrics = checkpoint_with_metrics(candidates_df, rows=F.count("*"))
    join_key, passed_col, secrets_col = (
        unique_column_name(docs, name) for name in ("text_hash", "passed", "secrets")
    )
    joined_df = lookup_join(
        docs.withColumn(join_key, F.xxhash64(sanitized_text())),
        candidates_df.toDF(join_key, passed_col),
        [join_key],
        metrics["rows"],
    )

    def extract_secrets(text: Column) -> Column:
        matches_by_rule = [
            F.when(
                F.lit(query == MATCH_ALL) | F.col(passed_col)[rule_index],
                _extract_rule_matches(text, rule, rule_index),
            )
            for rule_index, (rule, query) in enumerate(zip(rules, queries))
        ]
        sorted_spans = F.sort_array(
            F.flatten(
                F.transform(
                    F.array_compact(F.array(*matches_by_rule)), _compute_match_spans
                )
            )
        )
        return F.transform(
            sorted_spans,
            lambda span: _named_struct(
                kind=span["kind"], start=span["start"], end=span["end"]
            ),
        )

    return (
        joined_df.withColumn(secrets_col, _let(sanitized_text(), extract_secrets)).drop(
            join_key, passed_col
        ),
        secrets_col,
    )


def _find_candidate_texts(
    postings: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Intersect posting lists to get the ``text_hash`` of each candidate, with a ``passed`` flag per query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    grouped_postings = postings.filter(F.col("trigram").isin(query_trigrams)).groupBy(
        "text_hash"
    )
    predicates = [
        (
            F.lit(False)
            if query == MATCH_ALL
            else query.column(lambda trigram: F.array_contains("trigrams", trigram))
        )
        for query in queries
    ]
    trigram_sets_df = grouped_postings.agg(F.collect_set("trigram").alias("trigrams"))
    return trigram_sets_df.select(
        "text_hash", F.array(*predicates).alias("passed")
    ).filter(F.array_contains("passed", True))


def _extract_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a struct of rule metadata and ``matches``, each with the text ``before`` it, or null if none match."""
    matches = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("whole"),
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group).alias("value"),
        F.split(text, rule.pattern).alias("before"),
    )
    rule_result = _named_struct(
        rule=F.lit(rule_index),
        kind=F.lit(rule.kind),
        min_length=F.lit(rule.min_length),
        matches=matches,
    )
    return F.when(text.rlike(rule.pattern), rule_result)


def _compute_match_spans(rule_result: Column) -> Column:
    """Compute the spans of one rule's matches from the lengths of the matches and the gaps between them."""

    def build_span(match: Column, end: Column) -> Column:
        span = _named_struct(
            start=end - F.length(match["whole"]),
            rule=rule_result["rule"],
            end=end,
            kind=rule_result["kind"],
        )
        return F.when(F.length(match["value"]) >= rule_result["min_length"], span)

    offset_deltas = F.transform(
        rule_result["matches"],
        lambda match: F.length(match["before"]) + F.length(match["whole"]),
    )
    return F.array_compact(
        F.zip_with(
            rule_result["matches"], _cumulative_scan(offset_deltas, add), build_span
        )
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _text_between_secrets(characters: Column, secrets: Column) -> Column:
    """Return the text fragments before, between and after the secrets, which must be sorted by start."""
    starts = F.array_prepend(_cumulative_scan(secrets["end"], F.greatest), 0)
    ends = F.array_append(secrets["start"], F.size(characters))

    def extract_fragment(start: Column, end: Column) -> Column:
        return F.when(
            end >= start, F.array_join(F.slice(characters, start + 1, end - start), "")
        )

    return F.zip_with(starts, ends, extract_fragment)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def _cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so long arrays are scanned within blocks and then across blocks.
    """

    def scan_from_zero(array: Column) -> Column:
        initial = F.array(F.lit(0)).cast("array<int>")
        return F.aggregate(
            array,
            initial,
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_within_blocks(array: Column) -> Column:
        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            block_starts,
            lambda start: scan_from_zero(F.slice(array, start, _SCAN_BLOCK_SIZE)),
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        return F.transform(
            F.slice(block, 2, _SCAN_BLOCK_SIZE), lambda value: combine(carry, value)
        )

    def scan_across_blocks(blocks: Column) -> Column:
        carries = scan_from_zero(
            F.transform(blocks, lambda block: F.element_at(block, -1))
        )
        return F.flatten(F.array_compact(F.zip_with(blocks, carries, apply_carry)))

    return _let(_let(values, scan_within_blocks), scan_across_blocks)
