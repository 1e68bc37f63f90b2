"""License detection as an exact set-containment join of text blocks with templates (Xiao et al., 2008).

A template's tokens are its word trigrams. A template of at most ``NAME_WORDS`` words is a single token,
so it requires an exact match. A block is a sliding window over a text; windows overlap by 50% and are sized
per template so that any passage up to 25% longer than the template fits entirely in one. A block matches
if a given percentage of the template's tokens start in it.

Tokens are ordered by ascending corpus frequency. The join then needs only the first few tokens of
each side (prefix filter), and prunes pairs with too few tokens in total (length filter) or too few
remaining after the first common token (positional filter). None of the filters causes false negatives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from importlib import resources

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm.arrays import to_list_array
from standin.llm.execution import Columns, map_blocks, select_id_and_text
from standin.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from standin.operators.joins import broadcast_if_small
from standin.session import checkpoint_with_metrics, create_local_df

BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
TOKEN_WORDS, NAME_WORDS = 3, 6

_SCAN_SCHEMA = (
    "doc_id long, n_words long, phrase_starts array<long>, phrase_labels array<string>, "
    "places array<int>, tokens array<int>"
)


def load_builtin_templates() -> dict[str, list[str]]:
    """Load the names, texts and notices of common open licenses, keyed by label."""
    return yaml.safe_load(
        resources.files(__package__)
        .joinpath("license_notices.yaml")
        .read_text(encoding="utf-8")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_percent: int = 80,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Detect the licenses named or quoted anywhere in each document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each input row
    produces one output row, including duplicate rows and null ids; other columns are ignored. A null
    text is treated as empty and has no labels. A block that matches several templates gets all their labels.

    Args:
        templates: Passages of at least two words, keyed by label. Defaults to ``load_builtin_templates()``.
        min_percent: The minimum percentage of a template's tokens that a block must contain.
        phrases: Mapping of exact phrase to label. These labels are also reported separately.

    Returns:
        ``doc_id``; ``n_words``; ``n_base``, the number of phrase matches; ``first_word`` and
        ``last_word``, their minimum and maximum start position or null; ``base_labels``, the phrase
        labels; ``labels``, the phrase and template labels (both distinct, sorted and comma-joined);
        ``score``, the highest containment of a matching block or 0; and ``matches``, each with its
        block's ``start_word`` and ``end_word``, the ``label`` and the ``containment``.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    templates_by_label = load_builtin_templates() if templates is None else templates
    passages = [
        (label, passage)
        for label, texts in templates_by_label.items()
        for passage in texts
    ]
    scanner = _LicenseScanner([passage for _, passage in passages], phrases)
    scanned = map_blocks(
        select_id_and_text(docs),
        lambda batch: scanner.scan(batch["text"]),
        _SCAN_SCHEMA,
    )
    scanned, _ = checkpoint_with_metrics(
        scanned.withColumn("row", F.monotonically_increasing_id())
    )

    occurrences = scanned.selectExpr(
        "row", "n_words", "inline(arrays_zip(places, tokens)) AS (place, token)"
    )
    labeled_templates = [
        (label, tokens) for (label, _), tokens in zip(passages, scanner.template_tokens)
    ]
    match = F.struct("start_word", "end_word", "label", "containment")
    matches = _find_matching_blocks(
        occurrences, labeled_templates, min_percent
    ).groupBy("row")
    return scanned.join(
        matches.agg(F.sort_array(F.collect_set(match)).alias("matches")), "row", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrase_starts)) AS n_base",
        "array_min(phrase_starts) AS first_word",
        "array_max(phrase_starts) AS last_word",
        "array_join(sort_array(array_distinct(phrase_labels)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrase_labels, coalesce(matches.label, array()))), ',') AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
        "coalesce(matches, array()) AS matches",
    )


def _find_matching_blocks(
    occurrences: DataFrame, templates: list[tuple[str, list[int]]], min_percent: int
) -> DataFrame:
    """Group token occurrences (``row``, ``place``, ``token``) into blocks and join them to matching templates."""

    def create_lookup_df(rows: list[tuple], schema: str) -> DataFrame:
        return broadcast_if_small(
            create_local_df(occurrences.sparkSession, rows, schema), len(rows)
        )

    # Only template tokens are counted, which bounds the size of this collect.
    frequencies = dict(occurrences.groupBy("token").count().collect())
    vocabulary = set().union(*(tokens for _, tokens in templates))
    ranks = {
        token: rank
        for rank, token in enumerate(
            sorted(vocabulary, key=lambda t: (frequencies.get(t, 0), t))
        )
    }

    template_rows = []
    prefixes = []
    min_overlap_by_stride = {}
    for template_id, (label, tokens) in enumerate(templates):
        sorted_ranks, min_overlap = sorted(ranks[token] for token in set(tokens)), -(
            -min_percent * len(set(tokens)) // 100
        )
        stride = block_stride(len(tokens))
        min_overlap_by_stride[stride] = min(
            min_overlap, min_overlap_by_stride.get(stride, min_overlap)
        )
        template_rows.append((template_id, label, sorted_ranks))
        prefixes += [
            (stride, rank, template_id, min_overlap)
            for rank in sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
        ]

    blocks = (
        occurrences.join(
            create_lookup_df(list(ranks.items()), "token int, rank int"), "token"
        )
        .withColumn(
            "stride", F.explode(F.lit(list(min_overlap_by_stride)).cast("array<int>"))
        )
        .selectExpr(
            "*",
            "explode(sequence(greatest(place div stride - 1, 0), place div stride)) AS block",
        )
        .groupBy("row", "n_words", "stride", "block")
        .agg(F.sort_array(F.collect_set("rank")).alias("ranks"))
        .join(
            create_lookup_df(
                list(min_overlap_by_stride.items()), "stride int, least_needed int"
            ),
            "stride",
        )
        .where("size(ranks) >= least_needed")
    )
    # Prefix filter, then a combined length and positional filter: enough tokens must remain from this position.
    candidates = (
        blocks.selectExpr(
            "*",
            "posexplode(slice(ranks, 1, size(ranks) - least_needed + 1)) AS (position, rank)",
        )
        .join(
            create_lookup_df(
                prefixes, "stride int, rank int, template int, needed int"
            ),
            ["stride", "rank"],
        )
        .where("size(ranks) - position >= needed")
    )
    # A pair can join on several tokens, so deduplicate by keeping only the row for its first common token.
    return (
        candidates.join(
            create_lookup_df(
                template_rows, "template int, label string, wanted array<int>"
            ),
            "template",
        )
        .withColumn("common", F.array_intersect("ranks", "wanted"))
        .where("common[0] = rank AND size(common) >= needed")
        .selectExpr(
            "row",
            "block * stride AS start_word",
            f"least((block + 2) * stride + {NAME_WORDS - 1}, n_words) AS end_word",
            "label",
            "size(common) / size(wanted) AS containment",
        )
    )


def block_stride(template_length: int) -> int:
    """Return the block stride for a template of ``template_length`` tokens. A block spans two strides."""
    return 1 << max(3, (template_length * 5 // 4).bit_length())


def _split_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts), NON_ALPHANUMERIC)


class _Trie:
    """Vectorized trie that matches sequences of word ids from all start positions in a batch at once."""

    def __init__(self, sequences: Sequence[tuple[int, ...]], alphabet_size: int):
        edges: dict[int, int] = {}
        terminal_nodes = []
        for sequence in sequences:
            node = 0
            for word in sequence:
                node = edges.setdefault(node * alphabet_size + word, len(edges) + 1)
            terminal_nodes.append(node)
        self._alphabet = alphabet_size
        self._edges = pd.Index(list(edges), np.int64)
        self._numbers = np.full(len(edges) + 1, -1)
        self._numbers[terminal_nodes] = np.arange(len(terminal_nodes))

    def find(
        self, ids: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and sequence id of each match, sorted by position.

        A match must begin at one of ``starts`` and end within the corresponding limit.
        """
        matches = [np.zeros((2, 0), np.int64)]
        nodes = np.zeros_like(starts)
        depth = 0
        while len(starts):
            nodes = (
                self._edges.get_indexer(nodes * self._alphabet + ids[starts + depth])
                + 1
            )
            depth = depth + 1
            matches.append(
                np.array([starts, self._numbers[nodes]])[:, self._numbers[nodes] >= 0]
            )
            is_active = (nodes > 0) & (starts + depth < limits)
            starts = starts[is_active]
            nodes = nodes[is_active]
            limits = limits[is_active]
        starts, sequence_ids = np.concatenate(matches, axis=1)
        order = np.argsort(starts, kind="stable")
        return starts[order], sequence_ids[order]


class _LicenseScanner:
    """Finds phrases and template tokens in texts. Other tokens are skipped because they cannot affect containment."""

    def __init__(self, passages: list[str], phrases: Mapping[str, str]):
        patterns = _split_words(pa.array([*passages, *phrases], pa.string()))
        if (patterns.counts[: len(passages)] < 2).any() or not patterns.counts.all():
            raise ValueError("a template needs two words, and a phrase one")
        sequences = [
            tuple(ids.tolist())
            for ids in np.split(patterns.ids, patterns.offsets[1:])[:-1]
        ]
        token_ids: dict[tuple[int, ...], int] = {}
        self.template_tokens = [
            [token_ids.setdefault(token, len(token_ids)) for token in _to_ngrams(ids)]
            for ids in sequences[: len(passages)]
        ]
        self._vocabulary = patterns.vocabulary
        self._labels = pa.array(list(phrases.values()), pa.string())
        self._tokens = _Trie(list(token_ids), len(patterns.vocabulary) + 1)
        self._phrases = _Trie(sequences[len(passages) :], len(patterns.vocabulary) + 1)

    def scan(self, texts: pa.Array) -> Columns:
        """Return each text's word count and its matched phrases and tokens, with their word positions."""
        words = _split_words(texts)
        unknown_id = len(self._vocabulary)
        ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(unknown_id)
            .to_numpy()[words.ids]
        )
        candidates = np.flatnonzero(ids != unknown_id)

        def match_per_text(
            trie: _Trie, labels: pa.Array | None = None
        ) -> tuple[pa.Array, pa.Array]:
            starts, sequence_ids = trie.find(
                ids, candidates, words.offsets[words.owners[candidates] + 1]
            )
            offsets = np.searchsorted(starts, words.offsets)
            values = sequence_ids if labels is None else labels.take(sequence_ids)
            return to_list_array(
                starts - words.offsets[words.owners[starts]], offsets
            ), to_list_array(values, offsets)

        columns = (
            *match_per_text(self._phrases, self._labels),
            *match_per_text(self._tokens),
        )
        return {
            "n_words": words.counts,
            **dict(
                zip(("phrase_starts", "phrase_labels", "places", "tokens"), columns)
            ),
        }


def _to_ngrams(words: tuple[int, ...]) -> list[tuple[int, ...]]:
    width = len(words) if len(words) <= NAME_WORDS else TOKEN_WORDS
    return [words[start : start + width] for start in range(len(words) - width + 1)]
