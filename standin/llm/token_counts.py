"""Exact token counts for a byte-level BPE tokenizer, using two transducers instead of the merge loop.

The first transducer splits characters into pre-tokens according to the tokenizer's split pattern. The
second reads the bytes of the pre-tokens, and each transition emits the number of tokens it finalizes.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from enum import IntEnum
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from standin.llm.arrays import flatten_strings, counts_to_offsets
from standin.llm.execution import (
    LARGE_BLOCK_BYTES,
    Columns,
    map_blocks,
    select_id_and_text,
)
from standin.llm.transducers import Transducer

# Terminates each text and replaces each special token. This byte never occurs in valid UTF-8.
_TEXT_SEPARATOR = b"\xff"
_PIECE_END_SYMBOL = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each text, in one pass without a shuffle.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token within a
    text counts as one token. Each input row produces one output row, including duplicate rows and null
    ids; other columns are ignored. A null text is treated as empty. Texts are never truncated.

    Args:
        tokenizer_path: A ``tokenizers`` JSON file, read on the driver and then broadcast.

    Raises:
        ValueError: The tokenizer is not a plain byte-level BPE.
    """
    tokenizer_config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(tokenizer_config)
    )

    def count_block(block: pa.RecordBatch) -> Columns:
        return {
            "n_bytes": np.diff(flatten_strings(block["text"])[1]),
            "n_tokens": broadcast_counter.value.count(block["text"]),
        }

    counts_df = map_blocks(
        select_id_and_text(docs),
        count_block,
        "doc_id long, n_bytes long, n_tokens long",
        LARGE_BLOCK_BYTES,
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


class TokenCounter:
    """A tokenizer compiled to transducers. Each worker caches its compiled transitions across tasks."""

    def __init__(self, tokenizer_config: dict):
        model = tokenizer_config["model"]
        pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
        added_tokens = tokenizer_config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or any(
                [
                    tokenizer_config["normalizer"],
                    pre_tokenizer["add_prefix_space"],
                    *map(model.get, unsupported_options),
                ]
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(
                "only byte-level BPE tokenizers without normalizer, affixes or stripping can be compiled"
            )
        self._merges = _MergeRules(model["merges"])
        special_tokens = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        self._specials = re.compile(
            b"|".join(map(re.escape, special_tokens or [_TEXT_SEPARATOR]))
        )

    @cached_property
    def _splitter(self) -> Transducer:
        return Transducer("start", _split_step, len(_CharClass) + 1)

    @cached_property
    def _merger(self) -> Transducer:
        return Transducer(_MergeRules.START, self._merges.step, 2 * _PIECE_END_SYMBOL)

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.zeros(0x110000, np.uint8)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        plain_texts, special_counts = zip(
            *(
                self._specials.subn(_TEXT_SEPARATOR, text)
                for text in texts.cast(pa.binary()).to_pylist()
            )
        )
        joined = _TEXT_SEPARATOR.join([*plain_texts, b""])
        data = np.frombuffer(joined, np.uint8)
        symbols = data.astype(np.uint16)
        symbols[self._piece_starts(joined) - 1] |= _PIECE_END_SYMBOL
        text_offsets = counts_to_offsets(
            np.array([len(text) + 1 for text in plain_texts])
        )
        return (
            np.diff(self._merger.run(symbols).total_before(text_offsets))
            + special_counts
        )

    def _piece_starts(self, joined: bytes) -> np.ndarray:
        """Return the byte offsets at which a pre-token or separator starts."""
        text = joined.decode(errors="surrogateescape")
        code_points = np.frombuffer(
            text.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        if not (char_classes := self._kinds[code_points]).all():
            for code_point in np.unique(code_points[char_classes == 0]).tolist():
                self._kinds[code_point] = _classify_char(chr(code_point))
            char_classes = self._kinds[code_points]
        split_flags = self._splitter.run(char_classes).outputs.ravel()
        is_start = (split_flags[: len(char_classes)] & _HERE) | (
            split_flags[1 : len(char_classes) + 1] & _ONE_BACK
        )
        return np.flatnonzero(np.frombuffer(joined, np.uint8) & 0xC0 != 0x80)[
            is_start != 0
        ]


# The contractions 's 't 'm 'd 're 've 'll are separate pre-tokens, so their letters get their own character classes.
_CharClass = IntEnum(
    "_Kind", "BREAK SPACE BLANK DIGIT OTHER APOSTROPHE LETTER STMD RV E L"
)
_FIXED_CHAR_CLASSES = {
    _TEXT_SEPARATOR.decode(errors="surrogateescape"): _CharClass.BREAK,
    " ": _CharClass.SPACE,
    "'": _CharClass.APOSTROPHE,
    **dict.fromkeys("stmd", _CharClass.STMD),
    **dict.fromkeys("rv", _CharClass.RV),
    "e": _CharClass.E,
    "l": _CharClass.L,
}
_CONTRACTIONS = {
    ("'", _CharClass.STMD): "start",
    ("'", _CharClass.RV): "'r",
    ("'", _CharClass.L): "'l",
    ("'r", _CharClass.E): "start",
    ("'l", _CharClass.L): "start",
}
_HERE, _ONE_BACK = 1, 2


def _classify_char(character: str) -> _CharClass:
    """Classify a character by probing the library's pre-tokenizer, so both use the same Unicode version."""
    if character in _FIXED_CHAR_CLASSES:
        return _FIXED_CHAR_CLASSES[character]
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_by_probe = {
        "a": _CharClass.LETTER,
        "1": _CharClass.DIGIT,
        "!": _CharClass.OTHER,
    }
    return next(
        (
            kind
            for probe, kind in class_by_probe.items()
            if len(pre_tokenize(probe + character)) == 1
        ),
        _CharClass.BLANK,
    )


def _split_step(state: str, kind: int) -> tuple[str, int]:
    """Apply one transition of the split pattern's transducer.

    Returns the next state and flags for whether a pre-token starts at this character or the previous one.
    """
    if (state, kind) in _CONTRACTIONS:
        return _CONTRACTIONS[state, kind], 0
    if state in ("'r", "'l"):
        next_state, split_flags = _split_step("letters", kind)
        return next_state, split_flags | _ONE_BACK
    in_whitespace = state in ("space", "blank", "run to space", "run to blank")
    if kind == _CharClass.BREAK:
        return "start", _HERE
    if kind in (_CharClass.SPACE, _CharClass.BLANK):
        whitespace_state = "space" if kind == _CharClass.SPACE else "blank"
        return (
            (f"run to {whitespace_state}", 0)
            if in_whitespace
            else (whitespace_state, _HERE)
        )

    run_state = (
        "letters"
        if kind >= _CharClass.LETTER
        else "digits" if kind == _CharClass.DIGIT else "symbols"
    )
    # Split off the last character of a whitespace run. If it is a space, it joins the next pre-token.
    backtrack_flag = _ONE_BACK if state.startswith("run to") else 0
    if state.endswith("space") or run_state == ("symbols" if state == "'" else state):
        return run_state, backtrack_flag
    return ("'" if kind == _CharClass.APOSTROPHE else run_state), backtrack_flag | _HERE


class _MergeRules:
    """The merges of a BPE model, expressed as the transitions of a deterministic transducer.

    A token sequence is the encoding of its bytes if and only if every adjacent pair is (Berglund and
    van der Merwe, 2023). A state therefore tracks the candidate start positions of the current token.
    Each candidate is a triple: the bytes read since that position, a bitmask of the tokens with that
    prefix that may follow the previous token, and the number of preceding tokens not yet emitted.
    """

    START = (((b"", -1, 0),), 0)

    def __init__(self, merges: list):
        printable_bytes = [
            code for code in range(256) if chr(code) in ByteLevel.alphabet()
        ]
        unicode_to_byte = {
            256 + index: code
            for index, code in enumerate(sorted(set(range(256)) - set(printable_bytes)))
        }
        pairs = [
            [
                part.translate(unicode_to_byte).encode("latin-1")
                for part in (pair.split() if isinstance(pair, str) else pair)
            ]
            for pair in merges
        ]
        self._tokens = sorted(
            {bytes([code]) for code in range(256)}
            | {left + right for left, right in pairs}
        )
        if len(self._tokens) != 256 + len(pairs):
            raise ValueError("every token must come from exactly one merge")
        token_to_index = {token: index for index, token in enumerate(self._tokens)}
        merged_tokens = [token_to_index[left + right] for left, right in pairs]
        self._never = len(pairs)
        self._ranks, self._lefts, self._rights = np.full(
            (3, len(self._tokens)), -1, np.int32
        )
        self._ranks[merged_tokens] = np.arange(len(pairs))
        self._lefts[merged_tokens] = [token_to_index[left] for left, _ in pairs]
        self._rights[merged_tokens] = [token_to_index[right] for _, right in pairs]

    @cached_property
    def _left_edges(self) -> tuple[np.ndarray, ...]:
        """Parallel arrays of (token, subtoken on the left spine of its merge tree, rank of the merge that consumes it)."""
        tokens = np.arange(len(self._tokens))
        levels = [(tokens, tokens, np.full(len(tokens), self._never, np.int32))]
        while len(levels[-1][0]):
            tokens, subtokens, _ = levels[-1]
            is_merged = self._ranks[subtokens] >= 0
            levels.append(
                (
                    tokens[is_merged],
                    self._lefts[subtokens[is_merged]],
                    self._ranks[subtokens[is_merged]],
                )
            )
        return tuple(map(np.concatenate, zip(*levels)))

    @lru_cache(maxsize=4096)
    def _followers(self, token: int) -> int:
        """Return a bitmask of the tokens that can follow ``token`` without a cross-boundary merge applying first."""
        cross_merge_ranks = np.full(len(self._tokens), self._never + 1, np.int32)
        end_rank = self._never
        while token >= 0:
            merged_tokens = np.flatnonzero(self._lefts == token)
            merged_tokens = merged_tokens[self._ranks[merged_tokens] < end_rank]
            np.minimum.at(
                cross_merge_ranks,
                self._rights[merged_tokens],
                self._ranks[merged_tokens],
            )
            token, end_rank = self._rights[token], self._ranks[token]
        tokens, subtokens, end_ranks = self._left_edges
        allowed = np.ones(len(self._tokens), bool)
        allowed[tokens[cross_merge_ranks[subtokens] <= end_ranks]] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")

    @lru_cache(maxsize=2**16)
    def _with_prefix(self, prefix: bytes) -> tuple[int, int]:
        """Return the start index and count of the sorted tokens that begin with ``prefix``."""
        start = bisect_left(self._tokens, prefix)
        stem = prefix.rstrip(b"\xff")
        stop = (
            bisect_left(self._tokens, stem[:-1] + bytes([stem[-1] + 1]), start)
            if stem
            else len(self._tokens)
        )
        return start, stop - start

    def step(self, state: tuple, symbol: int) -> tuple[tuple, int]:
        """Consume one byte and return the next state and the number of tokens emitted.

        Emits the count that all candidates agree on, or all pending tokens at the end of a pre-token.
        """
        ends_pretoken, byte = divmod(symbol, _PIECE_END_SYMBOL)
        if byte == _TEXT_SEPARATOR[0]:
            return self.START, 0
        (candidates, last_token), next_candidates, completed = state, [], []
        for prefix, mask, pending in candidates:
            next_prefix = prefix + bytes([byte])
            start, count = self._with_prefix(next_prefix)
            mask = (mask or self._followers(last_token)) >> start - self._with_prefix(
                prefix
            )[0] & (1 << count) - 1
            if mask & 1 and self._tokens[start] == next_prefix:
                completed.append((start, pending + 1))
                mask ^= 1
            if mask:
                next_candidates.append((next_prefix, mask, pending))
        if len(completed) != 1:
            raise ValueError("the merges do not give every text exactly one encoding")
        last_token, total = completed[0]
        if ends_pretoken:
            return self.START, total
        # The candidate that starts here uses mask 0 as a sentinel for the followers of the state's last token.
        next_candidates.append((b"", 0, total))
        num_emitted = min(pending for _, _, pending in next_candidates)
        return (
            tuple(
                (prefix, mask, pending - num_emitted)
                for prefix, mask, pending in next_candidates
            ),
            last_token,
        ), num_emitted
