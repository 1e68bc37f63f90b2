"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from standin.session import create_local_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "on", "dri", "pa", "zu", "ñe"]

# Names that collide with the operators' output and intermediate columns.
CLASHING_NAMES = [
    *"score label weight draw digest _digest owner rank id row length offset size kept leaks secrets".split(),
    *"text_hash PASSED is_first first_id original component_id sequence_id a.b".split(),
]


def words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(seed, num_words=120):
    return " ".join(words(seed, num_words))


def edge_case_rows(long_text_words=40_000):
    """Return rows with null, empty, blank, non-ASCII and very long text, null and extreme IDs, and duplicate IDs and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "one"),
        (5, "Zwölf 漢字 😀 é \x00 no break\x1cİ ΟΔΟΣ it's <|endoftext|> 12,5"),
        (6, random_text("long", long_text_words)),
        (7, random_text("repeated row")),
        (7, random_text("repeated row")),
        (8, random_text("same id")),
        (8, random_text("other text")),
        (None, random_text("no id")),
        (None, None),
        (-(2**62), random_text("negative id")),
        (2**62, random_text("large id")),
    ]


def frame(spark, rows, partitions=3):
    """Create a repartitioned DataFrame of (doc_id, text) rows, plus a null column and the ``CLASHING_NAMES`` columns."""
    docs_df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return docs_df.withColumns(
        {"n_chars": F.lit(None).cast("long")}
        | dict.fromkeys(CLASHING_NAMES, F.lit("mine"))
    )


def read_parquet_rows(data_dir, table="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_counts = Counter(map(repr, zip(*df.toArrow().to_pydict().values())))
    expected_counts = Counter(repr(tuple(row)) for row in expected)
    unexpected, missing = (
        sorted(rows, key=len)[:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        actual_counts == expected_counts
    ), f"surplus: {unexpected}\nmissing: {missing}"
