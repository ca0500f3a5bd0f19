"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import make_df

SYLLABLES = ("an", "the", "or", "ing", "st", "re", "on", "ly", "ha", "ed", "ou", "in")


def generate_text(
    seed: int, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate `num_words` random words with occasional punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    ).rstrip()


# Edge cases for word splitting and tokenization, plus one very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "word",
    "  two  spaces, " + " " * 40 + "many,\ttabs \t and \n\n lines ",
    "no\u00a0break \u00a0  ideographic\u3000  next\u0085  line\u2028  file\x1c  separator",
    "café déjà e\u0301 İß 週末 です 🙂 \x00 \ufffd it's 12 345",
    "<s> </s>  <unk> <0x41>  <|endoftext|>  end",
    "x" * 20_000,
    generate_text(0, 30_000),
]


def documents(
    spark: SparkSession, texts: list[str | None], *conflicting_columns: str
) -> DataFrame:
    """Build a document DataFrame with zero-based IDs and optional columns to test name collisions."""
    return add_conflicting_columns(
        make_df(spark, "doc_id long, text string", *enumerate(texts)),
        *conflicting_columns,
    )


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add a constant string column for each of the given names."""
    return df.withColumns(dict.fromkeys(column_names, lit("other")))


def collect_sorted_by_doc_id(df: DataFrame) -> list:
    """Collect the rows sorted by `doc_id`."""
    return sorted(df.collect(), key=lambda row: row.doc_id)
