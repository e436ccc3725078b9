"""Small corpora. All their texts are made up for the tests."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key words size draw slice score statistics shard slot part start end bytes anchor fingerprint first"
    " position digest host template count kept n_words learned target copy".split()
)


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate lines of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pé ri so tu vö".split()

    def generate_word() -> str:
        word_id = int(vocabulary ** rng.random())
        return "".join(syllables[int(digit, 16)] for digit in f"{word_id:x}")

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    ).strip()


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, duplicate IDs and rows, unusual characters, and periodic or very long text."""
    return [
        (101, None),
        (102, ""),
        (103, " \t\n\x0b\x0c\r "),
        (104, "One"),
        (105, "ÄB c d K İ ΣΑΣ 😀 é ́x a\x00b \x1c x\x01 <|endoftext|> it's 42"),
        (None, generate_text(901, 70)),
        (None, generate_text(902, 70)),
        (None, None),
        (106, generate_text(903, 80)),
        (106, generate_text(903, 80)),
        (106, generate_text(904, 80)),
        (-7, generate_text(903, 80)),
        (107, "ha " * 400),
        (2**62, generate_text(905, 60_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions in the operators."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("other")))
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def make_labelled_documents(count: int) -> list[tuple[int, str, int]]:
    """Return (doc_id, text, quality) tuples. Every fourth text is corrupted in one of three ways."""
    corruptions = (
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: "### ".join(words),
    )
    texts = [generate_text(seed, 60 + seed % 90) for seed in range(count)]
    return [
        (n, text, 1) if n % 4 else (n, corruptions[n % 3](text.split()), 0)
        for n, text in enumerate(texts)
    ]
