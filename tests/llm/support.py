"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]
_SYLLABLES = "ka lo mi ren tu sha vé ör ni pa quo zé ß dra 語".split()
# Column names that the operators also use.
CONFLICTING_COLUMN_NAMES = "label matches secrets score n_words n_tokens start length piece bucket kind old new kept".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_random_text(seed: int, n_words: int) -> str:
    """Generate a random word sequence that is unlikely to be repeated by another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Return rows with nulls, blanks, unusual characters, extreme IDs, duplicate IDs and texts, and two very long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "ONE"),
        (
            9006,
            "a\x00b \x00 no break wide　space   \x85 \x1c emoji\U0001f600 İß\n\nend ",
        ),
        (None, make_random_text(9007, 70)),
        (None, None),
        (9008, make_random_text(9008, 80)),
        (9008, make_random_text(9008, 80)),
        (9009, make_random_text(9009, 60)),
        (9009, make_random_text(9010, 60)),
        (9009, None),
        (9011, make_random_text(9008, 80)),
        (-(2**63), make_random_text(9012, 55)),
        (2**63 - 1, make_random_text(9012, 55)),
        (9013, make_random_text(9013, 120_000)),
        (9014, "x" * 30_000),
    ]


def index_documents_by_id(rows: Iterable[Row]) -> dict[int, str]:
    """Map each non-null ID to its text, ordered by ID. For duplicate IDs, keep the text that sorts last."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def table(spark: SparkSession, rows: Iterable[tuple], **column_types: str) -> DataFrame:
    columns = list(zip(*rows)) or [[]] * len(column_types)
    return spark.createDataFrame(
        pa.table(columns, schema=pa.schema(column_types.items()))
    ).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    extra_columns = (
        f"'extra' as {name}" for name in [*CONFLICTING_COLUMN_NAMES, "`odd.name`"]
    )
    return table(spark, rows, doc_id="int64", text="string").selectExpr(
        "*", *extra_columns
    )
