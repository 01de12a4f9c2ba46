"""Small synthetic corpora and reference implementations for tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from roadflow.llm.encoding import tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "band block bucket component count group label n_bytes n_tokens payload rank score segment "
    "share size start statistics term"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' own."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    extra_cols = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in struct_type.names
    ]
    return df.select("*", *extra_cols)


def corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return table(spark, rows, "doc_id long, text string")


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Return `num_words` random words separated by spaces."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case (doc_id, text) rows.

    Covers null, empty, blank, non-Latin and very long texts, duplicate rows, and duplicate and
    null IDs.
    """
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n "),
        (-4, "Ünïcödé ΣΊΣΥΦΟΣ 漢字　かな 🙂 x é"),
        (-5, random_text(random.Random(0), 60_000)),
        (-6, "the same row"),
        (-6, "the same row"),
        (-7, "a first version"),
        (-7, "a second version"),
        (-7, None),
        (None, "a text without an id"),
        (-(2**63), "the smallest id"),
        (2**63 - 1, "the largest id"),
    ]


def deduplicate_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def extract_words(text: str | None, pattern: str) -> list[str]:
    """Return all matches of `pattern` after lowercasing ASCII letters."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def reference_token_ids(vocabulary: str, texts: list[str | None]) -> list[list[int]]:
    """Return the expected token IDs for each text by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
