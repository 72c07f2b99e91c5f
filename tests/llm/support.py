"""Helpers for building synthetic corpora and loading stored ones in corpus operator tests."""

import os
import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    document _document key _key spans kept size draw weight budget epoch rule host path verdict
    node component first bucket scan redacted strength score part position place count best
""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def folder(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def stored(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame, adding a column for each conflicting name not already in the schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_columns).repartition(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text from a synthetic vocabulary of a few thousand words."""
    syllables = "ba ke li mo nu ra se ti vo wü an el ir on".split()
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_rows(text: str) -> list[tuple]:
    """Return null and blank texts, duplicate rows, and `text` under null and duplicate IDs."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n"),
        (None, None),
        (None, text),
        (None, generate_text(9003, 40)),
        (9004, text),
        (9004, generate_text(9004, 40)),
        *[(9005, generate_text(9005, 60))] * 3,
    ]


def whitespace_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def alphanumeric_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def word_ngrams(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
