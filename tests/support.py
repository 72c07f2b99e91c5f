"""Helpers for building small tables and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from functools import cached_property
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from trendloom.catalog import Query, get_reference_sql, with_shared_ctes
from trendloom.plans.moods import score_sentiment
from trendloom.plans.text import prepare_tokens
from trendloom.sources.tables import SCHEMAS, Tables

NOON = datetime(2024, 3, 11, 12)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_result_fixture(*queries: Query):
    """Parametrize a test so that `result` holds each query's output on `dataset`."""
    return pytest.mark.parametrize("query", queries)


def at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after `NOON`."""
    return NOON + timedelta(seconds=seconds)


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Missing columns are null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> Path:
    """Write the given tables as multi-file Parquet to mimic large ones; write the rest empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        path = data_dir / f"{name}.parquet"
        n_files = 5 if rows else 1
        path.mkdir()
        for part in range(n_files):
            pq.write_table(
                arrow_table(name, rows[part::n_files]), path / f"{part}.parquet"
            )
    return data_dir


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def payload(text, tags=(), created_at="some time", **fields) -> bytes:
    """Build a synthetic message payload in the platform's JSON format."""
    extended_tweet = {"entities": {"hashtags": [{"text": tag} for tag in tags]}}
    message = {
        "created_at": created_at,
        "text": text,
        "extended_tweet": extended_tweet,
        **fields,
    }
    return json.dumps(message).encode()


def as_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float values first to tolerate floating-point noise."""

    def sort_key(row: tuple) -> tuple[str, list[float]]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted((tuple(row.values()) for row in as_dicts(result)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows are equal, ignoring order. Floating-point values may differ by 1e-9."""
    actual = as_tuples(actual)
    expected = as_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def group_rows(rows: list[dict], *keys: str) -> dict:
    """Group rows by a single key's value, or by a tuple of values for multiple keys."""
    groups: dict = {}
    for row in rows:
        key = tuple(row[name] for name in keys)
        groups.setdefault(key[0] if len(keys) == 1 else key, []).append(row)
    return groups


def expected_vocabulary(documents: Iterable[list[str]]) -> dict[str, int]:
    """Return the default vocabulary for the token lists as token counts, in index order."""
    term_freq, doc_freq = Counter(), Counter()
    for tokens in documents:
        term_freq.update(tokens)
        doc_freq.update(set(tokens))
    ranked_tokens = sorted(
        (-term_freq[token], token) for token in term_freq if doc_freq[token] >= 3
    )
    return {token: -neg_count for neg_count, token in ranked_tokens[:500]}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is final once `df` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class Dataset:
    """A directory of tables that can be queried from Spark, DuckDB and plain Python."""

    def __init__(self, spark: SparkSession, data_dir: Path):
        self.folder = str(data_dir)
        self.tables = Tables(spark, self.folder)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            path = Path(self.tables.path(name))
            files = path / "*.parquet" if path.is_dir() else path
            self._database.read_parquet(str(files)).create_view(name)

    def run(self, query: Query) -> DataFrame:
        """Run the query on Spark."""
        return query(self.tables.spark, self.folder)

    def sql(self, statement: str) -> pa.Table:
        """Run a SQL statement on DuckDB."""
        return self._database.sql(statement).to_arrow_table()

    def rows(self, cte_names: str, statement: str) -> list[dict]:
        """Run a SQL statement that uses the library's shared CTEs and return its rows."""
        return as_dicts(
            self.sql(with_shared_ctes(f"-- uses: {cte_names}\n{statement}"))
        )

    def expected(self, query: Query) -> list[dict]:
        """Return the rows produced by the query's reference SQL."""
        return as_dicts(self.sql(get_reference_sql(query)))

    @cached_property
    def posts(self) -> dict[int, dict]:
        """Deduplicated posts keyed by ID, each with its set of lowercased `tags`."""
        return {
            post["post_id"]: post
            | {"tags": {tag.lower() for tag in post["hashtags"] or () if tag}}
            for post in as_dicts(self.sql("FROM posts"))
        }

    @cached_property
    def post_tokens(self) -> dict[int, list[str]]:
        """Tokens of each post with non-null text, keyed by post ID."""
        return {row["post_id"]: row["tokens"] for row in self.expected(prepare_tokens)}

    @cached_property
    def vocabulary(self) -> dict[str, int]:
        """Vocabulary built from the post tokens."""
        return expected_vocabulary(self.post_tokens.values())

    @cached_property
    def polarities(self) -> dict[int, float]:
        """Sentiment polarity of each post with non-null text, keyed by post ID."""
        scored_rows = self.expected(score_sentiment)
        return {
            row["post_id"]: row["polarity"]
            for row in scored_rows
            if row["n_hits"] is not None
        }

    @cached_property
    def term_posts(self) -> dict[str, list[int]]:
        """IDs of the posts that match each tracked term."""
        matches = self.rows(
            "post_texts, text_terms",
            "SELECT term, list(post_id) FILTER (post_id IS NOT NULL) AS ids FROM term_names "
            "LEFT JOIN text_terms USING (term) LEFT JOIN distinct_posts USING (text) GROUP BY term",
        )
        return {row["term"]: row["ids"] or [] for row in matches}

    @cached_property
    def record_tokens(self) -> dict[tuple[int, int], list[str]]:
        """Tokens of each record with non-null text, keyed by partition and offset."""
        records = self.rows(
            "message_texts, text_tokens",
            "SELECT partition_id, record_offset, list(token) FILTER (token IS NOT NULL) AS tokens "
            "FROM messages LEFT JOIN text_tokens USING (text) WHERE text IS NOT NULL GROUP BY ALL",
        )
        return {
            (row["partition_id"], row["record_offset"]): row["tokens"] or []
            for row in records
        }
