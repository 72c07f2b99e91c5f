"""Test that reports that do not depend on a model match their reference SQL."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import folder, edge_case_rows, generate_text
from tests.support import assert_same_rows
from trendloom.catalog import get_reference_sql
from trendloom.llm import queries

REPORTS = [
    queries.repeated_span_report,
    queries.contamination_report,
    queries.url_report,
    queries.near_duplicate_report,
]
COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
}
# All texts and URLs are synthetic.
EDGE_CASE_ROWS = {
    "documents": [
        (1, generate_text(1, 300)),
        (2, generate_text(1, 290).title()),
        (3, f"{generate_text(3, 80)}\n{generate_text(1, 70)}"),
        (4, "😀" * 51),
        (5, "Two\tWORDS"),
        (6, "two words"),
        (7, "x" * 200),
        *edge_case_rows(generate_text(1, 250)),
    ],
    "benchmark": [
        (10, generate_text(1, 12)),
        (9, generate_text(1, 30)),
        (9, "two, words"),
        (None, "😀" * 51),
    ],
    "pages": [
        (1, "HTTP://WWW.Example.com/en/a?b"),
        (2, "x://a.example.com/en/#c"),
        (3, "x://badexample.com/en/"),
        (4, "example.com/en/"),
        *[(5, "x://a.net/fr/")] * 2,
        (None, None),
    ],
}


@pytest.fixture(scope="module", params=["stored", "odd", "empty"])
def tables(request, tmp_path_factory) -> str:
    if request.param == "stored":
        return folder()
    path = tmp_path_factory.mktemp(request.param)
    for name, columns in COLUMNS.items():
        rows = EDGE_CASE_ROWS[name] if request.param == "odd" else []
        schema = pa.schema(zip(columns, (pa.int64(), pa.string())))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], schema
        )
        pq.write_table(arrow_table, path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(spark, tables, report):
    conn = duckdb.connect()
    for name in COLUMNS:
        conn.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    result = report(spark, tables)
    expected = conn.sql(get_reference_sql(report)).to_arrow_table()
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
