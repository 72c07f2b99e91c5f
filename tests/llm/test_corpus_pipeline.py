"""Test each pipeline stage with targeted cases. The texts and the credential are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.support import (
    documents,
    folder,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    stored,
    table,
)
from trendloom.llm.secret_scan import SecretScanner
from trendloom.llm.steps import store
from trendloom.session import temporary_settings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels_df = table(
        spark, "doc_id long, quality int, toxic int", [(n, 1, 0) for n in range(20)]
    )
    labels_df.write.parquet(str(path / "labels.parquet"))
    benchmark_df = table(
        spark, "item_id long, text string", [(1, generate_text(777, 15))]
    )
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def collect_stage_outputs(spark, rows: list[tuple], sf_dir: str) -> list[list]:
    docs = input_df = table(spark, SCHEMA, rows)
    outputs = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = store(stage(spark, docs, sf_dir))
        outputs.append(docs.collect())
    return outputs


def test_each_stage_affects_only_its_target_rows(spark, tables):
    rows = [(n, generate_text(n, 150)) for n in range(100)] + edge_case_rows(
        "too short"
    )
    rows += [
        (100, generate_text(100, 150).replace(" ", "$$$ ")),
        (101, generate_text(7, 145)),
    ]
    rows += [
        (102, f"{generate_text(102, 80)} {generate_text(777, 12)}"),
        (103, f"{generate_text(103, 80)} token=zq81kd7"),
    ]
    rows += [(104, generate_text(104, 20_000))]
    input_rows = [
        (*row, None, ["a", "b", None][n % 3], None) for n, row in enumerate(rows)
    ]
    outputs = collect_stage_outputs(spark, input_rows, tables)
    id_counts = [Counter(row.doc_id for row in output) for output in outputs]
    assert [before - after for before, after in zip(id_counts, id_counts[1:5])] == [
        {100: 1, 9000: 1, 9001: 1, 9002: 1, 9004: 1, None: 2},
        {101: 1, 9005: 2},
        {102: 1},
        {},
    ]
    (redacted,) = set(outputs[4]) - set(outputs[3])
    assert redacted.text.endswith("token=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    assert id_counts[5].keys() < id_counts[4].keys() and max(id_counts[5].values()) in (
        2,
        3,
    )


def test_all_stages_handle_empty_input(spark, tables):
    assert not any(collect_stage_outputs(spark, [], tables))


@pytest.mark.parametrize("name", ["near_duplicates", "decontamination", "secret_scan"])
def test_downstream_stage_in_isolation_preserves_null_and_empty_texts(
    spark, tables, name
):
    rows = [(*row, None, None, None) for row in edge_case_rows(None)]
    docs = table(spark, SCHEMA, rows)
    expected = (
        Counter(set(collect_row_counts(docs)))
        if name == "near_duplicates"
        else collect_row_counts(docs)
    )
    assert (
        collect_row_counts(dict(corpus_pipeline.STAGES)[name](spark, docs, tables))
        == expected
    )


@pytest.fixture
def calls(spark, tmp_path, monkeypatch) -> list[str]:
    """Record calls to two stub stages over ten documents. The second fails on its first write."""
    documents(spark, enumerate("abcdefghij")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    call_log = []

    def filter_even_ids(spark, docs, sf_dir):
        call_log.append("even")
        return docs.filter("doc_id % 2 = 0")

    def filter_small_ids(spark, docs, sf_dir):
        call_log.append("small")
        return docs.filter(
            "doc_id < 5" if len(call_log) > 2 else "doc_id < 5 OR raise_error('lost')"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("small", filter_small_ids)],
    )
    return call_log


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, calls, capsys):
    argv = [str(tmp_path), str(tmp_path / "mix"), "--stages", str(tmp_path / "stages")]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        with pytest.raises(PySparkException, match="lost"):
            corpus_pipeline.main(argv)
        corpus_pipeline.main(argv)
        with pytest.raises(SystemExit):
            corpus_pipeline.main(argv)
    assert calls == ["even", "small", "small"]
    assert capsys.readouterr().out == "even: 5 rows\nsmall: 3 rows\n"
    assert sorted(row.text for row in spark.read.parquet(argv[1]).collect()) == list(
        "ace"
    )
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.stage_outputs(spark, folder(), argv[-1])


def test_pipeline_filters_deduplicates_and_redacts_stored_corpus(spark):
    mixed_rows = corpus_pipeline.run(spark, folder()).collect()
    texts = {row.doc_id: row.text for row in mixed_rows}
    low_quality_ids = {
        doc_id
        for doc_id, quality in stored("labels", "doc_id", "quality")
        if not quality
    }
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows) > 500
    assert len(set(texts.values())) == len(texts)
    assert len(low_quality_ids & texts.keys()) <= 0.05 * len(low_quality_ids)
    assert not any(map(SecretScanner().find, texts.values()))
