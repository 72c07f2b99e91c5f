"""Compare stripe-based co-occurrence counts with brute-force counts. All words are synthetic."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from trendloom.operators import stripes
from trendloom.operators.lots import write_chunks
from trendloom.session import temporary_settings

WORDS = ["".join(letters) for letters in product("bcdfgh", repeat=2)]


def test_chunks_respect_word_limit_with_duplicate_rows(spark):
    df = spark.range(0, 600, 1, 2).selectExpr(
        "array_repeat('w', if(id < 500, 60, 900)) AS words"
    )
    chunks_df = write_chunks(df, "words", 5000).selectExpr("lot", "size(words) AS n")
    sizes = [size for _, size in chunks_df.groupBy("lot").sum("n").collect()]
    assert max(sizes) <= 5000 and sum(sizes) == 500 * 60 + 100 * 900


def test_cooccurrences_are_aggregated_into_one_row_per_item(spark, monkeypatch):
    monkeypatch.setattr(stripes, "PAIRS_AT_A_TIME", 100)
    rng = random.Random(0)
    rows = [[rng.sample(WORDS, rng.randrange(12)) for _ in "lr"] for _ in range(300)]
    rows += [[["lone"], ["once"]], [["lone"], []]]
    df = spark.createDataFrame(rows, "a array<string>, b array<string>")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        actual, terms_df = stripes.count_stripes(
            write_chunks(df, "b", 1000), "a", "b", 2
        )
    actual, terms = actual.collect(), {
        row.partner: row.term for row in terms_df.collect()
    }
    item_counts = Counter(item for left, _ in rows for item in left)
    assert sorted((row.item, row.n_item) for row in actual) == sorted(
        item_counts.items()
    )
    pair_counts = Counter(pair for row in rows for pair in product(*row))
    assert sorted(
        ((row.item, terms[term_id]), n)
        for row in actual
        for term_id, n in zip(row.partners, row.n_both)
    ) == sorted((pair, n) for pair, n in pair_counts.items() if n >= 2)
