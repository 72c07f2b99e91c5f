"""Reports that run each corpus operator on a full table, reducing long outputs to counts and hashes.

The hashes allow row-by-row comparison between two runs, or against another implementation.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from trendloom.llm import quality_ranking, quality_rules
from trendloom.llm.chat_format import format_conversations
from trendloom.llm.chat_templates import parse_chatml, unescape
from trendloom.llm.decontamination import find_contamination
from trendloom.llm.licenses import EXACT_NOTICES, find_notices
from trendloom.llm.mixing import count_copies, cyclic_weights
from trendloom.llm.near_duplicates import group_near_duplicates
from trendloom.llm.repeated_spans import remove_repeated_spans
from trendloom.llm.secret_scan import (
    KINDS,
    STRICT_PATTERNS,
    SecretScanner,
    common_words,
    find_secrets,
)
from trendloom.llm.steps import iter_chunks
from trendloom.llm.texts import total_span_length
from trendloom.llm.url_filter import ALLOW, BLOCK, evaluate_urls
from trendloom.sources.tables import Tables

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)
# URL filter rules for crawled pages, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

_CHAT_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `labels`, `pages` or `conversations` table."""
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def _count(items: Column | str) -> Column:
    return F.size(items).cast("long")


def _listed(items: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(items)), ",")


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings repeated in the corpus."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("spans")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _summarize_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        for role, text in parse_chatml(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(part["text"])
        totals["rewrites_history"] |= part["rewrites_history"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}


def summarize_formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations, then parse the output and hash its turns and loss-span text.

    A hash must be computed sequentially, so all parts of a split conversation stream through one
    task. Unsplit conversations are hashed without that shuffle.
    """
    schema = DataType.fromDDL(_CHAT_SUMMARY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _summarize_conversation(*chat)
            for chat in groupby(parts, lambda part: part["conv_id"])
        )
        return (
            pa.RecordBatch.from_pylist(chunk, arrow_schema)
            for chunk in iter_chunks(rows)
        )

    formatted_df = format_conversations(conversations).drop("turns")
    unsplit_df = formatted_df.where("is_whole")
    split_df = formatted_df.where("NOT is_whole")
    sorted_df = split_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return unsplit_df.mapInArrow(summarize_partition, schema).union(
        sorted_df.mapInArrow(summarize_partition, schema)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's number of words in benchmark 10-grams, and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_span_length(F.col("spans")).alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(_listed(F.col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (F.size("spans") > 0).alias("contaminated"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact license matches, all license labels and highest similarity."""
    notices_df = find_notices(read_table(spark, data_dir, "documents"))
    exact_matches = F.filter(
        "matches", lambda match: match["notice"] < len(EXACT_NOTICES)
    )
    return notices_df.withColumn("exact", exact_matches).select(
        "doc_id",
        "n_words",
        _count("exact").alias("n_base"),
        F.array_min("exact.word").alias("first_word"),
        F.array_max("exact.word").alias("last_word"),
        _listed(F.col("exact.label")).alias("base_labels"),
        _listed(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def quality_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted quality, holding out 25% of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    preferences = quality_ranking.preferences_from_labels(labels.where(~is_held_out))
    ranked_df = quality_ranking.rank_documents(
        docs, quality_ranking.fit_ranker(docs, preferences)
    )
    predicted = F.col("kept").cast("int").alias("predicted")
    return ranked_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "strength"
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a reweighted, corpus-sized mix."""
    docs = read_table(spark, data_dir, "documents")
    return count_copies(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's host, path, applied rule and verdict."""
    rules = pa.table(list(zip(*URL_RULES)), names=["verdict", "host", "path"])
    return evaluate_urls(
        read_table(spark, data_dir, "pages"), spark.createDataFrame(rules)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's strict pattern matches and the spans of all its secrets.

    A strict pattern's span covers the full match, so an assignment's span includes the key name.
    """
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), secret["kind"])
        fields = F.struct(secret["match_start"], rank, secret["end"], secret["kind"])
        return fields.cast("struct<start: long, rank: long, end: long, kind: string>")

    def format_spans(secrets: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(secrets, to_sortable_span))
        span_strings = F.transform(
            sorted_spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return find_secrets(docs, SecretScanner(common_words(docs))).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in STRICT_PATTERNS),
        F.sha2(format_spans(filter_by_kind(*STRICT_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_max("secrets.bits").alias("max_guess_bits"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication retains it."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, similarity to positively labelled ones, and filter result."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_rules.evaluate_quality(
        docs, quality_rules.fit_to_labels(docs, labels)
    )
