"""Fit a separate topic model per group of documents, such as per window or per tracked term.

Groups vary widely in size. Those within the size limit are fitted in parallel in one stage, each
within a single task. Larger ones stay distributed and are trained together, with one Spark job per
iteration. Both strategies apply the same updates and use every document in every iteration.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendloom.operators.lda import TopicSettings
from trendloom.operators.online_lda import (
    TopicWeights,
    encode_blocks,
    fit_models,
    packed,
)
from trendloom.operators.vocabulary import choose_vocabulary
from trendloom.sources.workspace import materialize

# Maximum documents plus tokens for a single-task fit: about 50 MB of arrays and ten seconds.
MAX_TASK_SIZE = 1_000_000
MAX_TASK_SIZE_SETTING = "spark.trendloom.topics.maxTaskSize"
# Approximate number of large-group models sent to the tasks at a time, at about 20 KB each.
MAX_MODELS_AT_ONCE = 1000

_FIT_SCHEMA = "topic int, place int, token string, weight double, token_count bigint"


def _init_model(vocabulary: pa.Table, settings: TopicSettings) -> TopicWeights:
    return TopicWeights.random(
        vocabulary["token"].to_pylist(), settings.n_topics, settings.seed
    )


def _describe_topics(
    model: TopicWeights, vocabulary: pa.Table, settings: TopicSettings
) -> pa.Table:
    ranked = model.ranked_tokens(settings.top_tokens)
    entries = vocabulary.take(ranked["term_index"])
    keyed = ranked.drop_columns("term_index").add_column(0, "key", entries["key"])
    return keyed.append_column("token_count", entries["token_count"])


def _fit_within_tasks(documents: DataFrame, settings: TopicSettings) -> DataFrame:
    schema = StructType([documents.schema["key"], *StructType.fromDDL(_FIT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table, vocabulary: pa.Table) -> pa.Table:
        if not vocabulary.num_rows:
            return pa.table({})
        vocabulary = vocabulary.sort_by("term_index")
        model = _init_model(vocabulary, settings)
        blocks = encode_blocks(group["tokens"], model.vocabulary)
        for iteration in range(settings.iterations):
            model = model.step_towards(model.expected_block_counts(blocks), iteration)
        return _describe_topics(model, vocabulary, settings).cast(arrow_schema)

    vocabularies = choose_vocabulary(documents, ["key"], settings.vocabulary)
    # Re-alias the columns to avoid self-join ambiguity: the vocabularies derive from `documents`.
    groups = documents.toDF(*documents.columns).groupBy("key")
    return groups.cogroup(vocabularies.groupBy("key")).applyInArrow(fit_group, schema)


def _fit_distributed(
    documents: DataFrame, groups: pa.Table, settings: TopicSettings
) -> list[pa.Table]:
    """Fit groups across the cluster, materializing their documents so iterations scan no others."""
    spark = documents.sparkSession

    def select_documents(group_keys: pa.Table) -> DataFrame:
        indexed_groups = spark.createDataFrame(
            group_keys.append_column("model", [range(len(group_keys))])
        )
        return documents.join(F.broadcast(indexed_groups), "key")

    terms = choose_vocabulary(
        select_documents(groups), ["model"], settings.vocabulary
    ).toArrow()
    if not terms.num_rows:
        return []
    terms = terms.append_column("key", groups["key"].take(terms["model"])).sort_by(
        "term_index"
    )
    model_ids = terms["model"].unique()
    vocabularies = [
        terms.filter(pc.field("model") == model_id) for model_id in model_ids
    ]
    models = [_init_model(vocabulary, settings) for vocabulary in vocabularies]
    training_documents = select_documents(groups.take(model_ids)).select(
        "model", "tokens"
    )
    with packed(training_documents, [model.vocabulary for model in models]) as blocks:
        models = fit_models(blocks, models, settings.iterations)
    return [_describe_topics(*fitted, settings) for fitted in zip(models, vocabularies)]


def fit_per_group(
    documents: DataFrame, keys: Sequence[str], settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit a model to each group's `tokens`, using that group's own vocabulary.

    Returns the keys with `topic`, `place`, `token`, `weight` and `token_count` for the top-weighted
    tokens of each topic. A group with an empty vocabulary yields no rows. With no keys, all
    documents form one group, which always uses the distributed fit. `documents` is read several
    times, so it should be materialized or cached.
    """
    spark = documents.sparkSession
    max_task_size = (
        int(spark.conf.get(MAX_TASK_SIZE_SETTING, str(MAX_TASK_SIZE))) if keys else 0
    )
    keyed = documents.select(
        (F.struct(*keys) if keys else F.lit(0)).alias("key"), "tokens"
    )
    group_sizes = keyed.groupBy("key").agg(F.sum(F.size("tokens") + 1).alias("size"))
    large_groups = group_sizes.where(F.col("size") > max_task_size).select("key")
    n_batches = -(-large_groups.count() // MAX_MODELS_AT_ONCE)
    large_groups = materialize(large_groups) if n_batches else large_groups

    topics = _fit_within_tasks(
        keyed.join(large_groups, "key", "left_anti") if n_batches else keyed, settings
    )
    for batch_index in range(n_batches):
        groups = large_groups.where(
            F.pmod(F.hash("key"), n_batches) == batch_index
        ).toArrow()
        if groups.num_rows and (
            topic_tables := _fit_distributed(keyed, groups, settings)
        ):
            topics = topics.union(
                materialize(spark.createDataFrame(pa.concat_tables(topic_tables)))
            )
    return topics.select(
        *(F.col("key")[name].alias(name) for name in keys), *topics.columns[1:]
    )


def assign_tokens_to_first_topic(topics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and top token, with the lowest-numbered topic that lists it."""
    return topics.groupBy(*keys, "token", "token_count").agg(
        F.min("topic").alias("topic")
    )
