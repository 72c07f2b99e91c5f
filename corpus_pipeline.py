"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact, reweight.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
output is checkpointed to the shared work directory before the next stage reads it, so losing an
executor only reruns a few tasks of one stage.

All stages process texts without truncation, preserve extra columns regardless of name, and return
empty output for empty input. IDs may be null or duplicated: each row is evaluated on its own text.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendloom.llm.decontamination import drop_contaminated
from trendloom.llm.mixing import cyclic_weights, mix_sources
from trendloom.llm.near_duplicates import drop_near_duplicates
from trendloom.llm.quality_rules import drop_low_quality, fit_to_labels
from trendloom.llm.queries import SOURCE_WEIGHTS, read_table
from trendloom.llm.secret_scan import SecretScanner, common_words, redact_secrets
from trendloom.llm.steps import load_or_compute
from trendloom.session import create_session
from trendloom.sources.files import SharedPath
from trendloom.sources.workspace import new_work_path, work_area


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike those labelled as high quality.

    Null and empty texts count as short. Thresholds are inclusive, and duplicate rows get the same
    result.
    """
    return drop_low_quality(
        docs, fit_to_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group.

    Null IDs sort last, and ties are broken by text hash. Identical rows are reduced to one. Null
    and empty texts are never treated as duplicates of another document.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item.

    Null and empty texts never match, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars` on redacted rows, keeping all rows.

    Overlapping secrets share one placeholder. Null and empty texts are unchanged.
    """
    return redact_secrets(
        docs, SecretScanner(common_words(docs)), length_column="n_chars"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight.

    Null and empty texts have zero size, and duplicate rows are sampled the same number of times.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix),
]


def stage_outputs(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Run the stages, checkpoint them in `folder`, and return their outputs by name, in order.

    An interrupted run resumes after its last completed stage when given the same folder. The input
    must not change between runs. Raises ValueError if the folder contains checkpoints for a
    different input directory.
    """
    checkpoint_dir = SharedPath(spark, folder)
    input_marker = checkpoint_dir / "_tables"
    if not input_marker.exists():
        checkpoint_dir.create_file(input_marker.name, sf_dir)
    elif (previous_sf_dir := input_marker.read_text()) != sf_dir:
        raise ValueError(
            f"{folder} holds the stages of {previous_sf_dir}, not of {sf_dir}"
        )
    docs = read_table(spark, sf_dir, "documents")
    outputs = {}
    for name, stage in STAGES:
        docs = outputs[name] = load_or_compute(
            checkpoint_dir / name, partial(stage, spark, docs, sf_dir)
        )
    return outputs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents` in `sf_dir`, with one row per document and epoch."""
    *_, mixed_df = stage_outputs(
        spark, str(sf_dir), new_work_path(spark, "stages")
    ).values()
    return mixed_df


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training mix for an input directory and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--stages", help="keep the result of each stage here, and resume from it"
    )
    args = parser.parse_args(argv)
    spark = create_session("corpus-pipeline")
    if SharedPath(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    with work_area(spark):
        outputs = stage_outputs(
            spark, args.tables, args.stages or new_work_path(spark, "stages")
        )
        *_, mixed_df = outputs.values()
        mixed_df.write.parquet(args.output)
        for name, docs in outputs.items():
            print(f"{name}: {docs.count():,} rows")


if __name__ == "__main__":
    main()
