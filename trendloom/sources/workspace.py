"""Intermediate tables, stored in a shared work directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendloom.session import is_local, temporary_settings
from trendloom.sources.files import OwnedFolder, SharedPath

WORK_FOLDER_SETTING = "spark.checkpoint.dir"
_AREA_SETTING = "spark.trendloom.workArea"


def get_work_folder(spark: SparkSession) -> SharedPath:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(WORK_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                f"set {WORK_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, spark.conf.get(_AREA_SETTING, checkpoint_dir))


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the work directory."""
    return str(OwnedFolder.under(get_work_folder(spark), purpose))


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path in the work directory and delete it on exit."""
    temp_dir = OwnedFolder.under(get_work_folder(spark), purpose)
    try:
        yield str(temp_dir)
    finally:
        temp_dir.remove()


@contextmanager
def work_area(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Save any results before the block ends."""
    with scratch_folder(spark, "run") as path, temporary_settings(
        spark, {_AREA_SETTING: path}
    ):
        yield


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to an intermediate table so it can be reused without recomputation.

    Unlike caching, this truncates the lineage, survives executor loss and gives the planner
    accurate size statistics.
    """
    return save_table(df, new_work_path(df.sparkSession, "step"))


class IterationCheckpoint:
    """Materializes the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write a new checkpoint and delete the previous one, which must no longer be read."""
        previous_dir, self._folder = self._folder, OwnedFolder.under(
            get_work_folder(df.sparkSession), "pass"
        )
        checkpoint_df = save_table(df, str(self._folder))
        if previous_dir is not None:
            previous_dir.remove()
        return checkpoint_df


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows, or those matching `condition`, in a single pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialize(df.observe(observation, count_expr.alias("n")))
    return materialized_df, observation.get["n"]
