"""Working folders that are accessible to all executors and survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession

from rowhouse.functions.sql import exprs
from rowhouse.storage.location import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Location:
    """Return the cluster's shared folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return Location.of(spark, configured_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowhouse-"))
    return Location.of(spark, sc.getCheckpointDir())


def new_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in the shared folder for data that backs a returned DataFrame."""
    return shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staging(parent: Location) -> Iterator[Location]:
    """Create a staging folder in ``parent`` that readers ignore, and delete it on exit.

    Outputs are written here and then renamed into place. This is the only place where the
    library deletes anything.
    """
    folder = (parent / f"_staging-{uuid.uuid4().hex}").make_folder()
    try:
        yield folder
    finally:
        folder.file_system.delete(folder.path, True)


def scratch_folder(spark: SparkSession) -> AbstractContextManager[Location]:
    """Return a context manager for a temporary folder in shared storage, deleted on exit."""
    return staging(shared_folder(spark))


def archive_superseded(output: Location, archive_dir: Location) -> None:
    """Move an outdated output to a timestamped subfolder of ``archive_dir``, freeing its path."""
    timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")
    output.move_to(archive_dir / timestamp / output.name)


def materialize(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage and gives the planner actual sizes instead of compounding estimates.
    """
    spark = df.sparkSession
    target = (folder or shared_folder(spark)) / f"rows-{uuid.uuid4().hex}"
    df.write.parquet(str(target))
    return spark.read.schema(df.schema).parquet(target.pattern)


def materialize_measured(
    df: DataFrame, folder: Location | None, *metrics: str
) -> tuple:
    """Return the materialized DataFrame followed by aggregate metrics observed in the same pass."""
    observation = Observation()
    metrics_by_name = {
        f"measure{index}": metric for index, metric in enumerate(metrics)
    }
    columns = exprs(
        *(f"{metric} AS {name}" for name, metric in metrics_by_name.items())
    )
    materialized_df = materialize(df.observe(observation, *columns), folder)
    return materialized_df, *(observation.get[name] for name in metrics_by_name)
