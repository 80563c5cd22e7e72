"""Materialize intermediate results in shared scratch storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folder_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-process session may leave it unset."""
    sc = spark.sparkContext
    with _scratch_folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        scratch_root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not scratch_root:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            scratch_root = tempfile.mkdtemp(prefix="tillstar-")
        if not checkpoint_dir:
            sc.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return (
        f"{get_scratch_root(spark).rstrip('/')}/tillstar/{purpose}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise a new scratch folder for a dry run."""
    return str(output) if output else new_scratch_folder(spark, "output")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and return the checkpointed DataFrame."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and collect global aggregates (numeric or string) in the same pass."""
    observation = Observation()
    metric_exprs = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return checkpoint(rows.observe(observation, *metric_exprs)), observation.get


def stage(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write `rows` to Parquet in scratch storage and return the staged DataFrame and its row count.

    Use this in iterative jobs. A checkpoint inherits its plan's size estimate, which compounds with each
    iteration until query planning stalls. Reading back from Parquet resets the estimate to the actual size.
    """
    staged, metrics = stage_with_metrics(rows, rows="count(*)")
    return staged, metrics["rows"]


def stage_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `rows` and collect global aggregates (numeric or string) in the same pass."""
    path = new_scratch_folder(rows.sparkSession, "stage")
    observation = Observation()
    metric_exprs = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    rows.observe(observation, *metric_exprs).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get
