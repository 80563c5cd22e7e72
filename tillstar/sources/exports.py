"""Export results for downstream tools as plain Parquet at a stable path. Each run replaces the previous output.

    folder/name.parquet/                       current version
    folder/_versions/name/<time>-<id>/         previous versions and incomplete writes

Each result is written to a staging folder and then swapped in, and the previous version is archived. Nothing is
deleted, and folders that this module did not publish are never modified.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillstar.sources.folders import Folder

VERSIONS_FOLDER = "_versions"
PUBLISHED_MARKER = "_published"


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish `df` as `<name>.parquet` in `folder` and return a DataFrame that reads the published files."""
    spark = df.sparkSession
    root = str(folder).rstrip("/")
    current = Folder(spark, f"{root}/{name}.parquet")
    if current.exists() and PUBLISHED_MARKER not in current.names():
        raise FileExistsError(
            f"{current.path} exists and is not an earlier result, so it is left as it is"
        )
    staging, archive = (
        Folder(spark, f"{root}/{VERSIONS_FOLDER}/{name}/{_new_version_name()}")
        for _ in range(2)
    )
    df.write.parquet(staging.path)
    staging.write_text(PUBLISHED_MARKER)
    if current.exists():
        current.move_to(archive)
    staging.move_to(current)
    return spark.read.schema(df.schema).parquet(current.path)


def _new_version_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
