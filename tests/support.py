"""Test helpers for comparing results and temporarily overriding Spark session configuration."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.shops import SHOP_TABLES
from tillstar.plans.customers import sql as customers
from tillstar.plans.loading import sql as loading
from tillstar.plans.products import sql as products
from tillstar.plans.publishing import sql as publishing
from tillstar.plans.quality import sql as quality
from tillstar.plans.sales import sql as sales
from tillstar.sources.folders import Folder
from tillstar.streaming import sql as streaming

# Each job's reference query is the uppercase constant of the same name in its package's sql module.
REFERENCE_SQL = {
    name.lower(): statement
    for module in (customers, loading, products, publishing, quality, sales, streaming)
    for name, statement in vars(module).items()
    if name.isupper()
}

# Some test timestamps fall in this time zone's daylight saving time gaps.
CLUSTER_LIKE_CONF = {
    "spark.tillstar.broadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Europe/London",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_at_commit(table: str, after: bool = False):
    """Inject a failure just before or after the next commit to `table` becomes visible, and expect the job to raise."""
    write_text = Folder.write_text

    def failing_write_text(folder: Folder, name: str, text: str = "") -> None:
        should_fail = (
            folder.path.endswith(f"/{table}")
            and name.startswith("_committed.")
            and "-copy-" not in name
        )
        if after or not should_fail:
            write_text(folder, name, text)
        if should_fail:
            raise OSError("power cut")

    with patch.object(Folder, "write_text", failing_write_text), pytest.raises(
        Exception, match="power cut"
    ):
        yield


def run_reference_sql(folder: str, query: str) -> list[tuple]:
    """Run `query` in DuckDB against the tables in `folder` and return the rows."""
    with duckdb.connect() as connection:
        for spec in SHOP_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{folder}/{spec.name}.parquet'"
            )
        return connection.execute(query).fetchall()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not ordered:
        actual, expected = sorted(actual, key=_non_float_sort_key), sorted(
            expected, key=_non_float_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, folder: str, query: str, ordered: bool = False
) -> None:
    assert df.columns == [
        column[0] for column in run_reference_sql(folder, f"DESCRIBE {query}")
    ]
    assert_same_rows(df.collect(), run_reference_sql(folder, query), ordered)


def _non_float_sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
