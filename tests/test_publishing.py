"""Test the file and database outputs of the publishing jobs."""

from pathlib import Path

import pytest
from tests.support import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
)
from tillstar.plans import publishing
from tillstar.sources.exports import publish
from tillstar.sources.table import Table


@pytest.mark.parametrize(
    ("job", "reports"),
    [
        (publishing.dashboard_extract, ["dashboard_extract"]),
    ],
)
def test_rerun_replaces_all_published_tables(
    spark, sample_shop, tricky_shop, output, job, reports
):
    job(spark, sample_shop, output)
    job(spark, tricky_shop, output)
    assert {path.stem for path in Path(output).iterdir()} == {*reports, "_versions"}
    for report in reports:
        published_sql = f"FROM '{output}/{report}.parquet/**/*.parquet'"
        assert_same_rows(
            run_reference_sql(tricky_shop, published_sql),
            run_reference_sql(tricky_shop, REFERENCE_SQL[report]),
        )
        assert_matches_sql(
            spark.read.parquet(f"{output}/{report}.parquet"),
            tricky_shop,
            REFERENCE_SQL[report],
        )


def test_publish_retains_previous_versions_and_rejects_unmanaged_directories(
    spark, output
):
    publish(spark.range(3), output, "numbers")
    with pytest.raises(Exception, match="power cut"):
        publish(
            spark.range(1).selectExpr("bigint(raise_error('power cut')) AS id"),
            output,
            "numbers",
        )
    assert spark.read.parquet(f"{output}/numbers.parquet").count() == 3
    assert publish(spark.range(5), output, "numbers").count() == 5
    assert spark.read.parquet(f"{output}/_versions/numbers/*").count() == 3
    spark.range(7).write.parquet(f"{output}/theirs.parquet")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), output, "theirs")


def test_dashboard_refresh_returns_no_rows_for_empty_warehouse(spark, empty_shop):
    assert publishing.dashboard_refresh(spark, empty_shop).isEmpty()
