"""The daily load of the feed table, as a full pipeline and as individual steps.

Each job reads `invoice_feed` from `source` and writes to the warehouse in `output`, where missing tables are
initialised from `source`. Pass the same folder for both to load in place, or omit `output` for a dry run.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.columns import downcast_columns
from tillstar.operators.grouping import summarise
from tillstar.plans.loading.batch import BatchLoad
from tillstar.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_INVOICES,
    FACT_MONTH,
    MONEY,
    NATURAL_KEY,
    STAR_SCHEMA_TABLES,
    TableSpec,
)
from tillstar.sources.frames import create_small_df
from tillstar.sources.scratch import resolve_output_folder
from tillstar.sources.snapshot import Snapshot
from tillstar.sources.table import new_commit_label
from tillstar.sources.warehouse import Warehouse
from tillstar.steps import MAX_RETRIES, run_concurrently, run_with_retries

LOAD_REPORTS = TableSpec(
    "load_reports",
    {
        "table_name": "string",
        "rows_before": "bigint",
        "rows_inserted": "bigint",
        "rows_after": "bigint",
    },
)


class SimulatedLoadFailure(RuntimeError):
    """A failure injected to test that a load can be restarted."""


def daily_warehouse_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    retries: int = MAX_RETRIES,
    pause_seconds: float = 0.0,
    before_facts: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Load the feed in `source` into the warehouse in `output`, dimensions first, and return row counts per table.

    The load is idempotent: a rerun inserts nothing. `before_facts` is a hook for custom checks, called after
    the dimensions are committed. If it raises, the current attempt is aborted.
    """
    feed = Snapshot(spark, source).feed
    warehouse = Warehouse.branch(spark, source, output)
    label = new_commit_label()

    def run_load() -> dict[str, int]:
        load = BatchLoad(warehouse, feed, label=label)
        load.prepare_facts()
        before_facts()
        load.load_facts()
        return load.inserted

    count_steps = {
        spec.name: partial(warehouse.table(spec).count, before=label)
        for spec in STAR_SCHEMA_TABLES
    }
    counts = run_concurrently(
        spark,
        {
            **count_steps,
            "load": lambda: run_with_retries(run_load, retries, pause_seconds),
        },
    )
    inserted = counts.pop("load")
    report = [
        (name, rows_before, inserted[name], rows_before + inserted[name])
        for name, rows_before in counts.items()
    ]
    reports_table = warehouse.table(LOAD_REPORTS)
    reports_table.append(create_small_df(spark, report, LOAD_REPORTS.ddl), label)
    return reports_table.read_commit(label)


def load_restart_after_stop(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Simulate a failure between the dimension and fact loads, then rerun the daily load from the start.

    Returns the fact count, distinct key count and revenue per month, read back from the warehouse.
    """
    folder = resolve_output_folder(spark, output)
    failures = [SimulatedLoadFailure("stopped by the restart drill")]

    def fail_once() -> None:
        if failures:
            raise failures.pop()

    run_with_retries(
        lambda: daily_warehouse_load(
            spark, source, folder, retries=0, before_facts=fail_once
        )
    )
    return summarise(
        Snapshot(spark, folder).facts,
        f"{FACT_MONTH} AS year_month",
        fact_rows="count(*)",
        distinct_keys="count(DISTINCT invoice_key)",
        revenue="double(sum(total))",
    )


def load_dim_customer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert new customers with their latest country, and return the dimension with new rows flagged."""
    return _load_dimension(spark, source, output, DIM_CUSTOMER)


def load_dim_product(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert new products from their latest priced line, and return the dimension with new rows flagged."""
    return _load_dimension(spark, source, output, DIM_PRODUCT)


def load_dim_date(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert new minute-grain timestamps with their calendar fields, and return the dimension with new rows flagged."""
    return _load_dimension(spark, source, output, DIM_DATE)


def load_fact_invoices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the feed with consecutive surrogate keys, and return the inserted facts."""
    load = BatchLoad(
        Warehouse.branch(spark, source, output), Snapshot(spark, source).feed
    )
    return downcast_columns(
        load.run(consecutive_keys=True).new_rows(FACT_INVOICES), total=MONEY
    )


def append_fact_invoices(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append the feed's facts without skipping existing ones, and return daily totals with duplicate counts."""
    load = BatchLoad(
        Warehouse.branch(spark, source, output), Snapshot(spark, source).feed
    ).run(skip_stored=False)
    existing_keys = load.earlier_facts.selectExpr(
        *NATURAL_KEY, "true AS stored"
    ).distinct()
    daily = summarise(
        load.new_rows(FACT_INVOICES).join(existing_keys, list(NATURAL_KEY), "left"),
        "substr(datetime_id, 1, 8) AS day",
        appended="count(*)",
        repeats="count(stored)",
        quantity="sum(quantity)",
        revenue="double(sum(quantity * price))",
    )
    return daily.selectExpr(
        "to_date(day, 'yyyyMMdd') AS invoice_day",
        "appended",
        "repeats",
        "quantity",
        "revenue",
    )


def _load_dimension(
    spark: SparkSession, source: str, output: str | None, dimension: TableSpec
) -> DataFrame:
    warehouse = Warehouse.branch(spark, source, output, [dimension])
    load = BatchLoad(warehouse, Snapshot(spark, source).feed, dimensions=[dimension])
    load.load_dimensions()
    existing = (
        warehouse.table(dimension)
        .read(before=load.label)
        .selectExpr("*", "false AS inserted")
    )
    return existing.unionByName(
        load.new_rows(dimension).selectExpr("*", "true AS inserted")
    )
