"""Incremental daily load of the files that have arrived in the raw folder since the last run.

A run records its input files first and writes its report last, so recorded files without a report indicate a failed run.
That run is resumed with the same files and commit label, so its lines are netted as one batch and no row is duplicated.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import literal
from tillstar.operators.dimensions import LAST_IN_FILES
from tillstar.plans.loading.batch import BatchLoad
from tillstar.plans.loading.catchup import LOAD_METRICS, NEW_KEY_DIMENSIONS
from tillstar.schemas import (
    MALFORMED_RECORDS,
    FACT_INVOICES,
    STAR_SCHEMA_TABLES,
    TableSpec,
)
from tillstar.sources.frames import create_small_df
from tillstar.sources.raw_files import RawFolder, broken_records, get_valid_records
from tillstar.sources.scratch import new_scratch_folder
from tillstar.sources.snapshot import Snapshot
from tillstar.sources.table import new_commit_label
from tillstar.sources.warehouse import Warehouse
from tillstar.steps import MAX_RETRIES, run_concurrently, run_with_retries

LOADED_FILES = TableSpec("loaded_files", {"file_path": "string"}, key=("file_path",))
RAW_FOLDER_RUNS = TableSpec(
    "raw_folder_runs",
    {"run": "int", "new_files": "bigint", **LOAD_METRICS},
    key=("run",),
)

log = logging.getLogger(__name__)


def raw_folder_daily_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    raw_folder: str | None = None,
    retries: int = MAX_RETRIES,
    pause_seconds: float = 0.0,
) -> DataFrame:
    """Load new files under `raw_folder` into the warehouse in `output`, and return the load metrics of all runs.

    The warehouse is initialised from `source`. If `raw_folder` is omitted, the files archived in `source` are replayed
    in three runs: one before the last delivery arrives, one after it, and one that finds no new files.
    """
    warehouse = Warehouse.branch(
        spark, source, output, (*STAR_SCHEMA_TABLES, LOADED_FILES, RAW_FOLDER_RUNS)
    )
    run_load = partial(
        load_new_files,
        warehouse=warehouse,
        retries=retries,
        pause_seconds=pause_seconds,
    )
    if raw_folder:
        run_load(RawFolder(spark, raw_folder))
    else:
        files = Snapshot(spark, source).files
        landing_folder = new_scratch_folder(spark, "raw")
        last_delivery_date = literal(
            files.selectExpr("max(delivered_on)").first()[0], "date"
        )
        run_load(
            RawFolder.unpack(
                files.filter(f"delivered_on < {last_delivery_date}"), landing_folder
            )
        )
        all_deliveries = RawFolder.unpack(
            files.filter(f"delivered_on = {last_delivery_date}"), landing_folder
        )
        run_load(all_deliveries)
        run_load(all_deliveries)
    return warehouse.table(RAW_FOLDER_RUNS).read().orderBy("run")


def load_new_files(
    raw: RawFolder,
    warehouse: Warehouse,
    retries: int = MAX_RETRIES,
    pause_seconds: float = 0.0,
) -> None:
    """Resume any incomplete run, then load the new files. Files are identified by their relative path."""
    if not raw.folder.exists():
        raise FileNotFoundError(f"no raw folder at {raw.folder.path}")
    started_labels = [
        commit.label
        for commit in warehouse.table(LOADED_FILES).commits()[-1:]
        if commit.kind == "add"
    ]
    for label in [*started_labels, new_commit_label()]:
        if not warehouse.table(RAW_FOLDER_RUNS).has(label):
            run_with_retries(
                partial(_load_new_files, raw, warehouse, label), retries, pause_seconds
            )


def _load_new_files(raw: RawFolder, warehouse: Warehouse, label: str) -> None:
    spark = warehouse.spark
    loaded_files = warehouse.table(LOADED_FILES)
    runs = warehouse.table(RAW_FOLDER_RUNS)
    tables = [
        warehouse.table(spec) for spec in (*NEW_KEY_DIMENSIONS.values(), FACT_INVOICES)
    ]
    inserted, revenue = [0] * len(tables), 0.0
    new_file_count = loaded_files.insert_absent(
        create_small_df(spark, zip(raw.names()), LOADED_FILES.ddl), label
    )
    if new_file_count:
        records = raw.read(
            [file_path for (file_path,) in loaded_files.read_commit(label).collect()]
        )
        steps = {
            "load": lambda: BatchLoad(
                warehouse, get_valid_records(records), LAST_IN_FILES, label
            ).run(),
            "broken": lambda: warehouse.table(MALFORMED_RECORDS).insert_absent(
                broken_records(records), label
            ),
        }
        load = run_concurrently(spark, steps)["load"]
        inserted = [load.inserted[table.spec.name] for table in tables]
        revenue = (
            load.new_rows(FACT_INVOICES)
            .selectExpr("double(coalesce(sum(total), 0))")
            .first()[0]
        )
    runs.append(
        create_small_df(
            spark,
            [(runs.count() + 1, new_file_count, *inserted, revenue)],
            RAW_FOLDER_RUNS.ddl,
        ),
        label,
    )
    log.info("loaded %d new files from %s", new_file_count, raw.folder.path)
