"""Jobs that ingest raw CSV files.

Files are read recursively from `raw_folder`. If it is omitted, the files archived in the `feed_files` table of
`source` are unpacked into shared scratch space and read from there.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.columns import downcast_columns
from tillstar.operators.dimensions import LAST_IN_FILES
from tillstar.plans.loading.batch import BatchLoad
from tillstar.schemas import MALFORMED_RECORDS, FACT_INVOICES, MONEY, STAGED_LINES
from tillstar.sources.exports import publish
from tillstar.sources.raw_files import RawFolder, broken_records, get_valid_records
from tillstar.sources.scratch import new_scratch_folder
from tillstar.sources.snapshot import Snapshot, Source
from tillstar.sources.warehouse import Warehouse
from tillstar.steps import run_concurrently

log = logging.getLogger(__name__)


def extract_feed_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    raw_folder: str | None = None,
) -> DataFrame:
    """Stage raw records as typed invoice lines, preserving file order, and quarantine malformed records."""
    records = _read_raw_records(spark, source, raw_folder)
    warehouse = Warehouse(spark, output)
    steps = {
        "staged": lambda: publish(
            get_valid_records(records), warehouse.folder, STAGED_LINES.name
        ),
        "broken": lambda: warehouse.table(MALFORMED_RECORDS).insert_absent(
            broken_records(records)
        ),
    }
    results = run_concurrently(spark, steps)
    log.info("quarantined %(broken)d broken records", results)
    return results["staged"]


def csv_to_star_schema(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    raw_folder: str | None = None,
) -> DataFrame:
    """Build the warehouse in `output` from raw files, and return its facts with country and description."""
    records = _read_raw_records(spark, source, raw_folder)
    warehouse = Warehouse(spark, output)
    steps = {
        "load": BatchLoad(warehouse, get_valid_records(records), LAST_IN_FILES).run,
        "broken": lambda: warehouse.table(MALFORMED_RECORDS).insert_absent(
            broken_records(records)
        ),
    }
    log.info("quarantined %(broken)d broken records", run_concurrently(spark, steps))
    facts = Snapshot(spark, warehouse.folder).facts_with("country", "description")
    return downcast_columns(
        facts.select(*FACT_INVOICES.columns, "country", "description").drop(
            "invoice_key"
        ),
        total=MONEY,
    )


def _read_raw_records(
    spark: SparkSession, source: Source, raw_folder: str | None
) -> DataFrame:
    if raw_folder:
        return RawFolder(spark, raw_folder).read()
    return RawFolder.unpack(
        Snapshot.of(spark, source).files, new_scratch_folder(spark, "raw")
    ).read()
