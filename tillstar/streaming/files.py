"""Streaming ingestion of raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.grouping import summarise
from tillstar.schemas import MALFORMED_RECORDS, STAGED_LINES, TableSpec
from tillstar.sources.raw_files import RawFolder, broken_records, get_valid_records
from tillstar.sources.snapshot import Snapshot, Source
from tillstar.sources.warehouse import Warehouse
from tillstar.steps import run_concurrently
from tillstar.streaming.runner import AVAILABLE_NOW, Flow, Pace, run_flows

INGESTED_LINES = TableSpec("ingested_lines", STAGED_LINES.columns, STAGED_LINES.key)


def stream_file_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    raw_folder: str | None = None,
    waves: int = 2,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each file that lands in `raw_folder` exactly once. Returns line counts, quantity and amount per file.

    Without `raw_folder`, the files archived in `source` are replayed in up to `waves` groups by delivery
    date. The stream stops after each group and resumes with the next.
    """
    warehouse = Warehouse(spark, output)
    if raw_folder:
        _ingest_files(RawFolder(spark, raw_folder), warehouse, pace)
    else:
        for files_df in _split_by_delivery_date(
            Snapshot.of(spark, source).files, waves
        ):
            _ingest_files(
                RawFolder.unpack(files_df, f"{warehouse.folder}/landing"),
                warehouse,
                pace,
            )
    return summarise(
        warehouse.table(INGESTED_LINES).read(),
        "file_path",
        lines="count(*)",
        guest_lines="count_if(customer_id IS NULL)",
        quantity="coalesce(sum(quantity), 0)",
        amount="double(coalesce(sum(quantity * unit_price), 0))",
    )


def _ingest_files(raw_folder: RawFolder, warehouse: Warehouse, pace: Pace) -> None:
    lines_table = warehouse.table(INGESTED_LINES)
    malformed_table = warehouse.table(MALFORMED_RECORDS)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        records = raw_folder.records(batch_df)
        steps = {
            "lines": lambda: lines_table.append(get_valid_records(records), label),
            "broken": lambda: malformed_table.fold().insert_absent(
                broken_records(records), label
            ),
            "names": raw_folder.names,
        }
        run_concurrently(warehouse.spark, steps)

    # Listing file names raises on any file the stream would skip. Check at startup and in every micro-batch.
    raw_folder.names()
    run_flows(
        warehouse,
        pace,
        Flow(
            INGESTED_LINES.name, raw_folder.stream(pace.source_options), process_batch
        ),
    )


def _split_by_delivery_date(files_df: DataFrame, waves: int) -> list[DataFrame]:
    """Split the files into up to `waves` delivery date ranges. The distinct dates are few enough to collect."""
    days = sorted(
        day for (day,) in files_df.select("delivered_on").distinct().collect()
    )
    chunks = [
        days[len(days) * i // waves : len(days) * (i + 1) // waves]
        for i in range(waves)
    ]
    return [
        files_df.filter(
            f"delivered_on BETWEEN DATE '{chunk[0]}' AND DATE '{chunk[-1]}'"
        )
        for chunk in chunks
        if chunk
    ]
