"""Shared streaming infrastructure: the feed source, trigger configuration and exactly-once writes.

Spark's checkpoint replays an unfinished micro-batch with the same input and batch ID. Each job commits under
a label derived from that ID and reads its own tables as they were before that label. A replay therefore computes
the same rows and writes only to the tables the first attempt did not commit. To resume a job, restart it
with the same `output`.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.literals import literal
from tillstar.operators.joins import anti_join_null_safe
from tillstar.schemas import INVOICE_FEED, QUARANTINE
from tillstar.sources.folders import literally
from tillstar.sources.keyed_table import KeyedTable
from tillstar.sources.table import Table
from tillstar.sources.warehouse import Warehouse

# By default, Spark skips files whose modification time is over a week older than the newest file's.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Pace:
    """By default a job processes available data and stops. With an `interval` such as '1 minute' it keeps running.

    A backlog is split into micro-batches limited by `max_bytes`, or by `max_files` if set.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 * 1024**3

    @property
    def source_options(self) -> dict[str, str]:
        if self.max_files:
            return {"maxFilesPerTrigger": str(self.max_files), **NO_FILE_AGE_LIMIT}
        return {"maxBytesPerTrigger": str(self.max_bytes), **NO_FILE_AGE_LIMIT}

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = Pace()


def read_feed_stream(spark: SparkSession, source: str, pace: Pace) -> DataFrame:
    """Read the feed in `source` as a file stream. Job results do not depend on file arrival order.

    The stream includes every file that lands in the plain table, plus the files of existing commits. Later
    commits are picked up when the job restarts.
    """
    feed = Table(spark, source, INVOICE_FEED)
    if any(commit.kind != "add" for commit in feed.commits()):
        raise RuntimeError(
            f"{feed.path} was copied or rewritten, so a stream cannot tell which of its lines are new"
        )
    if not feed.paths():
        raise FileNotFoundError(f"no table at {feed.path} or {feed.path}.parquet")
    path_suffixes = ",".join(path.removeprefix(feed.path) for path in feed.paths())
    reader = spark.readStream.schema(INVOICE_FEED.ddl).options(**pace.source_options)
    return reader.parquet(f"{literally(feed.path)}{{{path_suffixes}}}")


def quarantine_lines(warehouse: Warehouse, rejected_df: DataFrame, label: str) -> None:
    """Quarantine a micro-batch's rejected lines, skipping any another job stored. Reads only their `row_seq` range."""
    table = warehouse.table(QUARANTINE).fold()
    if table.paths():
        min_seq, max_seq = (
            literal(bound, "bigint")
            for bound in rejected_df.selectExpr("min(row_seq)", "max(row_seq)").first()
        )
        rejected_df = anti_join_null_safe(
            rejected_df,
            table.read().filter(f"row_seq BETWEEN {min_seq} AND {max_seq}"),
            QUARANTINE.key,
        )
    table.append(rejected_df, label)


class Flow(NamedTuple):
    """A stream and a handler called with each micro-batch and its commit label. Checkpointed under `name`."""

    name: str
    stream: DataFrame
    apply: Callable[[DataFrame, str], object]


def run_flows(warehouse: Warehouse, pace: Pace, *flows: Flow) -> None:
    """Run flows concurrently until all terminate. If one fails, the others are stopped."""
    with ExitStack() as stack:
        queries = []
        for flow in flows:
            queries.append(
                _start_query(flow, f"{warehouse.folder}/_streams/{flow.name}", pace)
            )
            stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


def build_merge_flow(table: KeyedTable, aggregates: DataFrame) -> Flow:
    """Build a flow that upserts a streaming aggregation's updated groups into `table` on each micro-batch."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.log.has(label):
            # Spark commits the aggregation state only if the micro-batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, label)

    return Flow(table.spec.name, aggregates, upsert_batch)


def _start_query(flow: Flow, checkpoint_location: str, pace: Pace) -> StreamingQuery:
    return (
        flow.stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: flow.apply(batch_df, f"{flow.name}-{batch_id}")
        )
        .outputMode("update")
        .option("checkpointLocation", checkpoint_location)
        .trigger(**pace.trigger)
        .start()
    )
