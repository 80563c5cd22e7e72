"""Tables with one current row per key, designed for small upserts into a large table."""

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.joins import anti_join_null_safe
from tillstar.schemas import TableSpec
from tillstar.sources.table import Table, rebalance_by_partition


class KeyedTable:
    """A merge-on-read table: a base snapshot plus deltas that contain only changed or deleted rows.

    Deltas are compacted together as they accumulate, and into the base once they exceed its size. Reads
    therefore open few folders, and write amplification stays low regardless of table size.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spec = spec
        self.log = Table(
            spark,
            folder,
            replace(
                spec, columns={**spec.columns, "version": "int", "deleted": "boolean"}
            ),
        )

    def create(self) -> "KeyedTable":
        self.log.create()
        return self

    def read(
        self,
        before: str | None = None,
        parts: Collection[str] | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows, or the table state just before the merge labelled `before`.

        `parts` and `prefilter` are applied before versions are resolved, so they must filter on immutable columns.
        """
        paths = self.log.paths(before)
        df = prefilter(self.log.read_paths(paths[:1], parts))
        if len(paths) > 1:
            changes = prefilter(self.log.read_paths(paths[1:], parts))
            if len(paths) > 2:
                changes = self._latest(changes)
            df = anti_join_null_safe(df, changes, self.spec.key).unionByName(changes)
        return df.filter("NOT deleted").drop("version", "deleted")

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `df`, which must have one row per key."""
        self.log.replace(self._versioned(df, "false"), label)

    def merge(
        self, changes: DataFrame, label: str | None = None, delete_when: str = "false"
    ) -> None:
        """Upsert by key, or delete where `delete_when` is true. `changes` must have one row per key."""
        self.log.fold(self._latest).append(self._versioned(changes, delete_when), label)

    def _latest(self, versions: DataFrame, drop_tombstones: bool = False) -> DataFrame:
        """Return the latest version of each key. Tombstones are only needed while older folders remain."""
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.spec.key)} ORDER BY version DESC)"
        latest = (
            versions.selectExpr("*", f"{rank_expr} AS age")
            .filter("age = 1")
            .drop("age")
        )
        return latest.filter("NOT deleted") if drop_tombstones else latest

    def _versioned(self, df: DataFrame, delete_when: str) -> DataFrame:
        df = df.selectExpr(
            *self.spec.columns,
            f"{len(self.log.commits()) + 1} AS version",
            f"{delete_when} AS deleted",
        )
        return rebalance_by_partition(df, self.spec) if self.spec.part else df
