"""Write access to the warehouse for load jobs: the star schema tables and the lines excluded from them."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tillstar.schemas import STAR_SCHEMA_TABLES, TableSpec
from tillstar.sources.keyed_table import KeyedTable
from tillstar.sources.scratch import resolve_output_folder
from tillstar.sources.table import Table


class Warehouse:
    """The warehouse in `folder`, opened for writing. Defaults to a new warehouse in shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)

    @classmethod
    def branch(
        cls,
        spark: SparkSession,
        source: str,
        target: str | None = None,
        tables: Iterable[TableSpec] = STAR_SCHEMA_TABLES,
    ) -> "Warehouse":
        """Open the warehouse in `target`, shallow cloning any missing `tables` from `source`.

        Without a target, any load is a dry run. If `target` equals `source`, loads run in place.
        """
        warehouse = cls(spark, target)
        for spec in tables:
            Table(spark, warehouse.folder, spec).branch_from(Table(spark, source, spec))
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        """Return a warehouse table, creating it empty if it does not exist."""
        return Table(self.spark, self.folder, spec).create()

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        """Return a warehouse table that supports upserts, creating it empty if it does not exist."""
        return KeyedTable(self.spark, self.folder, spec).create()
