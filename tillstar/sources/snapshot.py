"""Read-only snapshot of the warehouse tables for reports, isolated from later loads."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import literal
from tillstar.operators.grouping import summarise
from tillstar.operators.joins import lookup_join
from tillstar.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_INVOICES,
    FEED_FILES,
    INVOICE_FEED,
    LIVE_FACTS,
    NATURAL_KEY,
    STAR_SCHEMA_TABLES,
    TableSpec,
)
from tillstar.sources.keyed_table import KeyedTable
from tillstar.sources.scratch import checkpoint
from tillstar.sources.table import Table
from tillstar.sources.views import StoredViews


class Snapshot:
    """The tables in `folder`, each pinned on first access. DataFrames passed by table name override them."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self.folder = folder
        self._tables = tables
        self._stand_ins = set(tables)

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Snapshot":
        return source if isinstance(source, Snapshot) else cls(spark, str(source))

    def table(self, spec: TableSpec) -> DataFrame:
        if spec.name not in self._tables:
            if self.folder is None:
                raise KeyError(
                    f"the snapshot has neither a folder nor a DataFrame for {spec.name}"
                )
            self._tables[spec.name] = self._read(spec)
        return self._tables[spec.name]

    def as_stored(self, spec: TableSpec) -> DataFrame:
        """Return a table with the column types of its files instead of the wider declared types."""
        df = self.table(spec)
        if spec.name in self._stand_ins:
            return df
        types = Table(self.spark, self.folder, spec).stored_types()
        return df.selectExpr(
            *[f"CAST(`{column}` AS {types[column]}) AS `{column}`" for column in types]
        )

    @property
    def feed(self) -> DataFrame:
        return self.table(INVOICE_FEED)

    @property
    def files(self) -> DataFrame:
        return self.table(FEED_FILES)

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_INVOICES)

    @property
    def customers(self) -> DataFrame:
        return self.table(DIM_CUSTOMER)

    @property
    def products(self) -> DataFrame:
        return self.table(DIM_PRODUCT)

    @property
    def dates(self) -> DataFrame:
        return self.table(DIM_DATE)

    def pinned(self, *dimensions: TableSpec) -> "Snapshot":
        """Pin the fact table and the given dimensions (all by default) to their current versions.

        Loads write facts last, so opening them first ensures their foreign keys resolve even during a load.
        """
        for spec in (FACT_INVOICES, *(dimensions or DIMENSIONS)):
            self.table(spec)
        return self

    def facts_with(self, *attributes: str, how: str = "inner") -> DataFrame:
        """Return the facts with the given dimension attributes, joining only the dimensions required."""
        df = self.facts
        for spec in DIMENSIONS:
            dim_columns = [
                attribute for attribute in attributes if attribute in spec.columns
            ]
            if dim_columns:
                dim_df = self.table(spec).selectExpr(*spec.key, *dim_columns)
                df = lookup_join(
                    df,
                    dim_df,
                    spec.key,
                    how,
                    row_id="invoice_key",
                    keys_like=self.facts,
                )
        return df

    def dated_facts(self, *attributes: str) -> DataFrame:
        """Return the facts that have a timestamp in the date dimension, adding it as `datetime`."""
        return self.facts_with("datetime", *attributes).filter("datetime IS NOT NULL")

    def latest_sale(self) -> str:
        """Return the latest fact timestamp as a SQL literal. Scans one column of the fact table."""
        return literal(
            self.dated_facts().selectExpr("string(max(datetime))").first()[0],
            "timestamp_ntz",
        )

    def totals_per(self, dimension: TableSpec, **aggregates: str) -> DataFrame:
        """Aggregate the facts by a dimension's key and inner join the result to that dimension.

        Aggregating first leaves one row per join key on both sides, which avoids skew.
        """
        return summarise(self.facts, *dimension.key, **aggregates).join(
            self.table(dimension), dimension.key_column
        )

    def rolled_up(self, *grain: str) -> "Snapshot":
        """Return a copy of the snapshot with the facts aggregated by the `grain` columns and checkpointed.

        Reports that only sum quantities and totals, or count distinct values of those columns, return the
        same results from the rollup, so several reports can share one scan of the fact table.
        """
        aggregates = {
            "invoice_key": "min(invoice_key)",
            "quantity": "sum(quantity)",
            "total": "sum(total)",
        }
        facts = checkpoint(summarise(self.facts, *grain, **aggregates))
        return Snapshot(
            self.spark, self.folder, **{**self._tables, FACT_INVOICES.name: facts}
        )

    def sql(self, query: str) -> DataFrame:
        """Run an ad-hoc query against the four warehouse tables and the stored views."""
        self.pinned()
        for spec in STAR_SCHEMA_TABLES:
            self.table(spec).createOrReplaceTempView(spec.name)
        for name, definition in (
            StoredViews(self.spark, self.folder).definitions() if self.folder else {}
        ).items():
            self.spark.sql(definition).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def _read(self, spec: TableSpec) -> DataFrame:
        """Read a table. If no facts were batch loaded, fall back to the streaming facts with a hashed surrogate key."""
        table = Table(self.spark, self.folder, spec)
        if spec is FACT_INVOICES and not table.paths():
            live_facts = KeyedTable(self.spark, self.folder, LIVE_FACTS)
            if live_facts.log.exists():
                return live_facts.read().selectExpr(
                    f"xxhash64({', '.join(NATURAL_KEY)}) AS invoice_key", "*"
                )
        return table.read()


Source = str | Snapshot
