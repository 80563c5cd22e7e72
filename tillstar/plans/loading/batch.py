"""Steps for loading one batch of invoice lines, shared by all load jobs.

Every step inserts only the rows missing from its table and commits atomically. A load interrupted at any
point can therefore be completed by rerunning it.
"""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.dimensions import LAST_IN_FEED, StagedUpdates, Precedence
from tillstar.operators.facts import (
    LINE_TOTAL,
    Period,
    aggregate_net_sales,
    filter_new_sales,
    filter_known_keys,
)
from tillstar.operators.joins import repartition_small_input
from tillstar.operators.ranking import with_row_numbers
from tillstar.operators.screening import MINUTE_KEY, get_valid_lines, validate_lines
from tillstar.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIMENSIONS,
    FACT_INVOICES,
    NATURAL_KEY,
    QUARANTINE,
    REMOVED_FACTS,
    TableSpec,
)
from tillstar.sources.scratch import stage
from tillstar.sources.table import rebalance_by_partition, new_commit_label
from tillstar.sources.warehouse import Warehouse
from tillstar.steps import run_concurrently

log = logging.getLogger(__name__)


class BatchLoad:
    """Loads `lines` into `warehouse`. Commits are tagged with `label`; `inserted` holds their row counts by table."""

    def __init__(
        self,
        warehouse: Warehouse,
        lines: DataFrame,
        precedence: Precedence = LAST_IN_FEED,
        label: str | None = None,
        dimensions: Sequence[TableSpec] = DIMENSIONS,
    ):
        self.warehouse = warehouse
        self.label = label or new_commit_label()
        self.inserted: dict[str, int] = {}
        self._precedence = precedence
        self._dimensions = dimensions
        self._screened = validate_lines(
            repartition_small_input(lines, "invoice_no, stock_code")
        )
        if dimensions == DIMENSIONS:
            # The fact load reuses the lines. Stage them so the source is read and the dates are parsed only once.
            self._screened = _to_staging_rows(self._screened)
        self.kept = get_valid_lines(self._screened)

    @cached_property
    def offers(self) -> StagedUpdates:
        return StagedUpdates(self._screened, self._dimensions, self._precedence)

    @cached_property
    def earlier_facts(self) -> DataFrame:
        """The previously stored facts that this load could duplicate."""
        table = self.warehouse.table(FACT_INVOICES)
        if not table.paths(before=self.label):
            return table.read(before=self.label)
        period = Period(self.offers.keys(DIM_DATE))
        return period.narrow(table.read(before=self.label, parts=period.months))

    @cached_property
    def highest_key(self) -> int:
        """The maximum surrogate key across stored and removed facts.

        Keys increase monotonically, so the latest non-empty commit holds the maximum and older commits are not read.
        """
        fact_table = self.warehouse.table(FACT_INVOICES)
        removed_table = self.warehouse.table(REMOVED_FACTS)
        commit_max_keys = (
            _get_max_invoice_key(fact_table.read_paths([path]))
            for path in reversed(fact_table.paths())
        )
        max_key = next((key for key in commit_max_keys if key is not None), 0)
        return (
            max(max_key, _get_max_invoice_key(removed_table.read()) or max_key)
            if removed_table.paths()
            else max_key
        )

    def run(
        self, skip_stored: bool = True, consecutive_keys: bool = False
    ) -> "BatchLoad":
        """Load the dimensions, and then the facts."""
        self.prepare_facts()
        self.load_facts(skip_stored, consecutive_keys)
        return self

    def load_dimensions(self, **concurrent_steps: Callable[[], object]) -> None:
        """Quarantine the rejected lines and insert the missing dimension keys."""
        steps = {
            spec.name: partial(self._insert, spec, self.offers.rows(spec))
            for spec in self._dimensions
        }
        steps[QUARANTINE.name] = partial(
            self._insert, QUARANTINE, self.offers.refused()
        )
        run_concurrently(self.warehouse.spark, {**steps, **concurrent_steps})

    def prepare_facts(self) -> None:
        """Load the dimensions while concurrently resolving `earlier_facts` and `highest_key` for the fact load."""
        self.load_dimensions(
            earlier_facts=lambda: self.earlier_facts,
            highest_key=lambda: self.highest_key,
        )

    def load_facts(
        self, skip_stored: bool = True, consecutive_keys: bool = False
    ) -> None:
        """Aggregate the lines into net sales and insert them as facts, optionally skipping those already stored."""
        sales = aggregate_net_sales(self.kept)
        if skip_stored:
            sales = filter_new_sales(sales, self.earlier_facts)
        self.insert_facts(self.with_known_keys(sales), consecutive_keys)

    def with_known_keys(self, sales: DataFrame) -> DataFrame:
        """Return the sales whose customer exists in the dimension. Product and date keys were loaded from the same lines."""
        customer_keys = self.warehouse.table(DIM_CUSTOMER).read().select("customer_id")
        return filter_known_keys(
            sales, customer_keys, self.offers.keys(DIM_CUSTOMER), keys_like=self.kept
        )

    def insert_facts(self, sales: DataFrame, consecutive_keys: bool = False) -> None:
        """Append the sales to the fact table with new surrogate keys.

        Consecutive keys follow natural key order, at the cost of a sort. Otherwise each write task
        assigns keys from its own range, and a retried task reuses that range.
        """
        if consecutive_keys:
            numbered_sales = with_row_numbers(sales, NATURAL_KEY)
        else:
            numbered_sales = rebalance_by_partition(sales, FACT_INVOICES).selectExpr(
                "*", "1 + monotonically_increasing_id() AS position"
            )
        facts = numbered_sales.selectExpr(
            "*",
            f"{self.highest_key}L + position AS invoice_key",
            f"{LINE_TOTAL} AS total",
        )
        self._record(
            FACT_INVOICES, self.warehouse.table(FACT_INVOICES).append(facts, self.label)
        )

    def new_rows(self, spec: TableSpec) -> DataFrame:
        """Read back the rows that this load inserted into a table."""
        return self.warehouse.table(spec).read_commit(self.label)

    def _insert(self, spec: TableSpec, df: DataFrame) -> None:
        self._record(spec, self.warehouse.table(spec).insert_absent(df, self.label))

    def _record(self, spec: TableSpec, row_count: int) -> None:
        self.inserted[spec.name] = row_count
        log.info("inserted %d rows into %s", row_count, spec.name)


def _to_staging_rows(validated_lines: DataFrame) -> DataFrame:
    """Stage the lines without redundant time columns: the date key is derived on read, and only rejected lines keep the raw date."""
    compact_lines = validated_lines.drop("datetime_id").withColumn(
        "invoice_date", F.expr("if(refused, invoice_date, NULL)")
    )
    return stage(compact_lines)[0].selectExpr("*", MINUTE_KEY)


def _get_max_invoice_key(facts: DataFrame) -> int | None:
    return facts.selectExpr("max(invoice_key)").first()[0]
