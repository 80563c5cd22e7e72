"""Build fact rows from screened invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import literal
from tillstar.functions.times import minute_key
from tillstar.operators.grouping import summarise
from tillstar.operators.joins import fits_broadcast, lookup_join, prefilter_by_keys
from tillstar.operators.screening import filter_dated_lines
from tillstar.schemas import FACT_MONTH, NATURAL_KEY
from tillstar.sources.scratch import checkpoint, checkpoint_with_metrics

# Maps invoice line columns to fact table columns.
FACT_COLUMN_MAPPING = {
    "invoice_no": "invoice_id",
    "stock_code": "product_id",
    "unit_price": "price",
}

HAS_NATURAL_KEY = " AND ".join(f"{column} IS NOT NULL" for column in NATURAL_KEY)

LINE_TOTAL = "quantity * price"


def select_sale_lines(lines: DataFrame) -> DataFrame:
    """Return the accepted lines that can contribute to a fact, with columns renamed to match the fact table."""
    return lines.withColumnsRenamed(FACT_COLUMN_MAPPING).filter(
        f"{HAS_NATURAL_KEY} AND customer_id > 0 AND price > 0"
    )


def aggregate_net_sales(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per natural key with a positive net quantity.

    Corrections have negative quantities, so the filter is applied after summing. Lines that differ in
    the `extra_keys` columns are netted separately.
    """
    return summarise(
        select_sale_lines(lines), *NATURAL_KEY, *extra_keys, quantity="sum(quantity)"
    ).filter("quantity > 0")


def filter_known_keys(
    sales: DataFrame,
    known_keys: DataFrame,
    referenced_keys: DataFrame,
    keys_like: DataFrame,
) -> DataFrame:
    """Keep the sales whose foreign key is in `known_keys`. `referenced_keys` must include every key in `sales`.

    When a dimension is too large to broadcast, the keys missing from it usually still fit. Anti-joining on
    those avoids shuffling the sales.
    """
    join_keys = known_keys.columns
    if fits_broadcast(known_keys):
        return sales.join(F.broadcast(known_keys), join_keys, "left_semi")
    missing_keys = checkpoint(
        referenced_keys.distinct().join(known_keys, join_keys, "left_anti")
    )
    return lookup_join(sales, missing_keys, join_keys, "left_anti", keys_like=keys_like)


def filter_new_sales(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Keep the sales whose natural key is not already in `facts`.

    Duplicate fact keys are partially aggregated before the shuffle, and the join reuses both sides' partitioning.
    """
    return sales.join(
        facts.select(*NATURAL_KEY).distinct(), list(NATURAL_KEY), "left_anti"
    )


class Period:
    """The minutes covered by a batch, as `datetime_id` values.

    A batch can only duplicate or correct facts in those minutes. A load therefore reads only the matching `months` of
    the fact table and filters them with `narrow` before any shuffle, so its cost does not grow with the table's history.
    """

    def __init__(self, minutes: DataFrame):
        self._minutes, stats = checkpoint_with_metrics(
            minutes.distinct(),
            first="min(datetime_id)",
            last="max(datetime_id)",
            months=f"concat_ws(' ', collect_set({FACT_MONTH}))",
        )
        self._in_span = f"datetime_id BETWEEN {literal(stats['first'], 'string')} AND {literal(stats['last'], 'string')}"
        self.months: list[str] = sorted(stats["months"].split())

    @classmethod
    def of_feed(cls, lines: DataFrame) -> "Period":
        """Build the period from raw lines, reading one column and parsing each distinct date string once."""
        timestamps = filter_dated_lines(lines.select("invoice_date").distinct())
        return cls(timestamps.selectExpr(f"{minute_key('invoiced_at')} AS datetime_id"))

    def narrow(self, facts: DataFrame) -> DataFrame:
        return prefilter_by_keys(facts.filter(self._in_span), self._minutes)
