"""Returns and cancellations. These are read from the feed because the fact table only holds positive quantities."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import full_days_between
from tillstar.operators.as_of import as_of_join
from tillstar.operators.grouping import summarise
from tillstar.operators.joins import prefilter_by_keys
from tillstar.operators.screening import filter_dated_lines
from tillstar.sources.scratch import checkpoint
from tillstar.sources.snapshot import Snapshot, Source

# Cancellations have their own invoice numbers, prefixed with an uppercase C.
IS_CANCELLATION = "startswith(invoice_no, 'C')"


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute units sold, units returned, returned amount and return rate per stock code.

    Returns include both cancellations and corrections.
    """
    lines = Snapshot.of(spark, source).feed.filter(
        "stock_code IS NOT NULL AND unit_price > 0 AND quantity <> 0"
    )
    product_totals = summarise(
        lines,
        "stock_code",
        sold_units="sum(greatest(quantity, 0))",
        returned_units="-sum(least(quantity, 0))",
        returned_amount="double(coalesce(-sum(quantity * unit_price) FILTER (WHERE quantity < 0), 0))",
    )
    return product_totals.selectExpr(
        "*", "try_divide(returned_units, sold_units) AS return_rate"
    )


def cancellation_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each cancellation to the customer's latest purchase of that product in the same minute or earlier."""
    join_keys = ["customer_id", "stock_code"]
    lines = Snapshot.of(spark, source).feed.filter(
        "stock_code IS NOT NULL AND customer_id > 0"
    )
    cancelled_lines = filter_dated_lines(
        lines.filter(f"quantity < 0 AND {IS_CANCELLATION}")
    )
    cancellations = checkpoint(
        cancelled_lines.selectExpr(*join_keys, "invoiced_at", "row_seq", "quantity")
    )
    candidates = prefilter_by_keys(
        lines.filter(f"quantity > 0 AND NOT {IS_CANCELLATION}"),
        cancellations.select(*join_keys),
    )
    purchases = filter_dated_lines(candidates).selectExpr(
        *join_keys, "invoiced_at", "row_seq", "invoice_no", "quantity"
    )
    return as_of_join(
        cancellations, purchases, join_keys, "invoiced_at", tie_break="row_seq"
    ).selectExpr(
        "row_seq",
        "match.row_seq AS purchase_row_seq",
        "match.invoice_no AS purchase_invoice_no",
        f"{full_days_between('match.invoiced_at', 'invoiced_at')} AS days_between",
        "match.quantity + quantity < 0 AS exceeds_purchase",
    )
