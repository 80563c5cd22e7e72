"""Sales cube by country and time level with all subtotals, precomputed for dashboards.

Distinct counts are not additive, and Spark's built-in cube would shuffle 24 copies of every fact row to compute
them. Instead, each invoice and each customer is shuffled once to collect the (country, month) pairs it appears in
(the `footprint` column). It is then counted once in every cube cell that any of those pairs rolls up to.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.grouping import summarise, union_all
from tillstar.sources.exports import publish
from tillstar.sources.scratch import checkpoint, resolve_output_folder
from tillstar.sources.snapshot import Snapshot, Source

BASE_GRAIN = ("year", "quarter", "month", "country")
TIME_LEVELS = {
    "month": ("year", "quarter", "month"),
    "quarter": ("year", "quarter"),
    "year": ("year",),
    "all": (),
}


def sales_dashboard_cube(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish revenue, units, invoices and customers per month, quarter, year and overall, by country and in total."""
    facts = Snapshot.of(spark, source).facts_with(*BASE_GRAIN)
    aggs = {"total": "sum(total)", "quantity": "sum(quantity)"}
    invoices = checkpoint(
        summarise(facts, *BASE_GRAIN, "customer_id", "invoice_id", **aggs)
    )
    base_cell = f"struct({', '.join(BASE_GRAIN)})"

    def count_distinct_by_cell_set(key: str, measure: str) -> DataFrame:
        cells_per_key = summarise(
            invoices.filter(f"{key} IS NOT NULL"),
            key,
            footprint=f"collect_set({base_cell})",
        )
        return summarise(
            cells_per_key, "sort_array(footprint) AS footprint", **{measure: "count(*)"}
        )

    partial_aggregates = [
        summarise(invoices, *BASE_GRAIN, **aggs).selectExpr(
            f"array({base_cell}) AS footprint", *aggs
        ),
        count_distinct_by_cell_set("invoice_id", "invoices"),
        count_distinct_by_cell_set("customer_id", "customers"),
    ]
    rollup_cells = f"array_distinct(flatten(transform(footprint, place -> {_cube_cells_expr('place')})))"
    cube = summarise(
        union_all(partial_aggregates).selectExpr("*", f"inline({rollup_cells})"),
        "time_level",
        "all_countries",
        *BASE_GRAIN,
        revenue="double(sum(total))",
        quantity="sum(quantity)",
        invoices="coalesce(sum(invoices), 0)",
        customers="sum(customers)",
    )
    return publish(cube, resolve_output_folder(spark, output), "sales_cube")


def _cube_cells_expr(base_cell: str) -> str:
    """Build a SQL array of the eight cube cells that a (country, month) pair rolls up to."""
    cells = []
    for level, time_columns in TIME_LEVELS.items():
        for grouping_set in (time_columns, (*time_columns, "country")):
            fields = ", ".join(
                f"if({field in grouping_set}, {base_cell}.{field}, NULL) AS {field}"
                for field in BASE_GRAIN
            )
            cells.append(
                f"struct('{level}' AS time_level, {'country' not in grouping_set} AS all_countries, {fields})"
            )
    return f"array({', '.join(cells)})"
