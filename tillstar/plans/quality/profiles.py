"""Data profiling: column profiles, box plot statistics and outliers."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.grouping import summarise, union_all
from tillstar.operators.profiling import profile_distinct_counts, profile_nulls
from tillstar.operators.quantiles import compute_box_stats, value_counts
from tillstar.schemas import DIMENSIONS, FACT_INVOICES, INVOICE_FEED, LINE_FIELDS
from tillstar.sources.snapshot import Snapshot, Source

BOX_PLOT_MEASURES = ("price", "quantity")


def feed_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw feed's row count and each column's type and null count, before any transformation."""
    return profile_nulls(
        Snapshot.of(spark, source).as_stored(INVOICE_FEED), list(LINE_FIELDS)
    )


def dimension_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each dimension's row count, column types and null counts, for post-load validation."""
    snapshot = Snapshot.of(spark, source)
    return union_all(
        profile_nulls(snapshot.as_stored(spec), list(spec.columns)).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec in DIMENSIONS
    )


def fact_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fact table's row count and each column's type, non-null count and exact distinct count."""
    return profile_distinct_counts(Snapshot.of(spark, source).as_stored(FACT_INVOICES))


def price_quantity_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact quartiles, whiskers, and counts of outliers and non-positive values for price and quantity."""
    counts = value_counts(Snapshot.of(spark, source).facts, BOX_PLOT_MEASURES)
    return union_all(
        summarise(
            counts.filter(f"measure = '{measure}'"),
            measure=f"'{measure}'",
            value_count="coalesce(sum(occurrences), 0)",
            q1=f"double({stats.q1})",
            median=f"double({stats.median})",
            q3=f"double({stats.q3})",
            low_whisker=f"double(min(value) FILTER (WHERE NOT {stats.is_outlier('value')}))",
            high_whisker=f"double(max(value) FILTER (WHERE NOT {stats.is_outlier('value')}))",
            outliers=f"coalesce(sum(occurrences) FILTER (WHERE {stats.is_outlier('value')}), 0)",
            non_positive="coalesce(sum(occurrences) FILTER (WHERE value <= 0), 0)",
        )
        for measure, stats in compute_box_stats(counts, BOX_PLOT_MEASURES).items()
    )


def outlier_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return facts whose price or quantity is outside the IQR fences, which are pushed down to the scan as literals."""
    facts = Snapshot.of(spark, source).facts
    return union_all(
        facts.filter(stats.is_outlier(measure)).selectExpr(
            "invoice_key",
            f"'{measure}' AS measure",
            f"double({measure}) AS observed",
            f"if({measure} < {stats.low_fence}, 'low', 'high') AS side",
            f"double(if({measure} < {stats.low_fence}, {stats.low_fence}, {stats.high_fence})) AS fence",
        )
        for measure, stats in compute_box_stats(
            value_counts(facts, BOX_PLOT_MEASURES), BOX_PLOT_MEASURES
        ).items()
    )
