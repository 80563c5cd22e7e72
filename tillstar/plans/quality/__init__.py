"""Data profiling and quality checks for the feed and the warehouse."""

from tillstar.plans.quality.feed import (
    feed_file_manifest,
    feed_quarantine,
    feed_reconciliation,
    late_delivery_report,
)
from tillstar.plans.quality.profiles import (
    dimension_column_profile,
    fact_column_profile,
    feed_column_profile,
    outlier_facts,
    price_quantity_box_stats,
)

__all__ = [
    "dimension_column_profile",
    "fact_column_profile",
    "feed_column_profile",
    "feed_file_manifest",
    "feed_quarantine",
    "feed_reconciliation",
    "late_delivery_report",
    "outlier_facts",
    "price_quantity_box_stats",
]
