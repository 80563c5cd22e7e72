"""Customer reports: key metrics, RFM scores and segments, retention."""

from tillstar.plans.customers.report import (
    customer_report,
    customer_segments_by_country,
)
from tillstar.plans.customers.retention import cohort_retention, repurchase_intervals

__all__ = [
    "cohort_retention",
    "customer_report",
    "customer_segments_by_country",
    "repurchase_intervals",
]
