"""Jobs that publish collections of results to folders, dashboards and databases."""

from tillstar.plans.publishing.analysis import (
    exploratory_analysis_run,
    sales_analysis_run,
)
from tillstar.plans.publishing.dashboards import dashboard_extract, dashboard_refresh

__all__ = [
    "dashboard_extract",
    "dashboard_refresh",
    "exploratory_analysis_run",
    "sales_analysis_run",
]
