"""Sales reports by product, country and time period."""

from tillstar.plans.sales.cube import sales_dashboard_cube
from tillstar.plans.sales.estimates import (
    approx_active_customers,
    approx_best_sellers,
    approx_box_stats,
    approx_customers_per_product,
)
from tillstar.plans.sales.revenue_changes import revenue_change_drivers
from tillstar.plans.sales.trends import daily_revenue_trend, monthly_growth

__all__ = [
    "approx_active_customers",
    "approx_best_sellers",
    "approx_box_stats",
    "approx_customers_per_product",
    "daily_revenue_trend",
    "monthly_growth",
    "revenue_change_drivers",
    "sales_dashboard_cube",
]
