"""Models trained on warehouse data, each evaluated on held-out data."""

from tillstar.models.clusters import rfm_clusters
from tillstar.models.customers import churn_prediction, customer_value_forecast
from tillstar.models.demand import product_demand_forecast

__all__ = [
    "churn_prediction",
    "customer_value_forecast",
    "product_demand_forecast",
    "rfm_clusters",
]
