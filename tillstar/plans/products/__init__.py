"""Product analytics: returns, market basket analysis and duplicate product detection."""

from tillstar.plans.products.aliases import product_alias_groups
from tillstar.plans.products.baskets import frequent_product_sets, similar_products
from tillstar.plans.products.returns import cancellation_matching, product_return_rates

__all__ = [
    "cancellation_matching",
    "frequent_product_sets",
    "product_alias_groups",
    "product_return_rates",
    "similar_products",
]
