"""Statistical and machine learning models fitted to the sales data."""

from tillstar.plans.models.demand import (
    discount_response_model,
    store_product_recommendations,
    store_units_forecast,
)
from tillstar.plans.models.groupings import store_mix_clusters, vendor_identity_groups
from tillstar.plans.models.seasons_and_prices import (
    like_for_like_price_index,
    store_season_adjusted_units,
)
from tillstar.plans.models.single_sales import (
    customer_segment_classifier,
    sale_anomaly_scores,
)

__all__ = [
    "customer_segment_classifier",
    "discount_response_model",
    "like_for_like_price_index",
    "sale_anomaly_scores",
    "store_mix_clusters",
    "store_product_recommendations",
    "store_season_adjusted_units",
    "store_units_forecast",
    "vendor_identity_groups",
]
