"""Store, product and period reports built from the sales data or the star schema."""

from tillstar.plans.reports.estimates import (
    approx_best_sellers,
    approx_distinct_assortment,
    approx_unit_price_quantiles,
    stratified_audit_sample,
)
from tillstar.plans.reports.lookups import (
    category_channel_lookup,
    date_layout_lookup,
    store_sales_lookup,
)
from tillstar.plans.reports.products import (
    price_volume_bridge,
    product_abc_classes,
    top_products_per_store,
    unit_price_outliers,
)
from tillstar.plans.reports.star import (
    star_revenue_by_store_and_code,
    star_vendor_scorecard,
)
from tillstar.plans.reports.stores import (
    store_assortment_peers,
    store_daily_trend,
    store_silent_periods,
    store_year_ranking,
    units_by_store_year,
)
from tillstar.plans.reports.summaries import (
    category_channel_segment_cube,
    discount_band_channel_table,
    sales_calendar_rollup,
)

__all__ = [
    "approx_best_sellers",
    "approx_distinct_assortment",
    "approx_unit_price_quantiles",
    "category_channel_lookup",
    "category_channel_segment_cube",
    "date_layout_lookup",
    "discount_band_channel_table",
    "price_volume_bridge",
    "product_abc_classes",
    "sales_calendar_rollup",
    "star_revenue_by_store_and_code",
    "star_vendor_scorecard",
    "store_assortment_peers",
    "store_daily_trend",
    "store_sales_lookup",
    "store_silent_periods",
    "store_year_ranking",
    "stratified_audit_sample",
    "top_products_per_store",
    "unit_price_outliers",
    "units_by_store_year",
]
