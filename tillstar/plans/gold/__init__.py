"""Jobs that load, repair and extend the star schema: four dimensions and a fact table."""

from tillstar.plans.gold.dimension_loads import (
    dim_product_load,
    dim_store_load,
    dim_transaction_load,
    dim_vendor_load,
    dimension_change_preview,
    dimensions_first_load,
)
from tillstar.plans.gold.extensions import (
    dim_date_build,
    dimension_attribute_backfill,
    fact_column_backfill,
    store_name_history,
)
from tillstar.plans.gold.fact_loads import fact_sales_first_load, fact_sales_merge
from tillstar.plans.gold.rebuild import gold_rebuild_from_silver
from tillstar.plans.gold.repairs import (
    dim_store_duplicate_repair,
    fact_missing_key_repair,
    fact_source_sync,
    surrogate_key_compaction,
    unused_member_cleanup,
)

__all__ = [
    "dim_date_build",
    "dim_product_load",
    "dim_store_duplicate_repair",
    "dim_store_load",
    "dim_transaction_load",
    "dim_vendor_load",
    "dimension_attribute_backfill",
    "dimension_change_preview",
    "dimensions_first_load",
    "fact_column_backfill",
    "fact_missing_key_repair",
    "fact_sales_first_load",
    "fact_sales_merge",
    "fact_source_sync",
    "gold_rebuild_from_silver",
    "store_name_history",
    "surrogate_key_compaction",
    "unused_member_cleanup",
]
