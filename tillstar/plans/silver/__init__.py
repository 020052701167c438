"""Jobs that load the latest version of each sale from bronze and keep the materialized units report in sync."""

from tillstar.plans.silver.loads import silver_month_refresh, silver_sales_load
from tillstar.plans.silver.units_report import units_report_restatement

__all__ = [
    "silver_month_refresh",
    "silver_sales_load",
    "units_report_restatement",
]
