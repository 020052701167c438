"""End-to-end star schema loads, load rollback and recovery drills."""

from tillstar.plans.mart.deliveries import csv_delivery_to_gold
from tillstar.plans.mart.drills import mart_restart_after_stop, overlapping_load_guard
from tillstar.plans.mart.load import (
    mart_incremental_load,
    mart_initial_load,
    wide_star_upkeep,
)
from tillstar.plans.mart.withdrawal import bad_load_withdrawal

__all__ = [
    "bad_load_withdrawal",
    "csv_delivery_to_gold",
    "mart_incremental_load",
    "mart_initial_load",
    "mart_restart_after_stop",
    "overlapping_load_guard",
    "wide_star_upkeep",
]
