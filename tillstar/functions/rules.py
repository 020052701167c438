"""The operational table's constraints as SQL predicates, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from tillstar.functions.sales import list_matching_conditions
from tillstar.schema import SALE_COLUMNS

# Constraints declared by the operational table: maximum lengths in characters, inclusive ranges and allowed channels.
MAX_LENGTHS = {
    "transaction_id": 15,
    "store_id": 10,
    "vendor_id": 10,
    "product_sku": 15,
    "store_name": 30,
    "vendor_name": 25,
    "category": 20,
    "product_brand": 20,
    "customer_segment": 15,
    "sales_channel": 10,
}
RANGES = {
    "day_range": ("sale_day", 1, 31),
    "month_range": ("sale_month", 1, 12),
    "year_range": ("sale_year", -32768, 32767),
    "quarter_range": ("sale_quarter", 1, 4),
    "discount_range": ("discount_applied", 0, 1),
}
ONLINE, IN_STORE = "Online", "In-Store"


@dataclass(frozen=True)
class Rule:
    """A named constraint with the rejection reason reported to the sender and a SQL violation predicate per column."""

    name: str
    reason: str
    faults: Mapping[str, str]

    @property
    def broken(self) -> str:
        """SQL predicate that is true if any column violates the rule. As in a CHECK constraint, null passes."""
        return f"({' OR '.join(self.faults.values())}) IS TRUE"


# The only rule that a null value violates.
NOT_NULL = Rule(
    "not_null", "null_value", {name: f"{name} IS NULL" for name in SALE_COLUMNS}
)

# All row-level rules for sales, most severe first. Shared by the CSV loads, the quarantine and the scorecard.
RECORD_RULES = (
    NOT_NULL,
    Rule(
        "max_length",
        "too_long",
        {name: f"length({name}) > {limit}" for name, limit in MAX_LENGTHS.items()},
    ),
    *(
        Rule(
            rule_name,
            "out_of_range",
            {column: f"{column} NOT BETWEEN {low} AND {high}"},
        )
        for rule_name, (column, low, high) in RANGES.items()
    ),
    Rule(
        "channel_value",
        "bad_channel",
        {"sales_channel": f"sales_channel NOT IN ('{ONLINE}', '{IN_STORE}')"},
    ),
)


def list_violations() -> Column:
    """Return the comma-separated names of the rules that a record violates, or an empty string if it is valid."""
    return list_matching_conditions({rule.name: rule.broken for rule in RECORD_RULES})
