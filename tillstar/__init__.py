"""An incremental retail sales data mart on vanilla Spark that loads CSV and operational sales into a star schema."""

__version__ = "0.1.0"
