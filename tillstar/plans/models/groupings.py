"""Vendor entity resolution and store clustering."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    zeroifnull,
)

from tillstar.frames import collect_distinct_values
from tillstar.functions.aggregates import money_total
from tillstar.operators.clustering import cluster_profiles
from tillstar.operators.components import find_connected_components
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import number_rows
from tillstar.schema import SOURCE
from tillstar.scratch import checkpoint_rows
from tillstar.sources.inputs import Inputs, read_input

NUM_STORE_CLUSTERS = 5
MAX_CATEGORIES = 10_000


def group_vendors_by_name(sales: DataFrame) -> DataFrame:
    """Group vendor IDs into connected components by shared name, ignoring ASCII case and leading or trailing spaces."""
    normalized_name = translate(trim("vendor_name"), ascii_uppercase, ascii_lowercase)
    name_variants = sales.groupBy("vendor_id", "vendor_name").agg(
        F.sum("revenue").alias("revenue")
    )
    vendor_names = checkpoint_rows(
        name_variants.select("vendor_id", normalized_name.alias("name"), "revenue")
    )

    # An edge from each ID to the lowest ID with the same name gives the same components as all pairwise edges.
    non_empty_names = vendor_names.filter(col("name") != "")
    edges = lookup_join(
        non_empty_names,
        non_empty_names.groupBy("name").agg(F.min("vendor_id").alias("first_id")),
        "name",
    )
    components = find_connected_components(edges.select("vendor_id", "first_id")).toDF(
        "vendor_id", "root"
    )
    vendors = (
        vendor_names.groupBy("vendor_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(components, "vendor_id", "left")
        .withColumn("group_vendor_id", coalesce("root", "vendor_id"))
    )
    group_totals = vendors.groupBy("group_vendor_id").agg(
        count("*").alias("group_size"), money_total().alias("group_revenue")
    )
    return lookup_join(
        vendors.select("vendor_id", "group_vendor_id"), group_totals, "group_vendor_id"
    )


def cluster_stores(
    sales: DataFrame, num_clusters: int = NUM_STORE_CLUSTERS
) -> DataFrame:
    """Cluster stores by the share of their sales in each category. Clusters are numbered by their lowest store ID."""
    category_counts = checkpoint_rows(sales.groupBy("store_id", "category").count())
    # Categories are the model's features: each adds one dimension to every profile vector and centroid.
    categories = collect_distinct_values(category_counts, "category", MAX_CATEGORIES)
    category_shares = transform(
        lit(categories).cast("array<string>"),
        lambda category: zeroifnull(try_element_at("counts", category))
        / col("sale_count"),
    )
    count_map = map_from_entries(collect_list(struct("category", "count")))
    profiles = (
        category_counts.groupBy("store_id")
        .agg(F.sum("count").alias("sale_count"), count_map.alias("counts"))
        .select("store_id", "sale_count", category_shares.alias("profile"))
    )
    assignments = cluster_profiles(checkpoint_rows(profiles), "store_id", num_clusters)
    cluster_numbers = number_rows(
        assignments.groupBy("cluster").agg(F.min("store_id").alias("lowest")),
        ["lowest"],
        "cluster_no",
    )
    return lookup_join(assignments, cluster_numbers, "cluster").select(
        "store_id",
        "sale_count",
        col("cluster_no").cast("int"),
        col("distance").alias("centre_distance"),
    )


def vendor_identity_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group vendor IDs that belong to the same company, across any number of renames and re-registrations.

    Returns one row per vendor ID, with its group's lowest ID, size and total revenue.
    """
    return group_vendors_by_name(read_input(spark, inputs, SOURCE))


def store_mix_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group stores into five clusters by category mix for peer comparison.

    Returns one row per store, with its cluster and its distance from the centroid. The result is deterministic.
    """
    return cluster_stores(read_input(spark, inputs, SOURCE))
