"""Test loads and repairs of the silver layer and gold star schema: reruns, load modes and side outputs."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    create_df,
    landing,
    run_sql,
    to_sorted_tuples,
    make_txn_id,
)
from tillstar.operators.merge import AmbiguousMergeError
from tillstar.operators.versions import to_silver
from tillstar.plans import gold
from tillstar.plans.gold.dimension_loads import LoadMode, load_dimensions
from tillstar.plans.gold.extensions import enrich_dimensions
from tillstar.plans.gold.fact_loads import HELD_BACK_SALES, load_fact
from tillstar.plans.gold.repairs import (
    MERGED_STORE_KEYS,
    REMOVED_FACT_ROWS,
    RETIRED_MEMBERS,
    UNRESOLVED_FACT_ROWS,
    key_map_table,
    retire_unused_members,
)
from tillstar.plans.silver.loads import MONTHLY_SILVER, append_new_sales, refresh_silver
from tillstar.schema import (
    BRONZE,
    DIMENSIONS,
    FACT,
    PRODUCT,
    SHARED_DIMENSIONS,
    SILVER,
    STORE,
    VENDOR,
)
from tillstar.sources.inputs import read_input
from tillstar.sources.warehouse import open_warehouse

pytestmark = pytest.mark.usefixtures("planned_once")


@pytest.fixture
def sales(spark):
    return lambda *bronze_rows: to_silver(create_df(spark, BRONZE, bronze_rows))


def test_only_new_sales_are_appended_to_silver(spark, tmp_path):
    for count in (1, 3, 3):
        append_new_sales(
            create_df(spark, BRONZE, [landing(n) for n in range(count)] * 2),
            str(tmp_path),
        )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path)).select("transaction_id")
    ) == [(make_txn_id(0),), (make_txn_id(1),), (make_txn_id(2),)]


def test_refresh_rewrites_old_and_new_partitions_when_sale_month_changes(
    spark, warehouse
):
    initial_rows = [landing(month, sale_month=month) for month in (1, 2, 3)]
    refresh_silver(warehouse, create_df(spark, BRONZE, initial_rows), MONTHLY_SILVER)
    previous_release = warehouse.release()
    moved_row = landing(1, 2, sale_month=None)
    resent_row = landing(2, 2, sale_month=2)
    refresh_silver(
        warehouse, create_df(spark, BRONZE, [moved_row, resent_row]), MONTHLY_SILVER
    )
    assert warehouse.release().partitions_changed_since(
        previous_release, MONTHLY_SILVER
    ) == {(2024, 1), (2024, None)}
    months_df = warehouse.table(MONTHLY_SILVER).select("transaction_id", "sale_month")
    assert to_sorted_tuples(months_df) == [
        (make_txn_id(1), None),
        (make_txn_id(2), 2),
        (make_txn_id(3), 3),
    ]


def test_out_of_order_version_does_not_overwrite_newer_unchanged_version(
    spark, warehouse
):
    for version in (landing(1, 1), landing(1, 3), landing(1, 2, units_sold=9)):
        refresh_silver(
            warehouse, create_df(spark, BRONZE, [version]), loads_in_order=False
        )
    assert to_sorted_tuples(
        warehouse.table(SILVER).select("load_id", "units_sold")
    ) == [(3, 1)]


@pytest.mark.parametrize(
    ("mode", "members"),
    [
        ("auto", [(1, "V2"), (2, "V1")]),
        (LoadMode.INCREMENTAL, [(1, "V2"), (2, "V1")]),
        (LoadMode.INITIAL, [(1, "V1")]),
    ],
)
def test_dimension_load_modes(warehouse, sales, mode, members):
    for vendor in ("V2", "V1"):
        load_dimensions(warehouse, [VENDOR], sales(landing(1, vendor_id=vendor)), mode)
    assert to_sorted_tuples(warehouse.table(VENDOR.table)) == members


def test_dimension_is_created_when_missing_from_inputs(spark):
    inputs = {
        BRONZE.name: create_df(
            spark, BRONZE, [landing(1, vendor_id="V2"), landing(2, vendor_id="V1")]
        )
    }
    assert to_sorted_tuples(gold.dim_vendor_load(spark, inputs)) == [
        (1, "V1"),
        (2, "V2"),
    ]


def test_initial_dimension_load_raises_when_fact_table_exists(warehouse, sales):
    load_dimensions(warehouse, DIMENSIONS, sales(landing(1)))
    load_fact(warehouse, sales(landing(1)))
    with pytest.raises(ValueError, match="stored fact table"):
        load_dimensions(
            warehouse, [VENDOR], sales(landing(2, vendor_id="V0")), LoadMode.INITIAL
        )


def test_invalid_load_mode_raises(warehouse, sales):
    with pytest.raises(ValueError, match="not a valid Mode"):
        load_dimensions(warehouse, [VENDOR], sales(landing(1)), "inital")


def test_dimension_load_populates_attributes_added_by_enrichment(warehouse, sales):
    load_dimensions(warehouse, [PRODUCT, VENDOR], sales(landing(1)))
    enrich_dimensions(warehouse, sales(landing(1)))
    load_dimensions(
        warehouse, [PRODUCT], sales(landing(1), landing(2, product_sku="CD-2"))
    )
    products_df = warehouse.table(PRODUCT.table)
    assert to_sorted_tuples(products_df) == [
        (1, "AB-1", "AB", "Imaging", "Brandy"),
        (2, "CD-2", "CD", "Imaging", "Brandy"),
    ]


def test_sale_is_held_back_until_all_dimension_keys_resolve(warehouse, sales):
    initial_df = sales(landing(1))
    updates_df = sales(landing(1, 2, revenue=11), landing(2, vendor_id="V2"))
    load_dimensions(warehouse, DIMENSIONS, initial_df)
    load_fact(warehouse, initial_df)
    load_fact(warehouse, updates_df)
    held_back_df = warehouse.table(HELD_BACK_SALES).select(
        "transaction_id", "vendor_id", VENDOR.key
    )
    assert to_sorted_tuples(held_back_df) == [(make_txn_id(2), "V2", None)]

    load_dimensions(warehouse, DIMENSIONS, updates_df)
    load_fact(warehouse, warehouse.table(HELD_BACK_SALES))
    assert warehouse.table(HELD_BACK_SALES).isEmpty()
    assert to_sorted_tuples(warehouse.table(FACT)) == [
        (1, 1, 1, 1, Decimal(11), 1),
        (2, 1, 1, 2, Decimal(10), 1),
    ]


def test_fact_merge_rejects_duplicate_keys_and_leaves_table_unchanged(warehouse, sales):
    initial_df = sales(landing(1))
    load_dimensions(warehouse, DIMENSIONS, initial_df)
    load_fact(warehouse, initial_df)
    with pytest.raises(AmbiguousMergeError):
        load_fact(warehouse, initial_df.union(sales(landing(1, revenue=11))))
    assert to_sorted_tuples(warehouse.table(FACT)) == [(1, 1, 1, 1, Decimal(10), 1)]


def test_key_repair_logs_unresolved_fact_rows(spark, odd_dir, tmp_path):
    repaired_df = gold.fact_missing_key_repair(spark, odd_dir, str(tmp_path))
    dim_keys = [
        {row[0] for row in read_input(spark, odd_dir, dim.table).collect()}
        for dim in SHARED_DIMENSIONS
    ]
    unresolved = [
        row
        for row in to_sorted_tuples(repaired_df)
        if any(key not in keys for key, keys in zip(row[1:4], dim_keys))
    ]
    assert (
        unresolved
        and to_sorted_tuples(
            open_warehouse(spark, str(tmp_path)).table(UNRESOLVED_FACT_ROWS)
        )
        == unresolved
    )


def test_sync_logs_removed_rows_with_reason(spark, odd_dir, tmp_path):
    gold.fact_source_sync(spark, odd_dir, str(tmp_path))
    sql = """SELECT fact_sales.*, transaction_id, if(transaction_id IS NULL, 'set_aside', 'deleted') AS reason
             FROM fact_sales LEFT JOIN dim_transaction USING (dim_transaction_key)
             ANTI JOIN source_sales USING (transaction_id)"""
    assert_same_rows(
        open_warehouse(spark, str(tmp_path)).table(REMOVED_FACT_ROWS),
        run_sql(odd_dir, sql),
    )


def test_sync_refreshes_backfilled_columns(spark, odd_dir, tmp_path):
    gold.fact_column_backfill(spark, odd_dir, str(tmp_path))
    synced_df = gold.fact_source_sync(spark, odd_dir, str(tmp_path))
    sql = """SELECT DISTINCT dim_transaction_key, discount_applied, sales_channel
             FROM fact_sales JOIN dim_transaction USING (dim_transaction_key)
             JOIN source_sales USING (transaction_id)"""
    assert_same_rows(
        synced_df.select("dim_transaction_key", "discount_applied", "sales_channel"),
        run_sql(odd_dir, sql),
    )
    assert not synced_df.filter("dim_date_key IS NOT NULL").isEmpty()


def test_duplicate_stores_are_merged_and_mapped_to_surviving_key(
    spark, odd_dir, tmp_path
):
    gold.dim_store_duplicate_repair(spark, odd_dir, str(tmp_path))
    warehouse = open_warehouse(spark, str(tmp_path))
    min_key_expr = "min(dim_store_key) OVER (PARTITION BY store_id)"
    deduplicated_sql = f"SELECT * FROM dim_store QUALIFY dim_store_key = {min_key_expr}"
    key_map_sql = f"""SELECT dim_store_key AS removed_key, {min_key_expr} AS surviving_key
                FROM dim_store QUALIFY removed_key > {min_key_expr}"""
    assert_same_rows(warehouse.table(STORE.table), run_sql(odd_dir, deduplicated_sql))
    assert_same_rows(warehouse.table(MERGED_STORE_KEYS), run_sql(odd_dir, key_map_sql))


def test_retired_member_surrogate_key_is_not_reused(warehouse, sales):
    sales_df = sales(landing(1))
    load_dimensions(
        warehouse,
        DIMENSIONS,
        sales(*(landing(n, vendor_id=f"V{n}") for n in (1, 2, 3))),
    )
    load_fact(warehouse, sales_df)
    retire_unused_members(warehouse, sales_df)
    load_dimensions(warehouse, [VENDOR], sales(landing(4, vendor_id="V4")))
    assert to_sorted_tuples(warehouse.table(VENDOR.table)) == [
        (1, "V1"),
        (3, "V3"),
        (4, "V4"),
    ]
    assert to_sorted_tuples(warehouse.table(RETIRED_MEMBERS)) == [
        ("transaction", make_txn_id(2), 2),
        ("vendor", "V2", 2),
    ]


def test_key_compaction_maps_old_surrogate_keys_to_new(spark, odd_dir, tmp_path):
    gold.surrogate_key_compaction(spark, odd_dir, str(tmp_path))
    warehouse = open_warehouse(spark, str(tmp_path))
    for dimension in DIMENSIONS:
        old_df = read_input(spark, odd_dir, dimension.table)
        mapped_df = old_df.join(
            warehouse.table(key_map_table(dimension)),
            col(dimension.key) == col("old_key"),
        )
        renumbered_df = mapped_df.withColumn(dimension.key, col("new_key")).select(
            *old_df.columns
        )
        assert_same_rows(warehouse.table(dimension.table), renumbered_df)
