"""End-to-end tests of the mart load across successive nightly runs, including failure scenarios."""

import threading
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    landing,
    run_sql,
    sale,
    to_sorted_tuples,
    make_txn_id,
)
from tillstar.jobs import read_reference_sql
from tillstar.parallel import run_in_parallel
from tillstar.plans import gold, ingest, mart, reports
from tillstar.plans.gold.calendar import DIM_DATE
from tillstar.plans.gold.dimension_loads import LoadMode
from tillstar.plans.gold.repairs import compact_keys
from tillstar.plans.ingest.extract import land_above_watermark
from tillstar.plans.ingest.watermark import get_current_watermark
from tillstar.plans.mart import drills, withdrawal
from tillstar.plans.mart.drills import (
    SimulatedCrash,
    load_with_simulated_crash,
    star_figures,
)
from tillstar.plans.mart.load import (
    MartPaths,
    LoadStep,
    load_in_ranges,
    load_mart,
    get_mart_inputs,
    read_mart,
)
from tillstar.schema import (
    BRONZE,
    FACT,
    SILVER,
    SOURCE,
    STAR_TABLES,
    STORE,
    TRANSACTION,
    WATERMARK,
)
from tillstar.sources.bronze import Bronze
from tillstar.sources.catalog import STAR_VIEW
from tillstar.sources.inputs import read_input
from tillstar.sources.warehouse import open_warehouse

pytestmark = pytest.mark.usefixtures("planned_once")

FIRST_SNAPSHOT = [sale(1, vendor_id="V5"), sale(2, vendor_id="V4")]
SECOND_SNAPSHOT = [*FIRST_SNAPSHOT, sale(3, vendor_id="V3")]
THIRD_SNAPSHOT = [*SECOND_SNAPSHOT, sale(4, vendor_id="V2")]


@pytest.fixture
def paths(tmp_path) -> MartPaths:
    return MartPaths.under(str(tmp_path))


def keys(warehouse) -> list[tuple]:
    return to_sorted_tuples(
        read_mart(warehouse).select(
            "dim_transaction_key", "vendor_id", "dim_vendor_key", "last_load"
        )
    )


@pytest.mark.parametrize(
    ("stop_at", "vendor_keys"),
    [
        (LoadStep.LANDED, (4, 3)),
        (LoadStep.MEMBERS_WRITTEN, (3, 4)),
        (LoadStep.FACT_WRITTEN, (3, 4)),
    ],
)
def test_restart_with_new_source_rows_preserves_surrogate_keys(
    spark, paths, stop_at, vendor_keys
):
    warehouse = load_mart(create_df(spark, SOURCE, FIRST_SNAPSHOT), paths)
    with pytest.raises(SimulatedCrash):
        load_with_simulated_crash(
            create_df(spark, SOURCE, SECOND_SNAPSHOT), paths, stop_at
        )
    assert keys(warehouse) == [
        (1, "V5", 2, make_txn_id(2)),
        (2, "V4", 1, make_txn_id(2)),
    ]

    load_mart(create_df(spark, SOURCE, THIRD_SNAPSHOT), paths)
    assert keys(warehouse) == [
        (n, f"V{6 - n}", key, make_txn_id(4))
        for n, key in enumerate((2, 1, *vendor_keys), 1)
    ]
    for layer in (Bronze(spark, paths.bronze).read(), warehouse.table(SILVER)):
        assert to_sorted_tuples(layer.select("transaction_id")) == [
            (make_txn_id(number),) for number in range(1, 5)
        ]


def test_load_without_new_data_publishes_no_release(spark, paths):
    source = create_df(spark, SOURCE, FIRST_SNAPSHOT)
    assert (
        load_mart(source, paths).release().number
        == load_mart(source, paths).release().number
    )


def test_insert_only_load_appends_to_large_tables(spark, paths):
    before = load_mart(create_df(spark, SOURCE, FIRST_SNAPSHOT), paths).release()
    after = load_mart(create_df(spark, SOURCE, SECOND_SNAPSHOT), paths).release()
    for table in (SILVER, TRANSACTION.table, FACT):
        assert set(before.files[table.name].paths) < set(after.files[table.name].paths)
        assert after.read_last_write(table).count() == 1


def test_load_in_ranges_resumes_from_watermark(spark, paths):
    source = create_df(spark, SOURCE, THIRD_SNAPSHOT)
    load_mart(source, paths, up_to=make_txn_id(1))
    warehouse = load_in_ranges(source, paths, ranges=2)
    assert keys(warehouse) == [
        (1, "V5", 1, make_txn_id(4)),
        (2, "V4", 2, make_txn_id(4)),
        (3, "V3", 4, make_txn_id(4)),
        (4, "V2", 3, make_txn_id(4)),
    ]
    assert to_sorted_tuples(Bronze(spark, paths.bronze).read().select("load_id")) == [
        (1,),
        (2,),
        (3,),
        (3,),
    ]


def test_initial_load_replaces_mart_atomically(spark, paths):
    warehouse = load_mart(create_df(spark, SOURCE, FIRST_SNAPSHOT), paths)
    before, keys_by_step = keys(warehouse), {}
    source = create_df(spark, SOURCE, THIRD_SNAPSHOT[2:])
    load_mart(
        source,
        paths,
        LoadMode.INITIAL,
        on_step=lambda step: keys_by_step.update({step: keys(warehouse)}),
    )
    assert keys_by_step.pop(LoadStep.PUBLISHED) == [
        (1, "V3", 2, make_txn_id(4)),
        (2, "V2", 1, make_txn_id(4)),
    ]
    assert list(keys_by_step.values()) == [before] * 3


def test_correction_from_another_job_propagates_to_fact_table(spark, paths):
    source = create_df(spark, SOURCE, FIRST_SNAPSHOT)
    warehouse = load_mart(source, paths)
    Bronze(spark, paths.bronze).land(
        create_df(spark, SOURCE, [sale(1, vendor_id="V5", revenue=99)]), 2, "correction"
    )
    load_mart(source, paths)
    for layer in (read_mart(warehouse), warehouse.table(SILVER)):
        assert to_sorted_tuples(layer.select("transaction_id", "revenue")) == [
            (make_txn_id(1), Decimal(99)),
            (make_txn_id(2), Decimal(10)),
        ]


def test_mart_bootstrapped_from_history_only_loads_later_sales(spark, paths):
    history = create_df(spark, BRONZE, [landing(1, 9, vendor_id="V5")])
    load_mart(
        create_df(spark, SOURCE, []), paths, LoadMode.INCREMENTAL, history=history
    )
    warehouse = load_mart(create_df(spark, SOURCE, FIRST_SNAPSHOT[1:]), paths)
    assert keys(warehouse) == [
        (1, "V5", 1, make_txn_id(2)),
        (2, "V4", 2, make_txn_id(2)),
    ]


def test_sales_are_reextracted_after_empty_initial_load(spark, paths):
    source = create_df(spark, SOURCE, FIRST_SNAPSHOT)
    before = keys(load_mart(source, paths, LoadMode.INCREMENTAL))
    assert keys(load_mart(source, paths, LoadMode.INITIAL, up_to=make_txn_id(0))) == []
    assert keys(load_mart(source, paths)) == before


def test_load_after_backfills_reconciles_mart_with_source(spark, paths, tmp_path):
    load_mart(create_df(spark, SOURCE, [sale(1), sale(3)]), paths)
    source = create_df(spark, SOURCE, [sale(1, revenue=99), sale(2), sale(3)])
    for backfill in (ingest.watermark_gap_backfill, ingest.source_correction_backfill):
        backfill(
            spark, {**get_mart_inputs(spark, paths), SOURCE.name: source}, str(tmp_path)
        )
    loaded = read_mart(load_mart(source, paths)).select("transaction_id", "revenue")
    assert to_sorted_tuples(loaded) == [
        (make_txn_id(1), Decimal(99)),
        (make_txn_id(2), Decimal(10)),
        (make_txn_id(3), Decimal(10)),
    ]


def test_late_arriving_sale_does_not_revert_store_name(spark, paths):
    nightly_sales = [
        sale(1, store_name="New", sale_month=6),
        sale(2, store_name="Old"),
        sale(3, store_name="Newer", sale_month=7),
    ]
    store_names = []
    for count in (1, 2, 3):
        warehouse = load_mart(create_df(spark, SOURCE, nightly_sales[:count]), paths)
        store_names += [
            row.store_name for row in warehouse.table(STORE.table).collect()
        ]
    assert store_names == ["New", "New", "Newer"]


def test_store_name_is_recomputed_after_sale_date_correction(spark, paths):
    source = create_df(
        spark,
        SOURCE,
        [sale(1, store_name="Old", sale_year=2042), sale(2, store_name="New")],
    )
    warehouse = load_mart(source, paths)
    assert to_sorted_tuples(warehouse.table(STORE.table)) == [(1, "S1", "Old")]
    Bronze(spark, paths.bronze).land(
        create_df(spark, SOURCE, [sale(1, store_name="Old", sale_year=2022)]),
        2,
        "correction",
    )
    assert to_sorted_tuples(load_mart(source, paths).table(STORE.table)) == [
        (1, "S1", "New")
    ]


def test_concurrent_loads_match_single_load(spark, paths):
    load_mart(create_df(spark, SOURCE, FIRST_SNAPSHOT), paths)
    source = create_df(spark, SOURCE, SECOND_SNAPSHOT)
    warehouse, _ = run_in_parallel(
        spark, lambda: load_mart(source, paths), lambda: load_mart(source, paths)
    )
    assert keys(warehouse) == [
        (1, "V5", 2, make_txn_id(3)),
        (2, "V4", 1, make_txn_id(3)),
        (3, "V3", 3, make_txn_id(3)),
    ]
    assert Bronze(spark, paths.bronze).read().count() == 3


def test_sales_landed_concurrently_above_watermark_are_not_duplicated(spark, paths):
    bronze = Bronze(spark, paths.bronze)
    latest_source = create_df(spark, SOURCE, THIRD_SNAPSHOT)

    def simulate_concurrent_extract(step: LoadStep) -> None:
        if step is LoadStep.LANDED:
            land_above_watermark(latest_source, bronze, make_txn_id(2))

    load_mart(create_df(spark, SOURCE, FIRST_SNAPSHOT), paths)
    load_mart(
        create_df(spark, SOURCE, SECOND_SNAPSHOT),
        paths,
        on_step=simulate_concurrent_extract,
    )
    loaded = read_mart(load_mart(latest_source, paths)).select(
        "transaction_id", "last_load"
    )
    assert to_sorted_tuples(loaded) == [
        (make_txn_id(number), make_txn_id(4)) for number in range(1, 5)
    ]
    assert bronze.read().count() == 4


def test_load_retries_as_noop_after_write_conflict(spark, paths):
    load_mart(create_df(spark, SOURCE, FIRST_SNAPSHOT), paths)
    source = create_df(spark, SOURCE, SECOND_SNAPSHOT)
    steps = []

    def trigger_conflict_once(step: LoadStep) -> None:
        steps.append(step)
        if steps == [LoadStep.LANDED]:
            load_mart(source, paths)

    assert len(keys(load_mart(source, paths, on_step=trigger_conflict_once))) == 3
    assert steps == [LoadStep.LANDED, LoadStep.OVERTAKEN, LoadStep.LANDED]


def test_catalog_reader_never_sees_missing_tables_or_inconsistent_keys(
    spark, tmp_path, monkeypatch
):
    paths = MartPaths.under(str(tmp_path), "watched")
    original_sql = spark.sql
    snapshots = []
    sparse_key_tables = {
        table.name: create_df(spark, table, []) for table in STAR_TABLES
    }
    sparse_key_tables[TRANSACTION.table.name] = create_df(
        spark, TRANSACTION.table, [(70, make_txn_id(1)), (2, make_txn_id(2))]
    )
    open_warehouse(spark, str(tmp_path), sparse_key_tables, adopting=STAR_TABLES)
    warehouse = load_mart(create_df(spark, SOURCE, FIRST_SNAPSHOT), paths)

    def execute_and_snapshot(statement: str):
        result = original_sql(statement)
        if not statement.startswith("DESCRIBE"):
            assert all(
                spark.catalog.tableExists(f"watched.{table.name}")
                for table in STAR_TABLES
            )
            star = original_sql(
                "SELECT transaction_id, vendor_id, last_load FROM watched.star_sales"
            )
            snapshots.append(tuple(to_sorted_tuples(star)))
        return result

    monkeypatch.setattr(spark, "sql", execute_and_snapshot)
    load_mart(create_df(spark, SOURCE, SECOND_SNAPSHOT), paths)
    compact_keys(warehouse)
    assert len(snapshots) > 30
    assert set(snapshots) == {
        tuple(
            (make_txn_id(n), f"V{6 - n}", make_txn_id(last)) for n in range(1, last + 1)
        )
        for last in (2, 3)
    }


def test_correction_rewrites_one_partition_and_partition_size_is_bounded(spark, paths):
    def get_max_partition_rows(table) -> int:
        partition_dirs = (
            path.removeprefix("file:") for path in before.files[table.name].paths
        )
        return max(
            pq.read_table(partition_dir).num_rows for partition_dir in partition_dirs
        )

    sales = [sale(1000 * number) for number in range(1, 401)]
    load_mart(create_df(spark, SOURCE, sales[:100]), paths, block_rows=25)
    before = load_mart(create_df(spark, SOURCE, sales), paths).release()
    Bronze(spark, paths.bronze).land(
        create_df(spark, SOURCE, [sale(200_000, revenue=99)]), 3, "correction"
    )
    after = load_mart(create_df(spark, SOURCE, sales), paths).release()
    for table in (SILVER, FACT):
        assert (
            get_max_partition_rows(table) <= 25
            and len(after.partitions_changed_since(before, table)) == 1
        )
        assert after.read_last_write(table).count() <= 25
        assert to_sorted_tuples(after.read(table).groupBy("revenue").count()) == [
            (10, 399),
            (99, 1),
        ]


def test_migrated_mart_preserves_history_and_reports_from_silver(
    spark, data_dir, paths, tmp_path
):
    mart.mart_incremental_load(spark, data_dir, str(tmp_path))
    inputs = get_mart_inputs(spark, paths)
    silver_inputs, bronze_inputs = (
        {table.name: inputs[table.name]} for table in (SILVER, BRONZE)
    )
    assert_same_rows(
        reports.units_by_store_year(spark, bronze_inputs),
        reports.units_by_store_year(spark, silver_inputs),
    )
    scanned_files = reports.category_channel_segment_cube(spark, inputs).inputFiles()
    assert scanned_files and all("/silver_sales/" in path for path in scanned_files)

    gaps = ingest.watermark_gap_backfill(
        spark, {**inputs, SOURCE.name: read_input(spark, data_dir, SOURCE)}
    )
    assert_same_rows(
        gaps, run_sql(data_dir, read_reference_sql(ingest.watermark_gap_backfill))
    )


def test_incremental_loads_populate_backfilled_star_columns(spark, paths, tmp_path):
    warehouse = load_mart(
        create_df(spark, SOURCE, [sale(1), sale(2, category="Typo", sale_year=2042)]),
        paths,
    )
    for backfill in (gold.fact_column_backfill, gold.dimension_attribute_backfill):
        backfill(spark, get_mart_inputs(spark, paths), str(tmp_path))
    late_sale = sale(
        3, category="Stale", sale_year=2021, vendor_id="V2", vendor_name="Bolt"
    )
    load_mart(
        create_df(
            spark,
            SOURCE,
            [late_sale, sale(4, product_sku="CD-2", category="Audio", sale_day=32)],
        ),
        paths,
    )
    correction = sale(2, category="Typo", sale_year=2022, sales_channel="In-Store")
    Bronze(spark, paths.bronze).land(
        create_df(spark, SOURCE, [correction]), 3, "correction"
    )
    load_mart(create_df(spark, SOURCE, []), paths)

    star = warehouse.database.read(STAR_VIEW).join(
        warehouse.table(DIM_DATE), "dim_date_key", "left"
    )
    assert to_sorted_tuples(
        star.select(
            "transaction_id",
            "calendar_date",
            "sales_channel",
            "category",
            "vendor_name",
        )
    ) == [
        (make_txn_id(1), date(2024, 3, 15), "Online", "Imaging", "Acme"),
        (make_txn_id(2), date(2022, 3, 15), "In-Store", "Imaging", "Acme"),
        (make_txn_id(3), date(2021, 3, 15), "Online", "Imaging", "Bolt"),
        (make_txn_id(4), None, "Online", "Audio", "Acme"),
    ]


def test_withdrawn_loads_are_rolled_back_and_not_reapplied(spark, paths, monkeypatch):
    source = create_df(spark, SOURCE, FIRST_SNAPSHOT)
    bronze = Bronze(spark, paths.bronze)
    warehouse = load_mart(source, paths)
    bad_sales = [
        sale(number, vendor_id="V9", revenue=66, store_name="Wrong", sale_month=9)
        for number in (0, 1, 2)
    ]
    bronze.land(create_df(spark, SOURCE, bad_sales), 2, "test")
    bronze.land(
        create_df(spark, SOURCE, [sale(2, vendor_id="V4", revenue=20)]), 3, "test"
    )
    release_before = load_mart(source, paths).release().number
    bronze.land(create_df(spark, SOURCE, bad_sales), 4, "test")

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(withdrawal, "stage_dates", None)
        withdrawal.withdraw_loads(warehouse, bronze, [2, 4])
    for _ in range(2):
        withdrawal.withdraw_loads(warehouse, bronze, [2, 4])
        assert warehouse.release().number == release_before + 1

    load_mart(create_df(spark, SOURCE, SECOND_SNAPSHOT), paths)
    star = read_mart(warehouse, "store_name").select(
        TRANSACTION.key, "dim_vendor_key", "revenue", "store_name"
    )
    assert to_sorted_tuples(star) == [
        (1, 2, 10, "North"),
        (2, 1, 20, "North"),
        (4, 4, 10, "North"),
    ]
    versions = warehouse.table(SILVER).select("transaction_id", "load_id")
    assert to_sorted_tuples(versions) == [
        (make_txn_id(1), 1),
        (make_txn_id(2), 3),
        (make_txn_id(3), 5),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_reports_see_consistent_snapshots_during_overlapping_loads(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    before, after = sorted(mart.overlapping_load_guard(spark, data_dir).collect())
    assert before.is_consistent and after.is_consistent
    assert after.last_load > before.last_load and after.fact_rows > before.fact_rows

    single_load_sql = f"""WITH bronze_sales AS (SELECT *, 0 AS load_id, 0 AS loaded_at FROM source_sales WHERE false)
                   SELECT count(*), sum(revenue) FROM ({read_reference_sql(mart.mart_incremental_load)})"""
    assert [(after.fact_rows, after.total_revenue)] == to_sorted_tuples(
        run_sql(data_dir, single_load_sql)
    )


def test_load_guard_detects_single_step_inconsistency(spark, paths, monkeypatch):
    def load_with_early_watermark(source, paths, mode, on_step=lambda step: None):
        def expose_watermark_early(step: LoadStep) -> None:
            if step is not LoadStep.FACT_WRITTEN:
                return on_step(step)
            with monkeypatch.context() as patch:
                patch.setattr(
                    drills, "star_figures", compute_metrics_with_new_watermark
                )
                on_step(step)

        return load_mart(source, paths, mode, on_step=expose_watermark_early)

    def compute_metrics_with_new_watermark(star, *args):
        return star_figures(
            star.replace(make_txn_id(2), make_txn_id(3), "last_load"), *args
        )

    load_mart(create_df(spark, SOURCE, FIRST_SNAPSHOT), paths)
    monkeypatch.setattr(drills, "load_mart", load_with_early_watermark)
    inputs = {
        **get_mart_inputs(spark, paths),
        SOURCE.name: create_df(spark, SOURCE, SECOND_SNAPSHOT),
    }
    observed_states = sorted(mart.overlapping_load_guard(spark, inputs).collect())
    assert [(row.fact_rows, row.is_consistent) for row in observed_states] == [
        (2, True),
        (2, False),
        (3, True),
    ]
    assert [row.seen_at.split("; ") for row in observed_states] == [
        [
            "before",
            "first load: landed",
            "second load: landed",
            "second load: silver and dimensions written",
        ],
        ["second load: fact written"],
        [
            "second load: published",
            "first load: overtaken by another load",
            "first load: landed",
        ],
    ]


def test_polling_reader_sees_consistent_snapshots_during_concurrent_loads(
    spark, data_dir, paths, tmp_path
):
    warehouse = open_warehouse(
        spark, str(tmp_path), data_dir, adopting=[*STAR_TABLES, WATERMARK]
    )
    source = read_input(spark, data_dir, SOURCE)
    watermark = get_current_watermark(warehouse.table(WATERMARK))
    loads_done = threading.Event()
    observed_states = set()

    def run_report():
        return star_figures(
            warehouse.database.read(STAR_VIEW), source, watermark
        ).first()

    def run_concurrent_loads() -> None:
        try:
            run_in_parallel(
                spark, *[lambda: load_mart(source, paths, LoadMode.INCREMENTAL)] * 2
            )
        finally:
            loads_done.set()

    def poll_report() -> None:
        while not loads_done.wait(0.2):
            observed_states.add(run_report())

    before = run_report()
    run_in_parallel(spark, run_concurrent_loads, poll_report)
    after = run_report()
    assert observed_states and observed_states <= {before, after}
    assert (
        after.is_complete
        and after.fact_rows > before.fact_rows
        and after.dangling_rows <= before.dangling_rows
    )
