"""Test that streaming jobs restarted after a crash produce the same results as uninterrupted runs."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    landing,
    run_sql,
    sale,
    to_sorted_tuples,
)
from tillstar import streaming
from tillstar.jobs import read_reference_sql
from tillstar.plans.mart.load import MartPaths, load_mart, get_mart_inputs
from tillstar.plans.silver.units_report import read_units_report
from tillstar.schema import BRONZE, DIMENSIONS, FACT, FACT_KEYS, SOURCE, STORE
from tillstar.sources.warehouse import Draft, open_warehouse
from tillstar.streaming.arrivals import Feed, run_available_now
from tillstar.streaming.monitors import MEMBER_ALERTS, member_alerts_writer
from tillstar.streaming.replay import SourceChangedError, replay_bronze
from tillstar.streaming.upserts import units_report_writer, upsert_star

pytestmark = pytest.mark.usefixtures("planned_once")


@pytest.fixture
def run_with_crashes(spark, odd_dir, tmp_path, monkeypatch):
    """Run a job, failing its second micro-batch twice: just before publishing, then before the checkpoint commit."""
    original_each_batch = Feed.each_batch
    pending_crashes = ["after publishing", "before publishing"]

    def crash(*_):
        raise OSError(pending_crashes.pop())

    def each_batch_with_crashes(feed, stream_df, process_batch):
        def process_batch_with_crashes(batch_df, batch_id):
            with monkeypatch.context() as patch:
                if batch_id == 1 and len(pending_crashes) == 2:
                    patch.setattr(Draft, "publish", crash)
                process_batch(batch_df, batch_id)
            if batch_id == 1 and pending_crashes:
                crash()

        return original_each_batch(feed, stream_df, process_batch_with_crashes)

    def run(job):
        monkeypatch.setattr(Feed, "each_batch", each_batch_with_crashes)
        while pending_crashes:
            with pytest.raises(StreamingQueryException, match=pending_crashes[-1]):
                job(spark, odd_dir, str(tmp_path))
        return job(spark, odd_dir, str(tmp_path))

    return run


def assert_star_reflects_latest_versions(actual_df, data_dir: str) -> None:
    sql = """SELECT transaction_id, product_sku, store_id, vendor_id, revenue, units_sold
             FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1"""
    assert_same_rows(actual_df.drop(*FACT_KEYS), run_sql(data_dir, sql))
    for dimension in DIMENSIONS:
        key_pairs = set(
            to_sorted_tuples(actual_df.select(dimension.key, dimension.business_key))
        ) - {(None, None)}
        assert all(
            key > 0 and business_key is not None for key, business_key in key_pairs
        )
        assert (
            len(key_pairs)
            == len({key for key, _ in key_pairs})
            == len({business_key for _, business_key in key_pairs})
        )


def test_unknown_members_are_alerted_exactly_once_despite_crashes(
    spark, run_with_crashes, odd_dir, tmp_path
):
    unknown_df = run_with_crashes(streaming.stream_unknown_member_alerts)
    assert_same_rows(
        unknown_df,
        run_sql(odd_dir, read_reference_sql(streaming.stream_unknown_member_alerts)),
    )
    key_cols = ["dimension_name", "business_key"]
    assert_same_rows(
        open_warehouse(spark, str(tmp_path)).table(MEMBER_ALERTS).select(key_cols),
        unknown_df.select(key_cols),
    )


def test_star_upsert_recovers_from_crashes(run_with_crashes, odd_dir):
    assert_star_reflects_latest_versions(
        run_with_crashes(streaming.stream_star_upsert), odd_dir
    )


@pytest.mark.parametrize("folder", ["data_dir", "empty_dir"])
def test_star_upsert_reflects_latest_versions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_star_reflects_latest_versions(
        streaming.stream_star_upsert(spark, data_dir), data_dir
    )


def test_correction_updates_fact_store_key_and_late_batch_does_not_rename_store(
    spark, warehouse
):
    batches = [
        [landing(1, 2, store_id="S2", store_name="New", sale_month=6)],
        [landing(1, 3, store_id="S1")],
        [landing(1, 1, store_id="S2", store_name="Old")],
    ]
    for batch in batches:
        upsert_star(warehouse, create_df(spark, BRONZE, batch))
    assert to_sorted_tuples(warehouse.table(STORE.table)) == [
        (1, "S2", "New"),
        (2, "S1", "North"),
    ]
    assert to_sorted_tuples(warehouse.table(FACT).select(STORE.key, "load_id")) == [
        (2, 3)
    ]


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2]], [[0, 1], [2]], [[2], [0, 1]]], ids=str
)
def test_store_name_does_not_depend_on_batching(spark, warehouse, batches):
    mistyped, corrected = (
        landing(1, load_id, store_name="Old", sale_year=year)
        for load_id, year in ((1, 2042), (2, 2022))
    )
    bronze_rows = [mistyped, landing(2, store_name="New"), corrected]
    for batch in batches:
        upsert_star(
            warehouse, create_df(spark, BRONZE, [bronze_rows[index] for index in batch])
        )
    assert to_sorted_tuples(warehouse.table(STORE.table)) == [(1, "S1", "New")]


def test_store_with_null_name_gets_dimension_row(spark, warehouse):
    upsert_star(warehouse, create_df(spark, BRONZE, [landing(1, store_name=None)]))
    assert to_sorted_tuples(warehouse.table(STORE.table)) == [(1, "S1", None)]
    assert to_sorted_tuples(warehouse.table(FACT).select(STORE.key)) == [(1,)]


def test_new_file_with_old_modification_time_is_not_skipped(warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    feed = Feed(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    for n, modified_at in ((1, 1_700_000_000), (2, 1_000_000_000)):
        path = tmp_path / "landing" / f"{n}.parquet"
        pq.write_table(create_arrow_table(BRONZE, [landing(n)]), path)
        os.utime(path, (modified_at, modified_at))
        run_available_now(units_report_writer(feed, warehouse))
    assert to_sorted_tuples(read_units_report(warehouse)) == [(2024, "North", 2, 2)]


def test_dataframe_source_is_read_incrementally_and_source_change_raises(
    spark, tmp_path
):
    bronze_rows = [landing(1), landing(2), landing(1), landing(3)]
    for count in (2, 4, 4):
        inputs = {BRONZE.name: create_df(spark, BRONZE, bronze_rows[:count])}
        windows_df = streaming.stream_landing_monitor(spark, inputs, str(tmp_path))
        assert to_sorted_tuples(windows_df.select("row_count").distinct()) == [(count,)]
    create_df(spark, BRONZE, bronze_rows).write.parquet(
        str(tmp_path / "bronze_sales.parquet")
    )
    with pytest.raises(SourceChangedError):
        streaming.stream_landing_monitor(spark, str(tmp_path), str(tmp_path))


def test_mart_bronze_table_is_streamed_without_copying(spark, tmp_path):
    paths = MartPaths.under(str(tmp_path / "mart"))
    for count in (1, 2):
        load_mart(create_df(spark, SOURCE, [sale(n + 1) for n in range(count)]), paths)
        report_df = streaming.stream_store_year_units(
            spark, get_mart_inputs(spark, paths), str(tmp_path / "work")
        )
        assert to_sorted_tuples(report_df) == [(2024, "North", count, count)]
    assert not list(tmp_path.glob("work/streams/*/landing"))


def test_partitioned_source_is_streamed_in_size_limited_batches(spark, tmp_path):
    bronze_df = create_df(
        spark,
        BRONZE,
        [
            landing(1, load_id, units_sold=load_id, store_name="A+B 100%/")
            for load_id in range(1, 5)
        ],
    )
    bronze_df.write.partitionBy("load_id", "store_name").parquet(
        str(tmp_path / "bronze_sales.parquet")
    )
    warehouse = replay_bronze(
        spark,
        str(tmp_path),
        str(tmp_path / "work"),
        units_report_writer,
        bytes_per_batch=1,
    )
    assert to_sorted_tuples(read_units_report(warehouse)) == [(2024, "A+B 100%/", 1, 4)]
    assert warehouse.release().number == 4


def test_first_batch_is_not_skipped_after_checkpoint_reset(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    checkpoint_dir = tmp_path / "checkpoint"
    for attempt in (1, 2):
        landing_dir.mkdir()
        pq.write_table(
            create_arrow_table(BRONZE, [landing(attempt, vendor_id=f"V{attempt}")]),
            landing_dir / "a.parquet",
        )
        run_available_now(
            member_alerts_writer(Feed(str(landing_dir), str(checkpoint_dir)), warehouse)
        )
        for folder in (landing_dir, checkpoint_dir):
            folder.rename(f"{folder} of attempt {attempt}")
    alerts_df = (
        warehouse.table(MEMBER_ALERTS)
        .filter("dimension_name = 'vendor'")
        .select("business_key", "batch_id")
    )
    assert to_sorted_tuples(alerts_df) == [("V1", 0), ("V2", 0)]
