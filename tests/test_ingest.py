"""Tests for CSV ingestion, incremental extraction and bronze maintenance, covering stored output and idempotency."""

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tests.support import (
    assert_same_rows,
    make_csv_line,
    create_df,
    sale,
    to_sorted_tuples,
    make_txn_id,
)
from tillstar.frames import union_by_name
from tillstar.functions.csv_format import FIELD_ORDER
from tillstar.plans import ingest
from tillstar.plans.audits.extracts import find_misordered_ids
from tillstar.plans.ingest import csv_batches, extract
from tillstar.plans.ingest.csv_batches import (
    CSV_QUARANTINE,
    SALES_TABLE,
    ExportMismatchError,
    load_csv_batches,
)
from tillstar.plans.ingest.extract import run_extract
from tillstar.plans.ingest.watermark import create_control_table, get_current_watermark
from tillstar.plans.mart.load import MartPaths, load_mart
from tillstar.schema import BRONZE, CSV_LINES, FACT, SOURCE, WATERMARK
from tillstar.sources.bronze import Bronze
from tillstar.sources.csv_files import (
    read_deliveries,
    read_monthly_batches,
    write_deliveries,
)
from tillstar.sources.inputs import conform_to_sales_schema, read_input
from tillstar.sources.jdbc import build_range_predicates, read_sales_table
from tillstar.sources.warehouse import open_warehouse


def test_line_numbers_are_continuous_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 501)]
    (tmp_path / "big 100%+.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "small.csv").write_text("only\n")
    expected = [
        ("big 100%+.csv", line_no, text) for line_no, text in enumerate(lines, 1)
    ] + [("small.csv", 1, "only")]
    assert to_sorted_tuples(read_deliveries(spark, str(tmp_path))) == expected


def test_archived_lines_round_trip_through_chunked_writes(spark, odd_dir, tmp_path):
    lines = read_input(spark, odd_dir, CSV_LINES)
    write_deliveries(lines, str(tmp_path / "files"), lines_per_piece=9)
    actual = read_deliveries(spark, str(tmp_path / "files")).filter("line_text <> ''")
    # A byte order mark is stripped only at the start of a file.
    expected = [
        (name, n, text.removeprefix("\ufeff") if n == 1 else text)
        for name, n, text in to_sorted_tuples(lines)
        if text
    ]
    assert to_sorted_tuples(actual) == expected


def test_csv_file_loads_into_new_sales_table(warehouse, tmp_path):
    # The store, vendor and product are synthetic. Header names are ignored and the trailing newline is optional.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "july.csv").write_text(
        "Store,Vendor,SKU,...\n"
        'S1,V1,AB-1,10,1,TXN000000001,15,3,2024,1,North,"Acme",Imaging,Brandy,0.1,Student,Online\n'
        "S1,V1,AB-1,10,1,TXN000000002,15,13,2024,1,North,Acme,Imaging,Brandy,0.1,Student,Online"
    )
    load_csv_batches(warehouse, str(tmp_path / "in"))
    (loaded,) = warehouse.table(SALES_TABLE).collect()
    assert loaded.asDict() == sale(1, file_name="july.csv", line_no=2)
    assert to_sorted_tuples(warehouse.table(CSV_QUARANTINE).drop("line_text")) == [
        ("july.csv", 3, "out_of_range", "sale_month")
    ]


def test_rejects_duplicate_id_across_same_named_files_in_subfolders(spark, tmp_path):
    for day in ("2025-01-08", "2025-01-09"):
        (tmp_path / "in" / day).mkdir(parents=True)
        (tmp_path / "in" / day / "sales.csv").write_text(
            f"header\n{make_csv_line(1)}\n"
        )
    warehouse = open_warehouse(spark, str(tmp_path))
    load_csv_batches(warehouse, str(tmp_path / "in"))
    assert to_sorted_tuples(
        warehouse.table(SALES_TABLE).select("file_name", "line_no")
    ) == [("2025-01-08/sales.csv", 2)]
    rejected = warehouse.table(CSV_QUARANTINE).select("file_name", "reject_reason")
    assert to_sorted_tuples(rejected) == [("2025-01-09/sales.csv", "duplicate_key")]
    assert (
        load_mart(warehouse.table(SALES_TABLE), MartPaths.under(str(tmp_path)))
        .table(FACT)
        .count()
        == 1
    )

    file_names = ["2025-01-08/sales.csv", "2025-01-09/sales.csv"]
    for pattern, expected_names in (("*", file_names), (file_names[0], ["sales.csv"])):
        headers = read_deliveries(spark, f"{tmp_path}/in/{pattern}").filter(
            "line_no = 1"
        )
        assert [row[0] for row in to_sorted_tuples(headers)] == expected_names


def test_listing_rejected_lines_preserves_quarantine_table(
    spark, odd_dir, empty_dir, tmp_path
):
    ingest.csv_batch_load(spark, odd_dir, str(tmp_path))
    assert ingest.csv_quarantine_lines(spark, empty_dir, str(tmp_path)).isEmpty()
    assert not open_warehouse(spark, str(tmp_path)).table(CSV_QUARANTINE).isEmpty()


def test_csv_batch_load_is_idempotent(spark, odd_dir, tmp_path):
    first_result = ingest.csv_batch_load(spark, odd_dir, str(tmp_path)).toArrow()
    quarantine = open_warehouse(spark, str(tmp_path)).table(CSV_QUARANTINE)
    assert_same_rows(quarantine, ingest.csv_quarantine_lines(spark, odd_dir))
    assert_same_rows(ingest.csv_batch_load(spark, odd_dir, str(tmp_path)), first_result)


def test_exported_files_match_reported_lines(spark, odd_dir, tmp_path):
    lines = ingest.sales_csv_export(spark, odd_dir, str(tmp_path)).collect()
    text_by_partition = {}
    for path in (tmp_path / "csv_export" / "run-000001").glob("*/*/*.csv"):
        header, _, body = path.read_bytes().decode().partition("\n")
        assert header == ",".join(FIELD_ORDER)
        text_by_partition[path.parts[-3:-1]] = (
            text_by_partition.get(path.parts[-3:-1], "\n") + body
        )
    assert all(
        f"\n{row.line_text}\n"
        in text_by_partition[f"year={row.sale_year}", f"month={row.sale_month}"]
        for row in lines
    )
    assert sum(len(text) - 1 for text in text_by_partition.values()) == sum(
        len(row.line_text) + 1 for row in lines
    )


def test_export_raises_on_missing_sale(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        csv_batches,
        "read_monthly_batches",
        lambda *args: read_monthly_batches(*args).limit(1),
    )
    with pytest.raises(ExportMismatchError):
        csv_batches.export_sales(
            create_df(spark, SOURCE, [sale(1), sale(2)]), str(tmp_path / "export")
        )


@pytest.mark.parametrize(
    ("stored", "mark"),
    [([], "TXN00000"), ([None], "TXN00000"), ([""], ""), (["A", None, "B"], "B")],
)
def test_watermark_is_max_stored_value(spark, stored, mark):
    assert (
        get_current_watermark(
            create_df(spark, WATERMARK, [(value,) for value in stored])
        )
        == mark
    )


def test_create_control_table_preserves_existing_watermark(spark, warehouse):
    warehouse.save(WATERMARK, create_df(spark, WATERMARK, [(make_txn_id(5),)]))
    create_control_table(warehouse)
    assert to_sorted_tuples(warehouse.table(WATERMARK)) == [(make_txn_id(5),)]


def test_extract_is_exactly_once_after_crash_before_watermark_update(
    spark, warehouse, tmp_path, monkeypatch
):
    bronze = Bronze(spark, str(tmp_path / "bronze"))

    def create_source(count: int):
        return create_df(
            spark, SOURCE, [sale(number) for number in range(1, count + 1)]
        )

    def simulate_crash(*_):
        raise OSError("power cut")

    run_extract(create_source(1), bronze, warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(extract, "stage_mark", simulate_crash)
        run_extract(create_source(3), bronze, warehouse)
    assert get_current_watermark(warehouse.table(WATERMARK)) == make_txn_id(1)

    for _ in range(2):
        run_extract(create_source(4), bronze, warehouse)
        landed = bronze.read().select("transaction_id", "load_id")
        assert to_sorted_tuples(landed) == [
            (make_txn_id(1), 1),
            (make_txn_id(2), 2),
            (make_txn_id(3), 2),
            (make_txn_id(4), 3),
        ]
        assert get_current_watermark(warehouse.table(WATERMARK)) == make_txn_id(4)


def test_gap_backfill_fills_all_gaps_in_one_load(spark, odd_dir, tmp_path):
    missing_count = sum(
        gap.missing_sales
        for gap in ingest.watermark_gap_backfill(
            spark, odd_dir, str(tmp_path)
        ).collect()
    )
    assert ingest.watermark_gap_backfill(spark, odd_dir, str(tmp_path)).isEmpty()
    assert to_sorted_tuples(
        Bronze(spark, str(tmp_path / "bronze")).read().groupBy("load_id").count()
    ) == [(20, missing_count)]


def test_correction_backfill_reconciles_bronze_with_source(spark, odd_dir, tmp_path):
    corrected = ingest.source_correction_backfill(spark, odd_dir, str(tmp_path))
    landed = Bronze(spark, str(tmp_path / "bronze")).read()
    assert_same_rows(
        landed.drop("load_id", "loaded_at"), corrected.drop("changed_columns")
    )
    assert ingest.source_correction_backfill(spark, odd_dir, str(tmp_path)).isEmpty()


def test_misordered_id_audit_matches_pairwise_comparison(spark, like_a_cluster):
    rng = random.Random(5)
    ranges_by_width = {
        1: (3, 9),
        3: (0, 400),
        4: (350, 500),
        6: (100_000, 999_999),
        18: (10**17, 10**18),
    }
    ids = {
        f"TXN{rng.randrange(*bounds):0{width}d}"
        for width, bounds in ranges_by_width.items()
        for _ in range(40)
    }
    shadowing_ids = {
        txn_id: [
            other
            for other in ids
            if other > txn_id and int(other[3:]) < int(txn_id[3:])
        ]
        for txn_id in ids
    }
    expected = sorted(
        (txn_id, "shadowed", max(other_ids))
        for txn_id, other_ids in shadowing_ids.items()
        if other_ids
    )
    assert (
        to_sorted_tuples(find_misordered_ids(create_df(spark, SOURCE, map(sale, ids))))
        == expected
    )


def test_every_bronze_row_is_valid_or_quarantined(spark, odd_dir, tmp_path):
    ingest.bronze_validate_quarantine(spark, odd_dir, str(tmp_path))
    run_dir = tmp_path / "bronze_validated" / "run-000001"
    valid, quarantined = (
        spark.read.parquet(str(run_dir / name)) for name in ("valid", "quarantine")
    )
    assert_same_rows(
        valid.union(quarantined.drop("violations")), read_input(spark, odd_dir, BRONZE)
    )


def test_compaction_removes_only_duplicates(spark, odd_dir, tmp_path):
    ingest.bronze_compaction(spark, odd_dir, str(tmp_path))
    compacted = spark.read.parquet(str(tmp_path / "bronze_compacted" / "run-000001"))
    assert_same_rows(
        compacted.drop("landing_month"), read_input(spark, odd_dir, BRONZE).distinct()
    )
    assert Path(
        tmp_path, "bronze_compacted", "run-000001", "landing_month=2024-01-01"
    ).is_dir()


@pytest.mark.parametrize(
    "cuts",
    [
        [],
        [make_txn_id(7000)],
        [make_txn_id(300_000), make_txn_id(7000), "", make_txn_id(7000)],
    ],
)
def test_jdbc_range_predicates_match_each_sale_once(spark, odd_dir, cuts):
    source = read_input(spark, odd_dir, SOURCE)
    match_count_expr = " + ".join(
        f"int({predicate})"
        for predicate in build_range_predicates("transaction_id", cuts)
    )
    assert source.filter(f"{match_count_expr} <> 1").isEmpty()


def test_jdbc_range_predicates_use_source_column_name(spark, monkeypatch):
    sales = create_df(spark, SOURCE, [sale(number) for number in range(1, 6)])
    stub_table = sales.withColumnRenamed("transaction_id", "Receipt")
    monkeypatch.setattr(
        DataFrameReader,
        "jdbc",
        lambda *_, predicates, **__: union_by_name(map(stub_table.where, predicates)),
    )
    actual = read_sales_table(
        spark,
        "jdbc:made-up",
        "sales",
        [make_txn_id(2), make_txn_id(4)],
        {"transaction_id": "Receipt"},
    )
    assert_same_rows(actual, sales)


def test_source_columns_are_renamed_and_cast(spark):
    sales = create_df(spark, SOURCE, [sale(1)])
    raw_sales = sales.withColumn("DayOfSale", sales.sale_day.cast("smallint")).drop(
        "sale_day"
    )
    assert_same_rows(
        conform_to_sales_schema(raw_sales, {"sale_day": "DayOfSale"}), sales
    )
