"""Tests for the CLI, using a shared mart loaded from the edge-case tables."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, to_sorted_tuples
from tillstar.cli import main
from tillstar.jobs import JOBS


@pytest.fixture(scope="module")
def source(odd_dir) -> str:
    return f"{odd_dir}/source_sales.parquet"


@pytest.fixture(scope="module")
def mart(spark, source, tmp_path_factory) -> str:
    mart_dir = str(tmp_path_factory.mktemp("mart"))
    main(["load", "--source", source, "--mart", mart_dir, "--database", "cli_gold"])
    return mart_dir


def test_load_registers_tables_and_reports_watermark(spark, source, mart, capsys):
    main(["load", "--source", source, "--mart", mart])
    assert "release 1 is loaded up to txn000000005" in capsys.readouterr().out
    assert (
        spark.table("cli_gold.fact_sales").count()
        == spark.table("cli_gold.silver_sales").count()
        == 410
    )


def test_ingested_csv_files_load_into_star_schema(spark, tmp_path, capsys):
    # The store, vendor and product are synthetic, and the second record is deliberately malformed.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "july.csv").write_text(
        "header\n"
        "S1,V1,AB-1,25,2,TXN000000001,15,3,2024,1,North,Acme,Imaging,Brandy,0.1,Student,Online\n"
        "S1,V1,AB-1,ten,1,TXN000000002,15,3,2024,1,North,Acme,Imaging,Brandy,0.1,Student,Online"
    )
    mart_dir = str(tmp_path / "mart")
    main(
        [
            "ingest",
            "--deliveries",
            str(tmp_path / "in"),
            "--mart",
            mart_dir,
            "--database",
            "cli_csv",
        ]
    )
    assert "holds 1 sales, and the quarantine 1 lines" in capsys.readouterr().out
    main(["load", "--mart", mart_dir])
    assert to_sorted_tuples(
        spark.sql("SELECT dim_product_key, revenue, units_sold FROM cli_csv.fact_sales")
    ) == [(1, 25, 2)]


def test_job_runs_on_data_dir(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "star_integrity_audit",
            "--data-dir",
            odd_dir,
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 4


@pytest.mark.parametrize(
    ("given", "stores"),
    [("ST10042", ["ST10042"]), ("'#7','ST10042'", ["#7", "ST10042"])],
)
def test_job_accepts_parameters(spark, odd_dir, tmp_path, given, stores):
    output_path = str(tmp_path / "found")
    main(
        [
            "run",
            "store_sales_lookup",
            "--data-dir",
            odd_dir,
            "--set",
            f"store_ids={given}",
            "--output",
            output_path,
        ]
    )
    assert to_sorted_tuples(
        spark.read.parquet(output_path).select("store_id").distinct()
    ) == [(store,) for store in stores]


def test_audit_runs_on_mart(spark, source, mart, tmp_path):
    main(
        [
            "run",
            "layer_coverage_audit",
            "--mart",
            mart,
            "--source",
            source,
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    totals_df = (
        spark.read.parquet(str(tmp_path / "audit"))
        .groupBy()
        .sum("source_sales", "landed_sales", "loaded_sales")
    )
    assert to_sorted_tuples(totals_df) == [(410, 410, 410)]


def test_job_updates_mart_used_as_work_dir(spark, source, tmp_path, capsys):
    mart_dir = str(tmp_path)
    main(
        [
            "load",
            "--source",
            source,
            "--mart",
            mart_dir,
            "--database",
            "cli_widened",
            "--ranges",
            "1",
        ]
    )
    main(["run", "fact_column_backfill", "--mart", mart_dir, "--work-dir", mart_dir])
    assert "dim_date_key" in spark.table("cli_widened.fact_sales").columns

    capsys.readouterr()
    main(["unused", "--mart", mart_dir, "--keep", "1"])
    (unused_dir,) = capsys.readouterr().out.splitlines()
    assert "/warehouse/fact_sales/00000001-" in unused_dir


def test_source_with_renamed_columns_requires_column_mapping(
    spark, source, mart, tmp_path
):
    renamed_df = spark.read.parquet(source).withColumnsRenamed(
        {"sale_day": "Day", "store_id": "Store_ID"}
    )
    renamed_df.write.parquet(str(tmp_path / "renamed"))
    command = [
        "run",
        "store_sales_lookup",
        "--mart",
        mart,
        "--source",
        str(tmp_path / "renamed"),
    ]
    with pytest.raises(AnalysisException, match="sale_day"):
        main(command)
    main([*command, "--column", "sale_day=Day", "--output", str(tmp_path / "found")])
    expected_df = spark.read.parquet(source).filter(
        "store_id IN ('ST10001', 'ST10042')"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "found")), expected_df)


def test_job_reports_missing_input_table(mart, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "store_daily_trend", "--mart", mart])
    assert "needs the table source_sales" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        "run store_daily_trend --data-dir in --work-dir out",
        "run store_daily_trend --data-dir in --source sales",
        "load --source sales --mart out --mode initial --ranges 4",
        "load --source sales --mart out --column Day=sale_day",
        "run store_sales_lookup --data-dir in --set stores=ST10042",
        "unused --mart out --keep 0",
    ],
)
def test_rejects_invalid_or_conflicting_options(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())


def test_list_prints_all_jobs(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in JOBS)
