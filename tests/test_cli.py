import pytest

from slotwise.cli import COMMANDS, main
from slotwise.operators.completeness import IncompleteBatchError
from slotwise.sinks.snapshots import SnapshotTable
from tests.comparison import assert_same_rows
from tests.tables import Delivery, slot_filename, write_drop

CLI_CASES = {
    "metrics": (
        "{input} --warehouse {warehouse} --run-id 1 --column lat",
        "average_lat",
    ),
    "convert": ("{input} {output} --grain day --sort-by id", "slot_day"),
    "audit": ("{empty} {output}", "files_checked"),
    "land": ("{input} {output}", "text_bytes"),
    "check": ("{input} --requests {input}", "missing_minutes"),
    "check-store": ("{input} {output}", "not_landed"),
    "refetch": ("{input} {input} {output} --batch 20240310 1", "batch_complete"),
    "etl": (
        "{input} {output} --warehouse {warehouse} --run-id 1 --glob */*.csv --column lon",
        "average_lon",
    ),
    "validated-load": ("{input} {output} --warehouse {warehouse}", "loaded"),
    "backfill": ("{input} {input} {output}", "reason"),
    "quarantine": ("{input} {output} --required id elevation", "id,elevation"),
    "refresh": ("{input} {output}", "2024-03-10"),
    "merge": ("{input} {output}", "inserted"),
    "sort": ("{input}/stations.parquet {output} --by elevation id", "-9999"),
    "compact": ("{input}/station_archive.parquet {output}", "copies"),
    "export-csv": ("{input}/station_archive.parquet {output}", "stations.2024"),
    "export-json": ("{input}/stations.parquet {output}", "payload"),
    "stream-metrics": ("{input} {output} --warehouse {warehouse}", "average_elevation"),
    "stream-land": (
        "{input}/stream_r* {output} --state {warehouse} --format parquet",
        "null_payloads",
    ),
    "stream": ("sessions {input} {output}", "session_start"),
    "stream-convert": ("{input} {output}", "rows_written"),
    "stream-notices": ("{input} {output}", "wait_seconds"),
    "query": ("delivery_gaps {input}", "gap_slots"),
}


@pytest.mark.parametrize("command", COMMANDS)
def test_command_runs_and_prints_result(
    spark, awkward_folder, empty_folder, tmp_path, capsys, command
):
    args_template, expected_output = CLI_CASES[command]
    folders = {
        "input": awkward_folder,
        "output": tmp_path / "output",
        "warehouse": tmp_path / "warehouse",
    }
    main(
        [
            command,
            *(
                arg.format(empty=empty_folder, **folders)
                for arg in args_template.split()
            ),
        ]
    )
    assert expected_output in capsys.readouterr().out


def test_metrics_and_convert_accept_raw_csv_with_custom_schema(spark, tmp_path):
    (tmp_path / "data").mkdir()
    (tmp_path / "data/rain.csv").write_text("gauge,millimetres\nnorth,1.5\nsouth,2.5\n")
    input_path = str(tmp_path / "data")
    schema_args = ["--schema", "gauge string, millimetres double"]
    main(
        [
            "metrics",
            input_path,
            "--warehouse",
            str(tmp_path),
            "--run-id",
            "1",
            "--column",
            "millimetres",
            *schema_args,
        ]
    )
    main(["convert", input_path, str(tmp_path), *schema_args])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "average")).select("average_millimetres"),
        [(2.0,)],
    )
    converted_df = spark.read.parquet(str(tmp_path / "parquet")).select(
        "file_name", "gauge"
    )
    assert_same_rows(converted_df, [("rain.csv", "north"), ("rain.csv", "south")])


def test_check_validates_only_requested_batch(spark, tmp_path):
    deliveries = [
        Delivery(slot_filename(12, minute)) for minute in range(0, 60, 10)
    ] + [Delivery(slot_filename(13))]
    check_args = [
        "check",
        write_drop(tmp_path, *deliveries),
        "--on-incomplete",
        "fail",
        "--batch",
        "20240228",
    ]
    main([*check_args, "12"])
    with pytest.raises(IncompleteBatchError):
        main([*check_args, "13"])
    with pytest.raises(SystemExit, match="names no batch"):
        main([*check_args, "24"])


def test_audit_fails_on_unconverted_files(spark, awkward_folder, tmp_path, capsys):
    with pytest.raises(SystemExit, match="disagrees"):
        main(["audit", awkward_folder, str(tmp_path)])
    assert "absent" in capsys.readouterr().out


def test_export_rejects_output_path_containing_input(spark, awkward_folder):
    with pytest.raises(ValueError, match="equals or contains"):
        main(
            ["export-csv", f"{awkward_folder}/station_archive.parquet", awkward_folder]
        )


def test_query_saves_full_result(spark, awkward_folder, tmp_path):
    main(["query", "column_profile", awkward_folder, "--save", str(tmp_path)])
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 6


def test_unknown_query_lists_available_queries(spark, awkward_folder):
    with pytest.raises(SystemExit, match="missing_slots"):
        main(["query", "nothing", awkward_folder])
