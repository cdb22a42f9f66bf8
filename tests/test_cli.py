"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from stopline.cli import COMMANDS, main
from stopline.schemas import RAW_VIOLATIONS
from stopline.streaming.counts import HourlyCounts
from tests.rows import NOON, collect_column, make_feed_row, collect_tuples, write_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("stopline.cli.build_session", lambda settings: spark)


@pytest.fixture
def raw(tmp_path):
    rows = [
        make_feed_row(violation_id="speeding"),
        make_feed_row(violation_id="early", violation_type="Red Light"),
        make_feed_row(
            violation_id="late", violation_type="Red Light", ts=NOON.replace(day=16)
        ),
    ]
    write_rows(tmp_path / "raw" / "rows.parquet", rows, RAW_VIOLATIONS)
    return f"{tmp_path}/raw"


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: stopline {command}" in capsys.readouterr().out


def test_list_and_date_arguments_are_passed_to_job(spark, raw, tmp_path):
    cleaned_arg = f"--cleaned-path={tmp_path}/cleaned"
    main(["clean-feed", "--raw-path", raw, cleaned_arg])
    path_args = [
        cleaned_arg,
        f"--store-path={tmp_path}/none",
        f"--export-path={tmp_path}/export",
    ]
    main(
        [
            "export-json",
            *path_args,
            "--types",
            "Red Light",
            "Parking",
            "--date-to",
            "2025-01-15",
        ]
    )
    assert collect_column(spark.read.json(f"{tmp_path}/export"), "violation_id") == [
        "early"
    ]


def test_stream_command_processes_available_data_and_exits(spark, raw, tmp_path):
    main(
        [
            "stream-hourly-counts",
            "--feed-inbox",
            raw,
            "--output-path",
            f"{tmp_path}/out",
        ]
    )
    assert (
        collect_tuples(HourlyCounts(spark, raw, f"{tmp_path}/out").read(), "total")
        == [(1,)] * 3
    )


def test_query_prints_results_and_unknown_name_lists_available_queries(
    awkward_dir, capsys
):
    main(["query", "--name", "count_by_type", "--data-dir", awkward_dir])
    assert "Triple Riding" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="count_by_type"):
        main(["query", "--name", "nothing", "--data-dir", awkward_dir])


def test_list_queries_prints_descriptions(capsys):
    main(["list-queries"])
    assert "more violations than the average location" in capsys.readouterr().out
