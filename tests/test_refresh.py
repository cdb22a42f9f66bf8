"""Tests for restarting the batch pipeline after a mid-run failure."""

from functools import partial

from stopline.jobs.refresh import full_refresh
from stopline.plans import inputs
from stopline.plans.reports import FULL_REFRESH_JOB_SQL
from tests.expected import assert_matches_sql
from tests.faults import stop_at_publish
from tests.rows import list_parquet_files


def test_restart_skips_completed_stages_and_new_run_adds_no_duplicates(
    spark, awkward_dir, tmp_path
):
    raw_path = inputs.table_path(awkward_dir, inputs.RAW_TABLE)
    store_path = inputs.copy_detector_store(spark, awkward_dir)
    run_refresh = partial(
        full_refresh,
        spark,
        raw_path,
        *inputs.image_and_detection_paths(awkward_dir),
        store_path,
        str(tmp_path)
    )

    with stop_at_publish(store_path):
        run_refresh("monday")
    assert not (tmp_path / "core").exists()
    completed_files = list_parquet_files(tmp_path)
    assert completed_files

    assert_matches_sql(run_refresh("monday"), FULL_REFRESH_JOB_SQL, awkward_dir)
    assert completed_files <= list_parquet_files(tmp_path)

    assert_matches_sql(run_refresh("tuesday"), FULL_REFRESH_JOB_SQL, awkward_dir)
    assert completed_files.isdisjoint(list_parquet_files(tmp_path))
