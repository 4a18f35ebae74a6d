"""End-to-end and recovery tests for the nightly job. Malformed records and failures are synthetic."""

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from hazeline.plans.load import LoadOptions, LoadReport, load_raw
from hazeline.plans.nightly import RunOptions, run_nightly
from hazeline.rules import Rules
from hazeline.sources.csv_folder import open_folder
from hazeline.sources.table import Table
from tests.support import (
    at,
    drop_cached_blocks,
    make_raw_df,
    make_reading,
    collect_rows,
    write_csv,
)

NO_RETRY_DELAY_OPTIONS = RunOptions(retry_delay=timedelta(0))

MIXED_LINES = (
    "2024-01-01 00:00,007,North,1,2,3,4,5,6",
    "2024-01-01 00:00,007,Renamed,1,2,3,4,5,6",
    "2024-01-01 00:00,007,North,1,2,3,4,5,60",
    "2024-01-01 01:00,007,North,NA,2,3,4,5,NaN",
    "2024-01-01 01:00,007,North,,2,3,4,5,",
    "2023-12-31 02:00:00,,East,1,2,3,4,5,6",
    "2024-01-01 03:00,007,North,abc,2,3,4,5,6",
    "not a date,007,North,1,2,3,4,5,6",
    "2024-01-01 04:00,007,North,1,2,3,4,5,6,surplus",
)
MIXED_DAILY = [("007", "North", 4, 16.5), ("UNKNOWN", "East", 1, 6.0)]


@pytest.fixture
def inbox(tmp_path: Path) -> str:
    write_csv(tmp_path / "inbox" / "mixed.csv", *MIXED_LINES)
    return str(tmp_path / "inbox")


def daily_rows(store) -> list[tuple]:
    return sorted(
        collect_rows(
            store.daily.read().select(
                "station_code", "station_name", "records_count", "avg_pm25"
            )
        )
    )


def attempts(store) -> list[tuple]:
    return collect_rows(
        store.audit.read().orderBy("id").select("task_name", "attempt", "task_status")
    )


def test_nightly_run_applies_load_options_and_rules(store, tmp_path):
    write_csv(
        tmp_path / "inbox" / "a.csv", *["01.01.2024 05:00,007,North,NA,2,3,4,5,"] * 2
    )
    load_options = LoadOptions(
        time_formats=("dd.MM.yyyy HH:mm",), keep_original=True, nulls_equal=True
    )
    options = replace(
        NO_RETRY_DELAY_OPTIONS,
        load=load_options,
        rules=Rules(fill_value=None),
        verify=False,
    )
    for run_hour in (26, 50):
        run_nightly(
            store, str(tmp_path / "inbox"), at(run_hour), f"night {run_hour}", options
        )

    ((measured_at, original_json),) = collect_rows(
        store.raw.read().select("measurement_date", "original_row_data")
    )
    assert (
        measured_at,
        json.loads(original_json)["SO2"],
        json.loads(original_json)["PM2.5"],
    ) == (at(5), "NA", None)
    assert collect_rows(
        store.analytics.read().select("pm25_clean", "pollution_category")
    ) == [(None, "Unknown")]
    assert daily_rows(store) == [("007", "North", 1, None)]


def test_restart_with_new_file_does_not_duplicate_readings(store, inbox):
    # Simulate an attempt that finishes the load but crashes before writing to the audit log.
    with open_folder(store.spark, inbox) as source:
        load_raw(store, source.records, at(26), "interrupted")
    write_csv(Path(inbox) / "late.csv", "2024-01-01 05:00,008,South,1,2,3,4,5,7")
    run_nightly(
        store,
        inbox,
        at(26),
        "interrupted",
        replace(NO_RETRY_DELAY_OPTIONS, verify=False),
    )
    assert daily_rows(store) == sorted([*MIXED_DAILY, ("008", "South", 1, 7.0)])


def test_load_recovers_from_lost_cached_blocks(store, inbox, monkeypatch):
    original_append = Table.append

    def drop_cache_and_append(table, df):
        drop_cached_blocks(table.spark)
        return original_append(table, df)

    monkeypatch.setattr(Table, "append", drop_cache_and_append)
    with open_folder(store.spark, inbox) as source:
        assert load_raw(store, source.records, at(26), "unlucky") == LoadReport(
            9, 5, 1, 3
        )
    assert collect_rows(store.raw.read().orderBy("id").select("pm25")) == [
        (6,),
        (60,),
        (None,),
        (None,),
        (6,),
    ]


def test_append_does_not_commit_orphan_files_from_failed_write(spark, store):
    raw_df = make_raw_df(spark, [make_reading(0)])
    raw_df.write.parquet(
        f"{store.raw.path}/_temporary/0/task_202401020200_0001_m_000000/measurement_day=2024-01-01"
    )
    store.raw.append(raw_df)
    assert store.raw.read().count() == 1
