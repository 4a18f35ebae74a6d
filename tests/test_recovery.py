"""Tests that a later run completes the work of a crashed job. Failures and data corruption are simulated."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from hazeline.operators.cleaning import clean_readings, with_processing_time
from hazeline.plans import maintenance
from hazeline.plans.nightly import RunOptions, run_nightly
from hazeline.plans.reconcile import reconcile
from hazeline.rules import STRICT_PM25_BOUNDS
from hazeline.sources.store import Store
from tests.outages import SimulatedCrash, stopped_before_writing, stopped_in_swap
from tests.support import (
    assert_same_rows,
    at,
    read_data_files,
    make_raw_df,
    make_reading,
    collect_rows,
    write_csv,
)

STRICT_OPTIONS = RunOptions(strict=True, retry_delay=timedelta(0))


@pytest.fixture(scope="module")
def inboxes(tmp_path_factory) -> list[str]:
    folder = tmp_path_factory.mktemp("inboxes")
    write_csv(
        folder / "1" / "a.csv",
        "2024-01-01 00:00,007,N,1,2,3,4,5,6",
        "2023-12-31 00:00,007,N,NA,2,3,4,5,6",
    )
    write_csv(
        folder / "2" / "b.csv",
        "2024-01-01 00:00,007,N,1,2,3,4,5,99",
        "2024-01-02 00:00,007,N,1,2,3,4,5,7",
    )
    return [str(folder / "1"), str(folder / "2")]


@pytest.fixture(scope="module")
def unbroken(spark, inboxes, tmp_path_factory) -> list[list]:
    """Return baseline snapshots of the raw, analytics and daily tables after each of two successful nightly runs."""
    store = Store.at(spark, str(tmp_path_factory.mktemp("unbroken")))
    snapshots = []
    for run_hour, inbox in zip((26, 50), inboxes, strict=True):
        run_nightly(store, inbox, at(run_hour), f"night {run_hour}", STRICT_OPTIONS)
        snapshots.append(read_table_rows(store))
    return snapshots


def read_table_rows(store: Store) -> list[list[tuple]]:
    """Return the sorted raw, analytics and daily rows, excluding IDs because they depend on file paths."""
    return [
        sorted(collect_rows(table.read().drop("id")), key=repr)
        for table in (store.raw, store.analytics, store.daily)
    ]


def test_crashed_attempts_count_towards_retry_limit(store, inboxes):
    options = replace(STRICT_OPTIONS, retries=1)
    for _ in range(2):
        with stopped_before_writing(store.loads.path), pytest.raises(SimulatedCrash):
            run_nightly(store, inboxes[0], at(26), "unlucky", options)
    with pytest.raises(RuntimeError, match="used up its retries"):
        run_nightly(store, inboxes[0], at(26), "unlucky", options)


def test_merge_corrections_recovers_from_crash_between_delete_and_rename(
    spark, tmp_path
):
    current_table = maintenance.current_readings_table(spark, str(tmp_path / "current"))
    maintenance.merge_corrections(
        current_table,
        make_raw_df(spark, [make_reading(0), make_reading(1), make_reading(24)]),
    )
    correction_df = make_raw_df(
        spark, [make_reading(1, pm25=2.0, loaded_at=at(50))], first_id=4
    )
    with stopped_in_swap(current_table.path), pytest.raises(SimulatedCrash):
        maintenance.merge_corrections(current_table, correction_df)

    assert not read_data_files(current_table, "*=2024-01-01")
    assert sorted(row.id for row in current_table.read().collect()) == [1, 3, 4]
    maintenance.merge_corrections(current_table, correction_df)
    assert sorted(
        row.id for row in spark.read.parquet(current_table.path).collect()
    ) == [1, 3, 4]


def test_reclassify_recovers_from_crash_between_delete_and_rename(spark, store):
    maintenance.rebuild(
        store,
        at(26),
        raw=make_raw_df(
            spark, [make_reading(0, pm25=10.0), make_reading(24, pm25=5.0)]
        ),
    )
    with stopped_in_swap(store.analytics.path), pytest.raises(SimulatedCrash):
        maintenance.reclassify_recent(store, at(27), STRICT_PM25_BOUNDS)
    assert maintenance.reclassify_recent(store, at(27), STRICT_PM25_BOUNDS) == 2
    assert sorted(
        collect_rows(store.analytics.read().select("id", "air_quality_index"))
    ) == [(1, 2), (2, 1)]


def test_reconcile_repairs_each_discrepancy_type_and_preserves_unaffected_files(
    spark, store
):
    store.raw.append(make_raw_df(spark, [make_reading(24 * day) for day in range(4)]))
    maintenance.rebuild(store, at(100))
    correction_df = make_raw_df(
        spark, [make_reading(24, pm25=9.0, loaded_at=at(120))], first_id=10
    )
    store.raw.append(
        correction_df.union(
            make_raw_df(
                spark,
                [make_reading(None), make_reading(0, station_code="B")],
                first_id=20,
            )
        )
    )
    store.analytics.append(
        with_processing_time(clean_readings(correction_df), "transformed_at", at(120))
    )
    store.daily.append(store.daily.read(["2024-01-03"]))

    def read_unaffected_files() -> list[dict]:
        return [
            read_data_files(store.raw),
            *(
                read_data_files(table, "*=2024-01-04")
                for table in (store.analytics, store.daily)
            ),
        ]

    files_before = read_unaffected_files()
    daily_findings = [
        (1, 0, 1, True),
        (0, 1, 0, True),
        (0, 0, 1, True),
        (0, 0, 0, False),
    ]
    expected = [
        (None, 1, 0, 1, True),
        *(
            (date(2024, 1, day), *finding)
            for day, finding in enumerate(daily_findings, 1)
        ),
    ]
    assert_same_rows(collect_rows(reconcile(store, at(130))), expected)
    assert read_unaffected_files() == files_before
    assert sorted(row.id for row in store.analytics.read().collect()) == [
        1,
        2,
        3,
        4,
        20,
        21,
    ]

    files_after_repair = [
        read_data_files(store.analytics),
        read_data_files(store.daily),
    ]
    assert reconcile(store, at(140)).filter("repaired").isEmpty()
    assert [
        read_data_files(store.analytics),
        read_data_files(store.daily),
    ] == files_after_repair
