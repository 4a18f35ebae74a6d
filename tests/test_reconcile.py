"""Tests that earliest loads and store discrepancies are identified exactly, without shuffling the full history."""

import random
from datetime import date

import pytest

from hazeline.operators import duplicates
from hazeline.plans.maintenance import rebuild
from hazeline.plans.reconcile import find_discrepancies
from tests.support import (
    assert_same_rows,
    at,
    effort_of,
    group_by_key,
    make_raw_df,
    make_reading,
    collect_rows,
)


def test_find_discrepancies_aggregates_before_shuffle(spark, store):
    rows = [
        make_reading(hour, station_code=str(code))
        for code in range(200)
        for hour in range(48)
    ]
    raw_df = make_raw_df(
        spark, [*rows, make_reading(3, station_code="7", pm25=90.0, loaded_at=at(50))]
    )
    rebuild(store, at(60), raw=raw_df.filter("id NOT IN (63, 64)"))
    with effort_of(spark) as metrics:
        discrepancies = sorted(collect_rows(find_discrepancies(store, raw=raw_df)))
    assert discrepancies == [(date(2024, 1, 1), 2, 0, 1), (date(2024, 1, 2), 0, 0, 0)]
    assert metrics.shuffled < len(rows) / 2


def test_find_discrepancies_counts_extreme_duplicate_and_null_ids(spark, store):
    stored_ids = [-(2**63), -1, 0, 5, 5, 2**63 - 1]
    missing_ids = [-64, 6, 6, 63, 2**63 - 2]
    rows = [
        make_reading(hour, id=row_id)
        for hour, row_id in enumerate([*stored_ids, None, *missing_ids])
    ]
    rebuild(store, at(60), raw=make_raw_df(spark, rows[: -len(missing_ids)]))
    assert collect_rows(find_discrepancies(store, raw=make_raw_df(spark, rows))) == [
        (date(2024, 1, 1), len(missing_ids) + 1, 1, 1)
    ]


@pytest.mark.parametrize("slots", [1, 2**20])
def test_earliest_loads_are_exact_despite_slot_collisions(spark, monkeypatch, slots):
    monkeypatch.setattr(duplicates, "_HOUR_SLOTS", slots)
    rng = random.Random(3)
    hours = [None, *(i / 2 for i in range(200))]
    load_times = [None, at(110), at(120), at(130)]
    rows = [
        make_reading(
            rng.choice(hours),
            station_code=rng.choice([None, "A", "A ", "B"]),
            loaded_at=rng.choice(load_times),
        )
        for _ in range(900)
    ]
    keyed_loads = [
        ((row["measurement_date"], row["station_code"]), row["loaded_at"])
        for row in rows
    ]
    load_times_by_key = group_by_key(
        (key, loaded_at) for key, loaded_at in keyed_loads if loaded_at
    )
    expected = [
        (row_id,)
        for row_id, (key, loaded_at) in enumerate(keyed_loads, 1)
        if loaded_at and (None in key or loaded_at == min(load_times_by_key[key]))
    ]
    assert_same_rows(
        collect_rows(
            duplicates.filter_to_earliest_loads(make_raw_df(spark, rows)).select("id")
        ),
        expected,
    )
