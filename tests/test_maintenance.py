"""Test maintenance jobs that rewrite historical data, and the checksums that verify raw data is unchanged."""

from datetime import date

import pytest
from pyspark.sql.functions import explode, lit, sequence

from hazeline.operators.duplicates import deduplicate_readings
from hazeline.plans import maintenance, seals
from hazeline.plans.maintenance import MergeReport, RebuildReport
from hazeline.rules import STRICT_PM25_BOUNDS, STRICT_RULES
from tests.support import (
    assert_same_rows,
    at,
    effort_of,
    read_data_files,
    make_raw_df,
    make_reading,
    collect_rows,
)


def test_reprocess_overwrites_only_affected_date_partitions(spark, store):
    readings = [
        make_reading(0, pm25=10.0),
        make_reading(1, pm25=10.0, loaded_at=at(74)),
        make_reading(24, pm25=10.0, loaded_at=at(50)),
    ]
    store.raw.append(
        make_raw_df(spark, [*readings, make_reading(0, pm25=99.0, loaded_at=at(74))])
    )
    assert maintenance.rebuild(store, at(80)) == RebuildReport(
        dates=2, analytics_records=3, daily_records=2
    )

    def read_unaffected_files() -> list[dict]:
        return [
            read_data_files(store.raw),
            *(
                read_data_files(table, "*=2024-01-02")
                for table in (store.analytics, store.daily)
            ),
        ]

    files_before = read_unaffected_files()
    for _ in range(2):
        report = maintenance.reprocess(
            store, date(2024, 1, 4), date(2024, 1, 4), at(90), STRICT_RULES
        )
        assert report == RebuildReport(dates=1, analytics_records=2, daily_records=1)
        assert sorted(
            collect_rows(store.analytics.read().select("id", "air_quality_index"))
        ) == [(1, 2), (2, 2), (3, 1)]
        assert sorted(
            collect_rows(store.daily.read().select("max_aqi", "aggregated_at"))
        ) == [(1, at(80)), (2, at(90))]
    assert all(files_before) and read_unaffected_files() == files_before


def test_reclassify_counts_only_rows_strictly_within_lookback_window(spark, store):
    for hours, transformed_at in ((0, at(26)), (24, at(27))):
        maintenance.rebuild(
            store,
            transformed_at,
            raw=make_raw_df(spark, [make_reading(hours, pm25=10.0)], first_id=hours),
        )
    assert maintenance.reclassify_recent(store, at(50), STRICT_PM25_BOUNDS) == 1
    assert sorted(
        collect_rows(store.analytics.read().select("id", "pollution_category"))
    ) == [(0, "Good"), (24, "Moderate")]


def test_merge_corrections_keeps_latest_record_regardless_of_order(spark, tmp_path):
    table = maintenance.current_readings_table(spark, str(tmp_path / "current"))
    old_df = make_raw_df(
        spark,
        [make_reading(0, pm25=10.0), make_reading(1, pm25=11.0), make_reading(None)],
    )
    new_df = make_raw_df(
        spark,
        [
            make_reading(0, pm25=None, loaded_at=at(50)),
            make_reading(2, loaded_at=at(50)),
        ],
        first_id=-5,
    )
    reports = [
        maintenance.merge_corrections(table, df)
        for df in (old_df, new_df, new_df, old_df)
    ]
    assert reports == [
        MergeReport(2, 0),
        MergeReport(1, 1),
        MergeReport(0, 0),
        MergeReport(0, 0),
    ]
    assert collect_rows(
        table.read().orderBy("measurement_date").select("id", "pm25")
    ) == [(-5, None), (2, 11), (-4, 1)]


def test_compaction_does_not_overwrite_existing_table(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        [
            make_reading(0, so2=None),
            make_reading(0, so2=None),
            make_reading(0, so2=0.0),
        ],
    )
    table = maintenance.write_compacted(raw_df, str(tmp_path))
    assert sorted(collect_rows(table.read().select("id", "copies"))) == [(1, 2), (3, 1)]
    with pytest.raises(FileExistsError):
        maintenance.write_compacted(raw_df, str(tmp_path))


def test_compaction_shuffles_once_and_limits_file_count(spark, tmp_path):
    raw_df = make_raw_df(
        spark, (make_reading(i % 480, station_code=str(i // 480)) for i in range(4800))
    )
    with effort_of(spark) as metrics:
        table = maintenance.write_compacted(raw_df, str(tmp_path))
    assert table.read().count() == 4800
    assert metrics.shuffled < 1.5 * 4800
    # Expect one file per date, plus one for each range partition boundary that splits a date.
    files = read_data_files(table)
    assert len(files) < 20 + len({path.name.split("-")[1] for path in files})


def test_compaction_deduplicates_hot_key_before_shuffle(spark, tmp_path):
    duplicates_df = make_raw_df(spark, [make_reading(0, so2=None)]).withColumn(
        "id", explode(sequence(lit(10), lit(50_009)))
    )
    raw_df = make_raw_df(
        spark, [make_reading(0), make_reading(1), make_reading(1)]
    ).union(duplicates_df)
    with effort_of(spark) as metrics:
        table = maintenance.write_compacted(raw_df, str(tmp_path))
    assert sorted(collect_rows(table.read().select("id", "copies"))) == [
        (1, 1),
        (2, 2),
        (10, 50_000),
    ]
    assert metrics.shuffled < 100


def test_compaction_handles_edge_cases_and_empty_input(spark, tmp_path):
    duplicate_pairs = [
        (make_reading(None), make_reading(None, loaded_at=at(1))),
        (
            make_reading(0, station_code=None),
            make_reading(0, station_code=None, station_name=None),
        ),
        (make_reading(0, so2=-0.0), make_reading(0, so2=0.0)),
        (make_reading(0, so2=float("nan")), make_reading(0, so2=float("nan"))),
        (make_reading(24, id=9), make_reading(24, id=9)),
    ]
    raw_df = make_raw_df(spark, (row for pair in duplicate_pairs for row in pair))
    table = maintenance.write_compacted(raw_df, str(tmp_path / "odd"))
    for compacted_df in (table.read(), deduplicate_readings(raw_df)):
        assert_same_rows(
            collect_rows(compacted_df.select("id", "copies")),
            [(row_id, 2) for row_id in (2, 3, 5, 7, 9)],
        )
    assert collect_rows(table.read([None]).select("id")) == [(2,)]
    assert (
        maintenance.write_compacted(make_raw_df(spark, []), str(tmp_path / "none"))
        .read()
        .isEmpty()
    )


def test_checksums_detect_altered_missing_and_new_loads(spark):
    original = [
        make_reading(0, loaded_at=at(1)),
        make_reading(0, so2=None, loaded_at=at(2)),
        make_reading(0, loaded_at=at(3)),
    ]
    current = [
        make_reading(0, loaded_at=at(1)),
        make_reading(0, no2=None, loaded_at=at(2)),
        make_reading(0, loaded_at=at(4)),
    ]
    comparison_df = seals.compare_load_checksums(
        make_raw_df(spark, current),
        seals.compute_load_checksums(make_raw_df(spark, original)),
    )
    statuses = dict(collect_rows(comparison_df.select("loaded_at", "status")))
    assert statuses == {
        at(1): "intact",
        at(2): "altered",
        at(3): "missing",
        at(4): "unsealed",
    }


def test_merge_small_files_preserves_checksums(spark, store):
    assert store.raw.merge_small_files().rows == 0
    for batch in range(3):
        store.raw.append(
            make_raw_df(
                spark,
                [
                    make_reading(batch),
                    make_reading(None),
                    make_reading(24 + 24 * batch),
                ],
                10 * batch,
            )
        )
    seals.verify_and_record_checksums(store)
    unaffected_files = read_data_files(store.raw, "*=2024-01-02")
    assert store.raw.merge_small_files(max_files=2).partitions == {"2024-01-01", None}
    assert (
        len(read_data_files(store.raw)) == 5
        and read_data_files(store.raw, "*=2024-01-02") == unaffected_files
    )
    assert seals.verify_and_record_checksums(store) == 0


def test_reclassify_refreshes_dashboard_aggregates(spark, store):
    maintenance.rebuild(
        store, at(26), raw=make_raw_df(spark, [make_reading(0, pm25=10.0)])
    )
    maintenance.build_sums(store)
    maintenance.reclassify_recent(store, at(27), STRICT_PM25_BOUNDS)
    assert collect_rows(store.sums.read().select("pollution_category", "readings")) == [
        ("Moderate", 1)
    ]
