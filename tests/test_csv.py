"""Test CSV ingestion. The malformed lines are synthetic test data."""

import csv
import gzip
import json
import os
from datetime import UTC

import pytest
from hazeline.session import default_settings
from hazeline.sources.csv_folder import open_folder, read_readings_csv
from hazeline.sources.dataset import SCHEMAS, read_table
from hazeline.sources.line_archive import restore_files
from tests.support import (
    HEADER,
    assert_same_rows,
    at,
    drop_cached_blocks,
    frame,
    collect_rows,
    write_csv,
)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_csv(
        tmp_path / "usual.csv",
        '2024-01-01 00:00,007,"East, ""old""",1,2,3,4,5,6',
        "",
        "bad,007,N,1,2,3,4,5,6",
    )
    write_csv(
        tmp_path / "deep" / "turned +1.csv",
        "6,x,2024/01/01T01:00",
        header="\ufeffPM2.5,Note,Measurement date",
    )
    write_csv(tmp_path / "timeless.csv", "008,NA", header="Station code,PM2.5")
    os.utime(tmp_path / "timeless.csv", (at(2).replace(tzinfo=UTC).timestamp(),) * 2)
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\n2024-01-01 03:00,9,W,1,2,3,4,5,7".encode())
    )

    columns = (
        "file_name",
        "line_no",
        "measurement_date",
        "station_code",
        "station_name",
        "pm25",
        "reason",
    )
    assert sorted(
        collect_rows(read_readings_csv(spark, str(tmp_path)).select(*columns))
    ) == [
        ("packed.csv.gz", 2, at(3), "9", "W", 7.0, None),
        ("timeless.csv", 2, at(2), "008", "UNKNOWN", None, None),
        ("turned +1.csv", 2, at(1), "UNKNOWN", "UNKNOWN", 6.0, None),
        ("usual.csv", 2, at(0), "007", 'East, "old"', 6.0, None),
        ("usual.csv", 4, None, "007", "N", 6.0, "bad_timestamp"),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    for name in "abc":
        write_csv(
            tmp_path / f"{name}.csv",
            *(f"{name},{line_no}" for line_no in range(2, 3000)),
            header="File,Line",
        )

    def read_with_split_size(split_size: str) -> tuple[int, list[tuple]]:
        with default_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            with open_folder(spark, str(tmp_path)) as batch:
                records_df = batch.records.select(
                    "serial", "line_no", "line_text", "header.names"
                )
                return records_df.rdd.getNumPartitions(), sorted(
                    collect_rows(records_df)
                )

    num_partitions, records = read_with_split_size("4k")
    assert num_partitions > 10
    assert len({serial for serial, *_ in records}) == 3 * 2998
    assert all(
        text.endswith(f",{line_no}") and names == ["File", "Line"]
        for _, line_no, text, names in records
    )
    assert records == read_with_split_size("128m")[1]


def test_line_numbers_are_stable_after_cache_eviction(spark, tmp_path):
    for name in "abc":
        write_csv(
            tmp_path / f"{name}.csv",
            *(f"{name},{i}" for i in range(50)),
            header="File,Line",
        )
    with open_folder(spark, str(tmp_path)) as batch:
        rows_before = collect_rows(batch.records)
        drop_cached_blocks(spark)
        with default_settings(spark, {"spark.sql.files.minPartitionNum": 1}):
            assert_same_rows(collect_rows(batch.records.select("*")), rows_before)


def test_only_line_feed_terminates_a_line(spark, tmp_path):
    texts = ["Station name,PM2.5", "North\rbank,1", "South,2\r"]
    lines = [
        {"file_id": 1, "line_no": n, "arrived_at": at(0), "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    restore_files(frame(spark, lines, SCHEMAS["csv_lines"]), str(tmp_path))
    with open_folder(spark, str(tmp_path)) as batch:
        assert sorted(collect_rows(batch.records.select("line_no", "line_text"))) == [
            (2, texts[1]),
            (3, texts[2]),
        ]


def test_every_file_is_read_or_reported_as_skipped(spark, tmp_path):
    for name in ("a.csv", "_b.csv", "deep/er/.c.csv", "_old/d.csv", "_old/_e.csv"):
        write_csv(tmp_path / name, "2024-01-01 00:00,007,North,1,2,3,4,5,6")
    for name, content in (
        ("empty one.csv", ""),
        ("_SUCCESS", ""),
        ("mac.csv", f"{HEADER}\r1\r2\r"),
    ):
        (tmp_path / name).write_bytes(content.encode())
    with open_folder(spark, str(tmp_path)) as batch:
        row_counts = sorted(
            collect_rows(batch.files.select("file_name", "rows_extracted"))
        )
    assert row_counts == [("a.csv", 1), ("empty one.csv", 0), ("mac.csv", 0)]
    assert (batch.file_count, batch.record_count) == (3, 1)
    hidden_paths = dict.fromkeys(["_b.csv", "_old", "deep/er/.c.csv"], "hidden_name")
    assert batch.unread == {**hidden_paths, "mac.csv": "no_line_feeds"}


def test_missing_input_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="input folder"):
        open_folder(spark, str(tmp_path / "absent"))
