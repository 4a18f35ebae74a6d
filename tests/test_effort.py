"""Test that incremental job cost scales with the nightly batch rather than the full history."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit
from hazeline.plans.nightly import RunOptions
from hazeline.schemas import LONG, TEXT, schema
from hazeline.sources.table import Partition, Table
from tests.support import (
    assert_same_rows,
    at,
    effort_of,
    make_raw_df,
    make_reading,
    collect_rows,
)

NO_VERIFY_OPTIONS = RunOptions(verify=False, retry_delay=timedelta(0))


def make_history(spark, num_readings: int):
    return make_raw_df(
        spark,
        (make_reading(-1 - i / 100, loaded_at=at(2)) for i in range(num_readings)),
    )


@pytest.mark.parametrize("run", ["plain", "2024-01-02T02:00:00 100%41/é"])
def test_only_existing_partitions_are_written_twice(spark, tmp_path, run):
    table = Table(
        spark, str(tmp_path / "runs"), schema(id=LONG, run=TEXT), Partition("run", TEXT)
    )

    def replace_and_count_reads(run_id: str, first_id: int) -> int:
        with effort_of(spark) as metrics:
            table.replace_partitions(
                spark.range(first_id, first_id + 10).withColumn("run", lit(run_id)),
                [run_id],
            )
        return metrics.records

    assert [
        replace_and_count_reads("other", 0),
        replace_and_count_reads(run, 100),
        replace_and_count_reads(run, 10),
    ] == [10, 10, 20]
    assert_same_rows(
        collect_rows(table.read()),
        [(row_id, "other" if row_id < 10 else run) for row_id in range(20)],
    )
    assert table.read([run]).count() == 10
