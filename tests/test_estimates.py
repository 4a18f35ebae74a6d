"""Test sketches, sampling and iterative algorithms against brute-force results, as SQL can't express them."""

import math
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc
from hazeline.impact.sites import new_station_placement
from hazeline.quality.baselines import sigma_clipped_baselines
from hazeline.quality.outliers import outlier_review_sample
from hazeline.sources.dataset import SCHEMAS
from tests.support import (
    assert_same_rows,
    frame,
    make_raw_df,
    make_reading,
    collect_rows,
)


@pytest.fixture(params=["odd_data", "medium_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    raw_df = make_raw_df(
        spark,
        (make_reading(0, station_code=str(i // 20), pm25=300.0) for i in range(8000)),
        0,
    )
    sample, shuffled_sample, reseeded_sample = (
        set(collect_rows(outlier_review_sample(df, seed=seed).select("id")))
        for df, seed in (
            (raw_df, 0),
            (raw_df.orderBy(desc("id")).repartition(5), 0),
            (raw_df, 1),
        )
    )
    assert sample == shuffled_sample != reseeded_sample
    position_counts = Counter(row_id % 20 for (row_id,) in sample)
    assert [position_counts[position] for position in range(20)] == pytest.approx(
        [100] * 20, abs=35
    )


def reference_sigma_clip(values: list[float]) -> tuple:
    """Compute sigma-clipped statistics using exact arithmetic."""
    remaining, iterations = [Fraction(str(value)) for value in values], 0
    while True:
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                iterations,
                float(mean),
                math.sqrt(variance),
                float(max(remaining)),
            )
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize("max_values_in_task", [1, 1000])
def test_distributed_and_single_task_sigma_clipping_match_reference(
    spark, max_values_in_task
):
    stations = {
        "on the limit": [0.1] * 9 + [70.3],
        "just beyond": [0.1] * 10 + [70.3],
        "constant": [0.1] * 7,
        "peeled": [10.0, 11.0, 12.5] * 8 + [40.0, 900.0, 50_000.0],
    }
    raw_df = make_raw_df(
        spark,
        (
            make_reading(0, station_code=code, pm25=pm25)
            for code in stations
            for pm25 in stations[code]
        ),
    )
    baselines_df = sigma_clipped_baselines(
        raw_df, max_values_in_task=max_values_in_task
    )
    assert_same_rows(
        collect_rows(baselines_df),
        ((code, *reference_sigma_clip(values)) for code, values in stations.items()),
    )


def test_placement_stops_when_candidates_are_exhausted(spark):
    sites = [
        {"site_id": site_id, "x_m": 3, "y_m": 4, "population": 9} for site_id in (2, 1)
    ]
    sites.append({"site_id": 3, "x_m": 0, "y_m": 0, "station_code": "A"})
    selected_df = new_station_placement(frame(spark, sites, SCHEMAS["sites"]))
    assert collect_rows(selected_df.select("pick_no", "site_id", "distance_m")) == [
        (1, 1, 5.0),
        (2, 2, 0.0),
    ]
