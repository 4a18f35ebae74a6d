"""Impute missing PM2.5 from the other pollutants in the same reading instead of filling with zero."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, log1p, when

from hazeline.functions.times import reading_date
from hazeline.models.linear import Moments, encode_nullable_features
from hazeline.operators.rollup import valid_value
from hazeline.rules import DEFAULT_RULES, GASES, Rules


def learned_pm25_imputation(
    raw_df: DataFrame, train_before: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate PM2.5 where it is null or negative and, for evaluation, on rows from `train_before` onwards.

    `role` is "imputed" for the former and "holdout" for the rest. PM10 is a much stronger predictor than
    the gases, so rows with valid PM10 use one model and the others fall back to a gas-only model. Both
    exclude outliers from training.
    """
    pm25 = col("pm25")
    day = reading_date("measurement_date")
    gas_features = encode_nullable_features(
        {name: log1p(valid_value(name)) for name in GASES}
    )
    log_pm10 = when(col("pm10").between(0, rules.pm10_max), log1p("pm10"))
    features_df = raw_df.withColumns(
        {**gas_features, "coarse": log_pm10, "fine": log1p(pm25)}
    )

    train_df = features_df.filter(
        (day < train_before) & pm25.between(0, rules.pm25_max)
    )
    pm10_model = Moments.of(train_df, [*gas_features, "coarse", "fine"]).fit(
        "fine", [*gas_features, "coarse"]
    )
    gas_model = Moments.of(train_df, [*gas_features, "fine"]).fit(
        "fine", list(gas_features)
    )
    estimate = gas_model.concentration
    if pm10_model.weights:
        estimate = when(isnotnull("coarse"), pm10_model.concentration).otherwise(
            estimate
        )

    needs_imputation = pm25.isNull() | (pm25 < 0)
    role = when(needs_imputation, "imputed").otherwise("holdout").alias("role")
    return features_df.filter(needs_imputation | (day >= train_before)).select(
        "id", role, pm25, estimate.alias("estimated_pm25")
    )
