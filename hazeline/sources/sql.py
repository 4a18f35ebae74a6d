"""Run user-supplied SQL against the tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


def run_query(
    spark: SparkSession,
    sql: str,
    params: Sequence[object] = (),
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Register `tables` as temporary views, then run `sql` with `params` bound to its `?` markers.

    Parameters are bound as values, never interpreted as SQL. An invalid statement raises instead of
    returning an empty result.
    """
    for name, table in (tables or {}).items():
        table.createOrReplaceTempView(name)
    if not params:
        return spark.sql(sql)
    # Given a list of more than four parameters, spark.sql in Spark 4.1 binds them in the wrong order.
    named_params = {
        f"value_{index}": _to_sql_param(value) for index, value in enumerate(params)
    }
    markers = ", ".join(f":{name}" for name in named_params)
    return spark.sql(
        f"EXECUTE IMMEDIATE :statement USING {markers}",
        args={"statement": sql, **named_params},
    )


def _to_sql_param(value: object) -> object:
    # As a string, a naive datetime is coerced to the compared column's type without a time zone shift.
    return (
        value.isoformat()
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )
