"""Health metrics for the nightly job, derived from the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    size,
    struct,
    when,
)

from hazeline.functions.times import month_start
from hazeline.operators.ordering import group_medians
from hazeline.plans.audit import FAILED, SUCCESS, TASKS


def _deduplicate_attempts(audit: DataFrame) -> DataFrame:
    """Deduplicate audit rows that differ only by id, keeping the highest id for each attempt."""
    return audit.groupBy(*(name for name in audit.columns if name != "id")).agg(
        F.max("id").alias("id")
    )


def task_health(audit: DataFrame) -> DataFrame:
    """Count attempts and outcomes per task and month, with the volume and duration of successful attempts.

    A duration of 0 means that none was measured, and is ignored.
    """
    keys = ["task_name", "month_start"]
    succeeded = col("task_status") == SUCCESS
    seconds = when(
        succeeded & (col("execution_time_seconds") > 0), col("execution_time_seconds")
    )
    attempts = _deduplicate_attempts(audit).withColumn(
        "month_start", month_start("started_at")
    )
    volume_columns = ("records_processed", "records_failed")
    totals = attempts.groupBy(*keys).agg(
        count("*").alias("attempts"),
        count_if(succeeded).alias("successes"),
        count_if(col("task_status") == FAILED).alias("failures"),
        *(
            coalesce(F.sum(when(succeeded, col(name))), lit(0)).alias(name)
            for name in volume_columns
        ),
        F.max(seconds).alias("max_seconds"),
    )
    # A struct key makes the join null-safe for task names and months.
    join_key = struct(*keys).alias("group")
    medians = group_medians(attempts, keys, seconds, "median_seconds").select(
        join_key, "median_seconds"
    )
    joined = totals.select("*", join_key).join(medians, "group", "left")
    return joined.select(
        *keys,
        "attempts",
        "successes",
        "failures",
        *volume_columns,
        "median_seconds",
        "max_seconds",
    )


def run_outcomes(audit: DataFrame) -> DataFrame:
    """Return each run's completion status and, if incomplete, the task to resume from.

    A task is done if its last logged attempt succeeded.
    """
    task = col("task_name")
    status = col("task_status")
    attempts = _deduplicate_attempts(
        audit.filter(col("dag_run_id").isNotNull() & task.isin(*TASKS))
    )
    pending_task_exprs = []
    for name in TASKS:
        attempt_id = when(task == name, col("id"))
        is_done = F.max(attempt_id) == F.max(when(status == SUCCESS, attempt_id))
        pending_task_exprs.append(when(is_done, lit(None)).otherwise(name))
    runs = attempts.groupBy("dag_run_id").agg(
        array(*pending_task_exprs).alias("open"),
        count("*").alias("attempts"),
        count_if(status == FAILED).alias("failures"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
    )
    pending_tasks = array_compact("open")
    return runs.select(
        "dag_run_id",
        (size(pending_tasks) == 0).alias("complete"),
        (len(TASKS) - size(pending_tasks)).cast("long").alias("tasks_done"),
        get(pending_tasks, 0).alias("resume_task"),
        "attempts",
        "failures",
        "started_at",
        "finished_at",
    )
