WITH runs AS (
    SELECT dag_run_id, any_value(tasks) AS tasks,
           coalesce(list(task_name) FILTER (is_last AND task_status = 'success'), []) AS done,
           count(DISTINCT logged) AS attempts,
           count(DISTINCT logged) FILTER (task_status = 'failed') AS failures,
           min(started_at) AS started_at, max(finished_at) AS finished_at
    FROM (SELECT *,
                 ['extract_pollution_data', 'load_raw_data',
                  'transform_and_load_analytics', 'verify_data_integrity'] AS tasks,
                 row(*COLUMNS(* EXCLUDE (id))) AS logged,
                 id = max(id) OVER (PARTITION BY dag_run_id, task_name) AS is_last
          FROM audit_log)
    WHERE dag_run_id IS NOT NULL AND list_contains(tasks, task_name)
    GROUP BY dag_run_id
)
SELECT dag_run_id, len(done) = 4 AS complete, len(done) AS tasks_done,
       [task FOR task IN tasks IF NOT list_contains(done, task)][1] AS resume_task,
       attempts, failures, started_at, finished_at
FROM runs
