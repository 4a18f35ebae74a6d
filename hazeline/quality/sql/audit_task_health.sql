WITH logged AS (
    SELECT DISTINCT * EXCLUDE (id), task_status = 'success' AS succeeded FROM audit_log
)
SELECT task_name, date_trunc('month', started_at)::DATE AS month_start, count(*) AS attempts,
       count(*) FILTER (succeeded) AS successes,
       count(*) FILTER (task_status = 'failed') AS failures,
       coalesce(sum(records_processed) FILTER (succeeded), 0)::BIGINT AS records_processed,
       coalesce(sum(records_failed) FILTER (succeeded), 0)::BIGINT AS records_failed,
       median(execution_time_seconds) FILTER (succeeded AND execution_time_seconds > 0) AS median_seconds,
       max(execution_time_seconds) FILTER (succeeded AND execution_time_seconds > 0) AS max_seconds
FROM logged
GROUP BY ALL
