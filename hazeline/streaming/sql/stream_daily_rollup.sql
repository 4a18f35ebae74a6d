SELECT * FROM daily_summaries WHERE aggregation_date IS NOT NULL
