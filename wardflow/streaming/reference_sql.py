"""Reference SQL of the streaming results once the whole input has arrived (DuckDB dialect)."""

HOURLY_EVENT_COUNTS_SQL = """
SELECT hadm_id, date_trunc('hour', charttime) AS window_start,
       count(DISTINCT row_id) AS events, count(DISTINCT itemid) AS items
FROM chartevents WHERE charttime IS NOT NULL GROUP BY 1, 2"""
