-- Per staged file: rows, late rows and the largest lag in days.
WITH t AS (
  SELECT source_file,
         CAST(regexp_extract(source_file, 'hr_events_(\d{4}-\d{2}-\d{2})\.json$', 1) AS DATE)
           - CAST(event_timestamp AS DATE) AS lag_days
  FROM staged_events
)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE lag_days >= 1) AS n_late,
       CAST(greatest(max(lag_days), 0) AS INTEGER) AS max_lag_days
FROM t GROUP BY source_file
