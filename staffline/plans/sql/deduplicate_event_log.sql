-- One row per event_id: the copy with the greatest log_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY log_id DESC) AS rn FROM staged_events) WHERE rn = 1
