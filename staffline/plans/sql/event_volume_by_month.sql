-- Events and distinct employees per month and normalized type, one copy per event_id.
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY log_id DESC) AS rn
                 FROM staged_events) WHERE rn = 1
)
SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS month, upper(trim(event_type)) AS event_type,
       count(*) AS n_events, count(DISTINCT emp_id) AS n_employees
FROM kept GROUP BY 1, 2
