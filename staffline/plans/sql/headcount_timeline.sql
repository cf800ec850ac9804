-- Headcount per department for every day of 2025, one version per employee and day.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
), valid AS (
  SELECT days.day, v.* FROM days JOIN dim_employee v
    ON v.start_date <= days.day AND (v.end_date IS NULL OR v.end_date > days.day)
), staff AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day, emp_id ORDER BY start_date DESC, emp_sk DESC) AS rn
                 FROM valid) WHERE rn = 1
)
SELECT day, department, count(*) AS headcount FROM staff GROUP BY day, department
