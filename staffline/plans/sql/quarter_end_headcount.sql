-- Headcount per department at the four quarter ends of 2025.
WITH days AS (
  SELECT * FROM (VALUES (DATE '2025-03-31'), (DATE '2025-06-30'), (DATE '2025-09-30'), (DATE '2025-12-31')) t(day)
), valid AS (
  SELECT days.day, v.* FROM days JOIN dim_employee v
    ON v.start_date <= days.day AND (v.end_date IS NULL OR v.end_date > days.day)
), staff AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day, emp_id ORDER BY start_date DESC, emp_sk DESC) AS rn
                 FROM valid) WHERE rn = 1
)
SELECT day, department, count(*) AS headcount FROM staff GROUP BY day, department
