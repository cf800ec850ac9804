-- Employees per department on 2024-06-30, one version per employee.
WITH valid AS (
  SELECT * FROM dim_employee
  WHERE start_date <= DATE '2024-06-30' AND (end_date IS NULL OR end_date > DATE '2024-06-30')
), staff AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY start_date DESC, emp_sk DESC) AS rn
    FROM valid) WHERE rn = 1
)
SELECT department, count(*) AS headcount FROM staff GROUP BY department
