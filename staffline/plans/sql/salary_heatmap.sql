-- Mean salary per department and role on 2024-06-30 from exact sums.
WITH valid AS (
  SELECT * FROM dim_employee
  WHERE start_date <= DATE '2024-06-30' AND (end_date IS NULL OR end_date > DATE '2024-06-30')
), staff AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY start_date DESC, emp_sk DESC) AS rn
    FROM valid) WHERE rn = 1
)
SELECT department, role, count(*) AS headcount, count(salary) AS n_paid,
       CASE WHEN count(salary) > 0 THEN CAST(sum(salary) AS DOUBLE) / count(salary) END AS avg_salary
FROM staff GROUP BY department, role
