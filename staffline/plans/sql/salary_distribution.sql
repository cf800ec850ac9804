-- Salary spread per department on 2024-06-30 with interpolated quartiles.
WITH valid AS (
  SELECT * FROM dim_employee
  WHERE start_date <= DATE '2024-06-30' AND (end_date IS NULL OR end_date > DATE '2024-06-30')
), staff AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY start_date DESC, emp_sk DESC) AS rn
    FROM valid) WHERE rn = 1
)
SELECT department, count(*) AS n, min(salary) AS min_salary,
       quantile_cont(CAST(salary AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(salary AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(salary AS DOUBLE), 0.75) AS p75,
       max(salary) AS max_salary
FROM staff WHERE salary IS NOT NULL GROUP BY department
