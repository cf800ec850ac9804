-- Percent rank of each current employee's salary within the department.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY start_date DESC, emp_sk DESC) AS rn
                 FROM dim_employee WHERE is_current) WHERE rn = 1 AND salary IS NOT NULL
)
SELECT emp_id, department, salary,
       CASE WHEN count(*) OVER (PARTITION BY department) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY department ORDER BY salary) - 1) * 1.0
                 / (count(*) OVER (PARTITION BY department) - 1) END AS pct_rank
FROM cur
