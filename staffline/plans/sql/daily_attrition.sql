-- Leavers per day over the whole dimension.
SELECT end_date AS day, count(*) AS leavers FROM dim_employee
WHERE status = 'Terminated' AND end_date IS NOT NULL GROUP BY end_date
