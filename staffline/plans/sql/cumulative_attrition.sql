-- Leavers per day of 2025 and their running total.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
), daily AS (
  SELECT end_date AS day, count(*) AS leavers FROM dim_employee
  WHERE status = 'Terminated' AND end_date IS NOT NULL GROUP BY end_date
)
SELECT days.day, coalesce(daily.leavers, 0) AS leavers,
       sum(coalesce(daily.leavers, 0)) OVER (ORDER BY days.day) AS total
FROM days LEFT JOIN daily USING (day)
