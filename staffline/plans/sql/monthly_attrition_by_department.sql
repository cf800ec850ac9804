-- Leavers, headcount at the month's first day and their ratio, per month of 2025 and department.
WITH months AS (
  SELECT CAST(d AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
), lv AS (
  SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, department, count(*) AS leavers
  FROM dim_employee WHERE status = 'Terminated' AND end_date IS NOT NULL AND year(end_date) = 2025
  GROUP BY 1, 2
), valid AS (
  SELECT months.month, v.* FROM months JOIN dim_employee v
    ON v.start_date <= months.month AND (v.end_date IS NULL OR v.end_date > months.month)
), staff AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month, emp_id ORDER BY start_date DESC, emp_sk DESC) AS rn
                 FROM valid) WHERE rn = 1
), hc AS (SELECT month, department, count(*) AS headcount_start FROM staff GROUP BY 1, 2)
SELECT coalesce(lv.month, hc.month) AS month,
       CASE WHEN lv.month IS NOT NULL THEN lv.department ELSE hc.department END AS department,
       coalesce(lv.leavers, 0) AS leavers, coalesce(hc.headcount_start, 0) AS headcount_start,
       CASE WHEN coalesce(hc.headcount_start, 0) > 0 THEN coalesce(lv.leavers, 0) * 1.0 / hc.headcount_start END AS rate
FROM lv FULL OUTER JOIN hc ON lv.month = hc.month AND lv.department IS NOT DISTINCT FROM hc.department
