-- Product-limit retention of spells by starting year, as known on 2025-12-31.
WITH ordered AS (
  SELECT *, row_number() OVER w AS version_no, lag(end_date) OVER w AS prev_end,
         lag(salary) OVER w AS prev_salary, lag(department) OVER w AS prev_department,
         CASE WHEN row_number() OVER w = 1 OR lag(end_date) OVER w IS NULL
                   OR lag(end_date) OVER w <> start_date THEN 1 ELSE 0 END AS starts
  FROM dim_employee
  WINDOW w AS (PARTITION BY emp_id ORDER BY start_date, end_date NULLS LAST, emp_sk)
), spelled AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY emp_id ORDER BY start_date, end_date NULLS LAST, emp_sk
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_no
  FROM ordered
), last_version AS (
  SELECT emp_id, spell_no, end_date AS spell_end, coalesce(status = 'Terminated', false) AS ended_by_termination
  FROM spelled QUALIFY row_number() OVER (PARTITION BY emp_id, spell_no ORDER BY version_no DESC) = 1
), spells AS (
  SELECT g.emp_id, g.spell_no, g.spell_start, l.spell_end, g.n_versions, l.ended_by_termination
  FROM (SELECT emp_id, spell_no, min(start_date) AS spell_start, count(*) AS n_versions
        FROM spelled GROUP BY emp_id, spell_no) g
  JOIN last_version l USING (emp_id, spell_no)
), lengths AS (
  SELECT year(spell_start) AS cohort, date_diff('day', spell_start, least(coalesce(spell_end, DATE '2025-12-31'), DATE '2025-12-31')) AS days,
         ended_by_termination AND spell_end <= DATE '2025-12-31' AS has_left
  FROM spells WHERE spell_start <= DATE '2025-12-31' AND (spell_end IS NULL OR spell_end >= spell_start)
), steps AS (
  SELECT cohort, days, count(*) AS leavers,
         (SELECT count(*) FROM lengths b WHERE b.cohort = a.cohort AND b.days >= a.days) AS at_risk
  FROM lengths a WHERE has_left GROUP BY cohort, days
)
SELECT cohort, days, leavers, at_risk,
       (SELECT product(1 - b.leavers / b.at_risk) FROM steps b WHERE b.cohort = a.cohort AND b.days <= a.days) AS retained
FROM steps a
