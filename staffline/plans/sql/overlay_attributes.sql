-- Changes laid over the roster row of employees with exactly one distinct roster row.
WITH single AS (
  SELECT * FROM (SELECT DISTINCT * FROM initial_roster)
  WHERE emp_id IN (SELECT emp_id FROM (SELECT DISTINCT * FROM initial_roster) GROUP BY emp_id HAVING count(*) = 1)
)
SELECT e.log_id, e.emp_id, coalesce(e.new_department, r.department) AS department,
       coalesce(e.new_role, r.role) AS role, coalesce(e.new_salary, r.salary) AS salary
FROM staged_events e JOIN single r USING (emp_id)
WHERE upper(trim(e.event_type)) IN ('PROMOTION', 'DEPARTMENT_TRANSFER')
