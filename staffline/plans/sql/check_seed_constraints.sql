-- Roster key and start-date violations.
SELECT emp_id, 'duplicate_key' AS violation, count(*) AS n_rows,
       count(DISTINCT (emp_id, first_name, last_name, department, role, salary, hire_date, status)) AS distinct_versions
FROM initial_roster GROUP BY emp_id HAVING count(*) > 1
UNION ALL
SELECT emp_id, 'null_hire_date', count(*), NULL FROM initial_roster WHERE hire_date IS NULL GROUP BY emp_id
