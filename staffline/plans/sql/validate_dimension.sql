-- SCD2 invariant failures per employee.
WITH live AS (
  SELECT * FROM dim_employee WHERE end_date IS NULL OR start_date < end_date
), overlap AS (
  SELECT a.emp_id, count(DISTINCT a.emp_sk) AS n_rows FROM live a JOIN live b
    ON a.emp_id = b.emp_id AND a.emp_sk <> b.emp_sk
   AND a.start_date < coalesce(b.end_date, DATE '9999-12-31')
   AND b.start_date < coalesce(a.end_date, DATE '9999-12-31')
  GROUP BY a.emp_id
), per AS (
  SELECT emp_id,
    count(*) FILTER (WHERE is_current) AS multiple_current,
    count(*) FILTER (WHERE end_date < start_date) AS end_before_start,
    count(*) FILTER (WHERE (is_current AND end_date IS NOT NULL) OR (coalesce(is_current, false) = false AND end_date IS NULL)) AS flag_mismatch,
    count(*) FILTER (WHERE start_date = end_date AND coalesce(status = 'Terminated', false) = false) AS zero_length
  FROM dim_employee GROUP BY emp_id
)
SELECT emp_id, 'multiple_current' AS "check", multiple_current AS n_rows FROM per WHERE multiple_current > 1
UNION ALL SELECT emp_id, 'end_before_start', end_before_start FROM per WHERE end_before_start > 0
UNION ALL SELECT emp_id, 'flag_mismatch', flag_mismatch FROM per WHERE flag_mismatch > 0
UNION ALL SELECT emp_id, 'zero_length', zero_length FROM per WHERE zero_length > 0
UNION ALL SELECT emp_id, 'overlap', n_rows FROM overlap
