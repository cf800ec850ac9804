-- Versions valid on 2024-06-30, half-open intervals.
SELECT * FROM dim_employee
WHERE start_date <= DATE '2024-06-30' AND (end_date IS NULL OR end_date > DATE '2024-06-30')
