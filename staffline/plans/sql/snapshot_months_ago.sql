-- The snapshot six calendar months before 2025-08-31 (2025-02-28).
SELECT DATE '2025-02-28' AS target_day, * FROM dim_employee
WHERE start_date <= DATE '2025-02-28' AND (end_date IS NULL OR end_date > DATE '2025-02-28')
