-- The dimension in full.
SELECT * FROM dim_employee
