-- Open versions of the dimension.
SELECT * FROM dim_employee WHERE is_current
