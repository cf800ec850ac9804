-- Staged rows of file days after 2025-06-30.
SELECT * FROM staged_events
WHERE CAST(regexp_extract(source_file, 'hr_events_(\d{4}-\d{2}-\d{2})\.json$', 1) AS DATE) > DATE '2025-06-30'
