-- The calendar day of every staged event.
SELECT log_id, CAST(event_timestamp AS DATE) AS event_date FROM staged_events
