-- Staged rows whose trimmed, upper-cased type is a promotion or a transfer.
SELECT * FROM staged_events WHERE upper(trim(event_type)) IN ('PROMOTION', 'DEPARTMENT_TRANSFER')
