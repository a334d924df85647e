-- Each change that names an id and a known action, once.
SELECT DISTINCT * FROM transfer_changes WHERE transaction_id IS NOT NULL AND record_status IN ('A', 'C', 'D')
