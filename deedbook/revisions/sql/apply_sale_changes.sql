-- The history after each id's last usable change.
SELECT * FROM transfers ANTI JOIN ${usable_changes} USING (transaction_id)
UNION ALL
SELECT * EXCLUDE (change_id, published_at)
FROM ${usable_changes}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY published_at DESC, change_id DESC) = 1
    AND record_status <> 'D'
