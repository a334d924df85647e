-- Ids that occur more than once.
SELECT transaction_id, count(*) AS row_count, count(DISTINCT transfers) AS version_count,
    version_count > 1 AS is_conflict, min(price) AS price_min, max(price) AS price_max
FROM transfers
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
