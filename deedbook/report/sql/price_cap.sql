-- The nearest-rank 99th percentile of all prices.
SELECT list_sort(list(price), 'ASC', 'NULLS LAST')[floor((count(price) - 1) * 0.99::DOUBLE + 0.5)::BIGINT + 1] AS cap
FROM transfers
