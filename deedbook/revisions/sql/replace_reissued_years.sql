-- The newer issue, and the history of all other years.
SELECT * FROM reissued_transfers
UNION ALL
SELECT * FROM transfers old
WHERE NOT EXISTS (
    SELECT 1 FROM reissued_transfers new
    WHERE year(new.date_of_transfer) IS NOT DISTINCT FROM year(old.date_of_transfer)
)
