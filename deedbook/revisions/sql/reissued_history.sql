-- The history of the years that the newer issue holds.
SELECT * FROM transfers old
WHERE EXISTS (
    SELECT 1 FROM reissued_transfers new
    WHERE year(new.date_of_transfer) IS NOT DISTINCT FROM year(old.date_of_transfer)
)
