-- The newer issue in the 18 columns of a sale.
WITH transfers AS (SELECT * FROM reissued_transfers)
SELECT * FROM ${sales}
