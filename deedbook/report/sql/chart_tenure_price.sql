-- The mean price of each tenure code, with all but freehold called leasehold.
SELECT if(duration = 'F', 'Freehold', 'Leasehold') AS tenure, avg_price
FROM ${tenure_overall}
ORDER BY duration NULLS FIRST
