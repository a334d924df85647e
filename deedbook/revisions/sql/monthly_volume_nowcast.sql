WITH additions AS ${published_additions}, months AS (
    SELECT sold, count(*) AS registered_count
    FROM additions
    WHERE sold >= (SELECT min(published) FROM additions)
    GROUP BY sold
), aged AS (
    SELECT *, date_diff('month', sold, (SELECT max(published) FROM additions))::INT AS age_months FROM months
), judged AS (
    SELECT *, (SELECT avg(if(delay_months <= age_months, 100, 0)) FROM additions) AS complete_pct FROM aged
)
SELECT year(sold)::INT AS year, month(sold)::INT AS month, age_months, registered_count, complete_pct,
    registered_count / complete_pct * 100 AS expected_count
FROM judged
ORDER BY year, month
