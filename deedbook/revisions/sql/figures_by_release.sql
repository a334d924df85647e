-- The whole table is rebuilt for each release, and once without any change.
WITH releases AS (
    SELECT DISTINCT published_at::DATE AS release_date FROM ${usable_changes}
    UNION ALL
    SELECT NULL
), deciding AS (
    SELECT *
    FROM releases JOIN ${usable_changes} ON published_at::DATE <= release_date
    QUALIFY row_number() OVER (PARTITION BY release_date, transaction_id ORDER BY published_at DESC, change_id DESC) = 1
), rebuilt AS (
    SELECT release_date, property_type, price FROM deciding WHERE record_status <> 'D'
    UNION ALL
    SELECT release_date, property_type, price
    FROM (SELECT unnest((SELECT list(release_date) FROM releases)) AS release_date, * FROM transfers)
    ANTI JOIN deciding USING (release_date, transaction_id)
), held AS (
    SELECT release_date, property_type, count(*) AS count, count(price) AS priced, coalesce(sum(price), 0) AS total
    FROM rebuilt
    GROUP BY ALL
    UNION ALL
    SELECT unnest((SELECT list(release_date) FROM releases)), property_type, 0, 0, 0
    FROM (SELECT DISTINCT property_type FROM rebuilt)
), figures AS (
    SELECT release_date, property_type, sum(count)::BIGINT AS count, sum(priced) AS priced, sum(total) AS total
    FROM held
    GROUP BY ALL
)
SELECT release_date, property_type, count, count - lag(count, 1, 0) OVER earlier AS count_change,
    round_even(total / nullif(priced, 0) * 100, 0) / 100 AS avg_price
FROM figures
WINDOW earlier AS (PARTITION BY property_type ORDER BY release_date NULLS FIRST)
QUALIFY count_change <> 0 OR priced <> lag(priced, 1, 0) OVER earlier OR total <> lag(total, 1, 0) OVER earlier
