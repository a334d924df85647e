-- Each district under the report's rules and under the dashboard's.
WITH districts AS (
    SELECT district, count(*) AS report_count, round_even(avg(price) * 100, 0) / 100 AS report_avg_price,
        count(*) FILTER (property_type <> 'O') AS dash_count,
        round(avg(price) FILTER (property_type <> 'O'))::BIGINT AS dash_avg_price
    FROM transfers
    GROUP BY district
    HAVING count(*) >= 15
), ranked AS (
    SELECT district, report_count, report_avg_price,
        CASE WHEN report_avg_price IS NOT NULL THEN (
            SELECT 1 + count(*) FROM districts other WHERE other.report_avg_price > own.report_avg_price
        ) END::INT AS report_rank,
        dash_count, dash_avg_price,
        CASE WHEN dash_avg_price IS NOT NULL AND dash_count >= 15 THEN (
            SELECT 1 + count(*) FROM districts other
            WHERE other.dash_avg_price > own.dash_avg_price AND other.dash_count >= 15
        ) END::INT AS dash_rank
    FROM districts own
)
SELECT *, dash_rank - report_rank AS rank_change FROM ranked
