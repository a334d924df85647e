SELECT delay_months, count(*) AS additions,
    sum(count(*)) OVER (ORDER BY delay_months) / sum(count(*)) OVER () * 100 AS cumulative_pct
FROM ${published_additions}
GROUP BY delay_months
ORDER BY delay_months
