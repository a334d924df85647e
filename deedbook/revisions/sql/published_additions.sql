SELECT DISTINCT change_id,
    date_trunc('month', date_of_transfer) AS sold, date_trunc('month', published_at) AS published,
    date_diff('month', sold, published)::INT AS delay_months
FROM transfer_changes
WHERE record_status = 'A' AND delay_months >= 0
