SELECT warr_no, lower(trim(status, ' ')) = 'claimed' AS claimed
FROM (${ocellus.analytics.started_warranties}) JOIN products USING (product_id)
WHERE status IS NOT NULL AND buy_date >= '2024-07-01'
