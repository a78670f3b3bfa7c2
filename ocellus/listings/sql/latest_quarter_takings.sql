FROM (${ocellus.listings.takings_by_day})
WHERE buy_date BETWEEN '2024-10-01' AND '2025-01-15'
QUALIFY buy_date >= date_trunc('quarter', max(buy_date) OVER ())
