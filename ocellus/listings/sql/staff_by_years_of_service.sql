SELECT floor(months / 12)::BIGINT AS years, count(*) AS employees FROM (${ocellus.listings.staff_tenure}) GROUP BY ALL
