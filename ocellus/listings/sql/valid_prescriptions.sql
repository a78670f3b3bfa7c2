SELECT *, (expires_on - DATE '2025-01-15')::INT AS days_left
FROM (${ocellus.listings.prescription_expiry})
WHERE issue_date <= '2025-01-15' AND expires_on > '2025-01-15'
