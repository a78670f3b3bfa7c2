SELECT * EXCLUDE (size_change_id, price_change_id) FROM (${ocellus.changes.updated_products})
