SELECT * EXCLUDE (received_at)
FROM supplies_details
ANTI JOIN (
    FROM product_links ANTI JOIN suppliers USING (supplier_id) WHERE link = 'supplies'
) USING (supplier_id, product_id)
