WITH latest AS (
    SELECT DISTINCT ON (product_id) product_id, change_id, quantity AS new_quantity
    FROM change_log
    WHERE kind = 'set_delivery_quantity' AND coalesce(quantity, 0) BETWEEN -99999 AND 99999
    ORDER BY change_id DESC
)
SELECT supplies_details.* REPLACE (if(change_id IS NULL, quantity, new_quantity) AS quantity)
FROM supplies_details LEFT JOIN latest USING (product_id)
