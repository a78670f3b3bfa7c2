WITH changed_products AS (${ocellus.changes.update_products}),
     changed_purchases AS (${ocellus.changes.insert_purchases}),
     changed_staff_sales AS (${ocellus.changes.delete_staff_sales}),
     changed_deliveries AS (${ocellus.changes.update_delivery_quantities})
FROM (
    WITH products AS (FROM changed_products),
         buys_details AS (FROM changed_purchases),
         sells_details AS (FROM changed_staff_sales),
         supplies_details AS (FROM changed_deliveries)
    FROM (${ocellus.plans.report_suite})
)
