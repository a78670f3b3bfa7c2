WITH lines (report, row_position, label, measure) AS (
    SELECT 'brand_profitability', row_number() OVER (), brand, total_revenue
    FROM (${ocellus.reports.brand_profitability})
    UNION ALL SELECT 'top_models_by_age', row_number() OVER (), model, total_purchased
    FROM (${ocellus.reports.top_models_by_age})
    UNION ALL SELECT 'top_staff_by_quarter', row_number() OVER (), quarter_label, total_qty
    FROM (${ocellus.reports.top_staff_by_quarter})
    UNION ALL SELECT 'underperforming_products', row_number() OVER (), product_id, total_qty
    FROM (${ocellus.reports.underperforming_products})
    UNION ALL SELECT 'category_sales_cube', row_number() OVER (), year_month, total_sold
    FROM (${ocellus.reports.category_sales_cube})
    UNION ALL SELECT 'seasonal_sellouts', row_number() OVER (), product_id, total_sold
    FROM (${ocellus.reports.seasonal_sellouts})
    UNION ALL SELECT 'top_payment_method', row_number() OVER (), payment_method, usage_count
    FROM (${ocellus.reports.top_payment_method})
    UNION ALL SELECT 'prescription_workload', row_number() OVER (), opti_emp_person_id, num_prescriptions
    FROM (${ocellus.reports.prescription_workload})
    UNION ALL SELECT 'supplier_revenue_share', row_number() OVER (), supplier_id, supplier_revenue
    FROM (${ocellus.reports.supplier_revenue_share})
    UNION ALL SELECT 'warranty_rollup', row_number() OVER (), year_quarter, warranty_count
    FROM (${ocellus.reports.warranty_rollup})
)
FROM lines
