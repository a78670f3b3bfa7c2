WITH judged AS (
    SELECT *, coalesce(lower(trim(status, ' ')) = 'claimed', false) AS claimed
    FROM (${ocellus.analytics.started_warranties}) JOIN products USING (product_id)
)
SELECT brand, material, count(*) AS warranty_count,
       count(*) FILTER (claimed) AS claims, avg(claimed::INT) AS claim_rate,
       claim_rate / (SELECT nullif(avg(claimed::INT), 0) FROM judged) AS rate_vs_overall,
       coalesce(sum(refund_amt) FILTER (claimed), 0) AS refunds
FROM judged
GROUP BY brand, material
