SELECT cust_person_id, recency_days, visits, billed FROM (${ocellus.analytics.customer_rfm_scores})
