"""Reference SQL (DuckDB dialect) for the customer analytics jobs."""

from tillpoint.plans.receipts_sql import INGESTED

_RFM = INGESTED + """,
per_client AS (
    SELECT client_id, max(transaction_time) AS last_visit, count(*) AS frequency, sum(amount) AS monetary
    FROM receipts WHERE client_id IS NOT NULL GROUP BY client_id
),
rfm AS (
    SELECT *, CAST(trunc((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(last_visit)) / 86400000000.0) AS BIGINT) AS recency_days
    FROM per_client
),
segmented AS (
    SELECT client_id, last_visit, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary,
        CASE WHEN recency_days <= 14 AND frequency >= 5 THEN 'Champions'
             WHEN recency_days <= 30 AND frequency >= 2 THEN 'Loyal'
             WHEN recency_days > 30 AND frequency >= 2 THEN 'At Risk'
             WHEN frequency = 1 AND recency_days <= 14 THEN 'New'
             ELSE 'Lost' END AS segment
    FROM rfm
)"""

RFM_CUSTOMERS = _RFM + "\nSELECT * FROM segmented"

RFM_SEGMENTS = _RFM + "\nSELECT segment, count(*) AS clients FROM segmented GROUP BY segment"

COHORT_ACTIVITY = INGESTED + """,
activity AS (
    SELECT DISTINCT client_id, strftime(transaction_time, '%Y-%m') AS month
    FROM receipts WHERE client_id IS NOT NULL
),
cohorts AS (SELECT client_id, min(month) AS cohort FROM activity GROUP BY client_id)
SELECT c.cohort, a.month AS activity, count(*) AS users
FROM activity a JOIN cohorts c USING (client_id)
GROUP BY 1, 2
"""
