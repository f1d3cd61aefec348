"""Reference SQL (DuckDB dialect) for the sales report jobs.

Opex is restated as a range join of days with started stores, where the job
uses a running sum over a timeline.
"""

from tillpoint.plans.receipts_sql import INGESTED

_DAYS_OPEX = """
days AS (SELECT DISTINCT CAST(transaction_time AS DATE) AS sale_date FROM receipts),
opex AS (
    SELECT d.sale_date, coalesce(sum(s.monthly_opex), 0) AS monthly
    FROM days d LEFT JOIN store_terminals s
      ON s.opex_from IS NULL OR s.opex_from <= d.sale_date
    GROUP BY d.sale_date
)"""

DATE_LIMITS = INGESTED + """
SELECT min(CAST(transaction_time AS DATE)) AS min_date, max(CAST(transaction_time AS DATE)) AS max_date
FROM receipts
"""

REPORT_PERIOD = INGESTED + """
SELECT greatest(max(CAST(transaction_time AS DATE)) - INTERVAL 30 DAY,
                min(CAST(transaction_time AS DATE)))::DATE AS start_date,
       max(CAST(transaction_time AS DATE)) AS end_date
FROM receipts
"""

SCOPE_RECEIPTS = INGESTED + """
SELECT * FROM receipts
WHERE transaction_time >= TIMESTAMP '2026-03-01 00:00:00'
  AND transaction_time < TIMESTAMP '2026-04-01 00:00:00'
  AND terminal_id = 'TRM463D3180'
"""

RECEIPT_TOTALS = INGESTED + """
SELECT r.receipt_id, CAST(r.transaction_time AS DATE) AS sale_date, r.amount,
    CAST(coalesce((SELECT sum(l.quantity) FROM receipt_lines l WHERE l.receipt_id = r.receipt_id), 0) AS DECIMAL(18,2)) AS items_qty,
    CAST(0 AS DECIMAL(18,2)) AS receipt_cost
FROM receipts r
"""

DAILY_OPEX = INGESTED + "," + _DAYS_OPEX + """
SELECT sale_date, monthly / 30.0 AS opex FROM opex
"""

DAILY_PROFIT = INGESTED + "," + _DAYS_OPEX + """,
line_rev AS (
    SELECT CAST(r.transaction_time AS DATE) AS sale_date, sum(l.total) AS revenue
    FROM receipts r JOIN receipt_lines l USING (receipt_id)
    GROUP BY 1
)
SELECT o.sale_date, CAST(coalesce(lr.revenue, 0) AS DOUBLE) AS revenue,
       coalesce(lr.revenue, 0) - o.monthly / 30.0 AS profit
FROM opex o LEFT JOIN line_rev lr USING (sale_date)
"""

SALES_SUMMARY = INGESTED + "," + _DAYS_OPEX + """,
head AS (SELECT count(*) AS n, coalesce(sum(amount), 0) AS revenue FROM receipts),
units AS (SELECT coalesce(sum(quantity), 0) AS units FROM receipt_lines),
cost AS (SELECT coalesce(sum(monthly), 0) AS monthly FROM opex)
SELECT n AS total_receipts,
    CAST(revenue AS DOUBLE) AS total_revenue,
    CAST(revenue AS DOUBLE) - monthly / 30.0 AS total_profit,
    CASE WHEN revenue > 0 THEN round((revenue * 30 - monthly) * 100 / (revenue * 30), 1) ELSE 0 END AS margin_percent,
    CASE WHEN n > 0 THEN round(units / n, 1) ELSE 0 END AS upt,
    CASE WHEN n > 0 THEN round(revenue / n, 0) ELSE 0 END AS avg_ticket
FROM head, units, cost
"""

HOURLY_LOAD = INGESTED + """
SELECT CAST(hour(transaction_time) AS INTEGER) AS hour, hour(transaction_time) || ':00' AS hour_label,
    count(*) AS receipts_count, CAST(sum(amount) AS DOUBLE) AS revenue
FROM receipts GROUP BY 1, 2
"""

LOYALTY_SPLIT = INGESTED + """
SELECT CASE WHEN client_id IS NOT NULL THEN 'Loyalty' ELSE 'Anonymous' END AS type,
    count(*) AS receipts_count, CAST(sum(amount) AS DOUBLE) AS total_revenue
FROM receipts GROUP BY 1
"""

STORE_RANKING = INGESTED + """
SELECT terminal_id, count(*) AS receipts_count, CAST(sum(amount) AS DOUBLE) AS total_revenue,
    CAST(rank() OVER (ORDER BY sum(amount) DESC, terminal_id) AS INTEGER) AS rank
FROM receipts GROUP BY terminal_id
"""

CASHIER_STATS = INGESTED + """
SELECT cashier_name, terminal_id, count(*) AS receipts_count, CAST(sum(amount) AS DOUBLE) AS total_revenue,
    count(DISTINCT CAST(transaction_time AS DATE)) AS shifts_count
FROM receipts GROUP BY cashier_name, terminal_id
"""

CASHIER_LEADERBOARD = INGESTED + """
SELECT terminal_id, cashier_name, count(*) AS receipts_count, CAST(sum(amount) AS DOUBLE) AS total_revenue,
    count(DISTINCT CAST(transaction_time AS DATE)) AS shifts_count,
    CAST(row_number() OVER (PARTITION BY terminal_id ORDER BY sum(amount) DESC, cashier_name) AS INTEGER) AS position,
    CAST(round(sum(amount) / count(*), 0) AS BIGINT) AS avg_ticket
FROM receipts GROUP BY cashier_name, terminal_id
"""

LABEL_STORES = INGESTED + """
SELECT r.receipt_id, r.terminal_id, coalesce(s.store_name, r.terminal_id) AS store_name
FROM receipts r LEFT JOIN store_terminals s ON s.terminal_id = r.terminal_id
"""

HOURLY_TERMINAL_SALES = INGESTED + """
SELECT date_trunc('hour', transaction_time) AS window_start, terminal_id,
    count(*) AS receipts_count, CAST(sum(amount) AS DOUBLE) AS revenue
FROM receipts GROUP BY 1, 2
"""
