"""Reference SQL (DuckDB dialect) for the product analytics jobs.

Basket pairs and cross-sell are restated as self-joins of distinct receipt
items, where the jobs expand sorted per-receipt name arrays.
"""

from tillpoint.plans.receipts_sql import INGESTED

_RULED = """
rules AS (SELECT priority, category, unnest(keywords) AS keyword FROM category_rules),
names AS (SELECT DISTINCT item_name FROM receipt_lines),
named AS (
    SELECT n.item_name,
        coalesce(arg_min(r.category, r.priority), 'other') AS category,
        min(r.priority) AS priority
    FROM names n LEFT JOIN rules r ON contains(lower(n.item_name), r.keyword)
    GROUP BY n.item_name
)"""

ITEM_REVENUE = INGESTED + """
SELECT item_name, CAST(sum(total) AS DECIMAL(18,2)) AS revenue FROM receipt_lines GROUP BY item_name
"""

CATEGORIZE_ITEMS = INGESTED + "," + _RULED + """
SELECT item_name, category FROM named
"""

CATEGORY_REVENUE = INGESTED + "," + _RULED + """
SELECT n.category, min(n.priority) AS priority, CAST(sum(l.total) AS DOUBLE) AS revenue
FROM receipt_lines l JOIN named n USING (item_name)
GROUP BY n.category HAVING sum(l.total) > 0
"""

ABC_CURVE = INGESTED + """,
per_item AS (SELECT item_name, sum(total) AS revenue FROM receipt_lines GROUP BY item_name),
curve AS (
    SELECT item_name, revenue,
        row_number() OVER (ORDER BY revenue DESC, item_name) AS rank,
        sum(revenue) OVER (ORDER BY revenue DESC, item_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
        sum(revenue) OVER () AS total
    FROM per_item
)
SELECT item_name AS item, CAST(revenue AS DOUBLE) AS revenue, CAST(rank AS INTEGER) AS rank,
    round(running * 100 / total, 1) AS cum_percent
FROM curve WHERE rank <= 50 AND total <> 0
"""

BASKET_PAIRS = INGESTED + """,
items AS (SELECT DISTINCT receipt_id, item_name FROM receipt_lines),
pairs AS (
    SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS frequency
    FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.item_name < b.item_name
    GROUP BY 1, 2
)
SELECT item_a, item_b, frequency, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (ORDER BY frequency DESC, item_a, item_b) AS rank FROM pairs
) WHERE rank <= 15
"""

CROSS_SELL = INGESTED + """,
items AS (SELECT DISTINCT receipt_id, item_name FROM receipt_lines),
counted AS (
    SELECT x.item_name AS item, count(DISTINCT x.receipt_id) AS frequency
    FROM items x JOIN items m
      ON m.receipt_id = x.receipt_id AND m.item_name <> x.item_name AND m.item_name ILIKE '%latte%'
    GROUP BY x.item_name
)
SELECT item, frequency, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (ORDER BY frequency DESC, item) AS rank FROM counted
) WHERE rank <= 5
"""
