"""Reference SQL (DuckDB dialect) for the receipt ingest jobs.

Each statement restates a job's result set-wise over the raw input tables,
registered as views under their table names; tests compare the Spark jobs with
these. ``INGESTED`` is a shared prefix defining ``receipts`` (R) and
``receipt_lines`` (L) with window functions rather than aggregation.
"""

# Unicode White_Space, the characters stripped from the ends of item names.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

DELIVERIES = rf"""
deliveries AS (
    SELECT DISTINCT ON (page_id, page_pos)
        page_id, page_pos, fetched_at, id AS receipt_id, info, positions,
        coalesce(nullif(info.date_time, ''), created_at) AS raw_time
    FROM receipt_feed
    ORDER BY page_id, page_pos
),
timed AS (
    SELECT *,
        regexp_replace(replace(split_part(raw_time, '.', 1), 'Z', ''), '\+[0-9]{{2}}:[0-9]{{2}}$', '') AS cut
    FROM deliveries
),
parsed AS (
    SELECT page_id, page_pos, fetched_at, receipt_id, raw_time, positions,
        CASE WHEN regexp_full_match(cut, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(cut, '%Y-%m-%dT%H:%M:%S') END AS transaction_time,
        CAST(coalesce(info.sum, 0) * 0.01 AS DECIMAL(18,2)) AS amount,
        coalesce(info.device_serial_number, 'Unknown') AS terminal_id,
        coalesce(info.cashier_info.position_and_surname, 'Unknown') AS cashier_name,
        info.customer_info.external_id AS client_id
    FROM timed
),
valid AS (
    SELECT * FROM parsed WHERE receipt_id IS NOT NULL AND transaction_time IS NOT NULL
)"""

INGESTED = rf"""
WITH {DELIVERIES},
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY receipt_id ORDER BY page_id, page_pos) AS first_rank,
        row_number() OVER (PARTITION BY receipt_id ORDER BY page_id DESC, page_pos DESC) AS last_rank
    FROM valid
),
receipts AS (
    SELECT receipt_id, transaction_time, amount, terminal_id, cashier_name, client_id
    FROM ranked WHERE first_rank = 1
),
exploded AS (
    SELECT receipt_id, generate_subscripts(positions, 1) AS line_no, unnest(positions) AS p
    FROM ranked WHERE last_rank = 1
),
receipt_lines AS (
    SELECT receipt_id, CAST(line_no AS INTEGER) AS line_no,
        coalesce(regexp_replace(p.name, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g'), 'Unknown item') AS item_name,
        CAST(coalesce(p.quantity, 0) AS DECIMAL(18,2)) AS quantity,
        CAST(CAST(coalesce(p.final_price, 0) * 0.01 AS DECIMAL(18,4)) AS DECIMAL(18,2)) AS price,
        CAST(coalesce(p.quantity, 0) * CAST(coalesce(p.final_price, 0) * 0.01 AS DECIMAL(18,4)) AS DECIMAL(18,2)) AS total
    FROM exploded
)"""

INGEST_RECEIPTS = INGESTED + "\nSELECT * FROM receipts"

INGEST_RECEIPT_LINES = INGESTED + "\nSELECT * FROM receipt_lines"

RECEIPT_REJECTS = rf"""
WITH {DELIVERIES}
SELECT page_id, page_pos, receipt_id,
    CASE WHEN receipt_id IS NULL THEN 'missing_id' ELSE 'invalid_time' END AS reason,
    raw_time
FROM parsed
WHERE receipt_id IS NULL OR transaction_time IS NULL
"""

PARSE_RECEIPT_DELIVERIES = rf"""
WITH {DELIVERIES}
SELECT page_id, page_pos, fetched_at, receipt_id, transaction_time, amount, terminal_id,
    cashier_name, client_id, CAST(coalesce(len(positions), 0) AS INTEGER) AS line_count
FROM valid
"""

INCREMENTAL_WINDOW = INGESTED + r"""
SELECT coalesce(max(transaction_time) + INTERVAL 1 SECOND,
                TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY) AS window_begin,
       TIMESTAMP '2026-07-01 00:00:00' + INTERVAL 3 HOUR AS window_end
FROM receipts
"""

AUDIT_RECEIPT_FEED = INGESTED + r""",
line_totals AS (SELECT receipt_id, sum(total) AS line_total FROM receipt_lines GROUP BY receipt_id),
delivered AS (
    SELECT receipt_id, count(DISTINCT (page_id, page_pos)) AS times, count(DISTINCT amount) AS amounts,
        CAST(arg_min(fetched_at, (page_id, page_pos)) AS DATE) AS fetched_date
    FROM valid GROUP BY receipt_id
)
SELECT terminal_id, CAST(transaction_time AS DATE) AS sale_date, count(*) AS receipts_count,
    CAST(sum(amount) AS DECIMAL(18,2)) AS header_revenue,
    CAST(sum(coalesce(line_total, 0)) AS DECIMAL(18,2)) AS line_revenue,
    count(*) FILTER (amount <> coalesce(line_total, 0)) AS mismatched_receipts,
    count(*) FILTER (times > 1) AS redelivered_receipts,
    count(*) FILTER (amounts > 1) AS changed_receipts,
    count(*) FILTER (fetched_date > CAST(transaction_time AS DATE)) AS late_receipts
FROM receipts JOIN delivered USING (receipt_id) LEFT JOIN line_totals USING (receipt_id)
GROUP BY terminal_id, sale_date
"""
