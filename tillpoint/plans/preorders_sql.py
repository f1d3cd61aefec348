"""Reference SQL (DuckDB dialect) for the pre-order and menu jobs."""

VALIDATED = """
WITH p AS (SELECT DISTINCT ON (order_id) * FROM preorder_payloads ORDER BY order_id),
ev AS (SELECT DISTINCT ON (event_id) * FROM bot_events ORDER BY event_id),
known AS (
    SELECT member_id FROM guests
    UNION SELECT member_id FROM ev WHERE action = 'register' AND phone IS NOT NULL
),
bad AS (
    SELECT DISTINCT order_id FROM (SELECT order_id, unnest(items) AS it FROM p)
    WHERE it.menu_item_id IS NULL OR it.menu_item_id NOT IN (SELECT menu_item_id FROM menu_catalog)
),
checked AS (
    SELECT p.*, CASE WHEN p.member_id IS NULL THEN 'missing_member'
                     WHEN p.member_id NOT IN (SELECT member_id FROM known) THEN 'unknown_member'
                     WHEN p.order_id IN (SELECT order_id FROM bad) THEN 'unknown_menu_item' END AS reason
    FROM p
),
orders AS (
    SELECT order_id, member_id, terminal_id, 'new' AS status, coalesce(total_amount, 0) AS total_amount,
        false AS is_notified, created_at
    FROM checked WHERE reason IS NULL
),
lines AS (
    SELECT order_id, CAST(pos AS INTEGER) AS line_no, it.menu_item_id AS menu_item_id,
        coalesce(it.quantity, 1) AS quantity, coalesce(it.modifiers, MAP {}) AS modifiers
    FROM (SELECT order_id, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM checked WHERE reason IS NULL)
)"""

INGEST_PREORDERS = VALIDATED + "\nSELECT * FROM orders"
PREORDER_LINES = VALIDATED + "\nSELECT * FROM lines"
PREORDER_REJECTS = VALIDATED + "\nSELECT order_id, member_id, reason FROM checked WHERE reason IS NOT NULL"

ORDER_STATUS = VALIDATED + """
SELECT o.order_id, CASE WHEN EXISTS (
    SELECT 1 FROM ev e WHERE e.action = 'order_status' AND e.order_id = o.order_id
  ) THEN (
    SELECT e.argument FROM ev e WHERE e.action = 'order_status' AND e.order_id = o.order_id
    ORDER BY e.event_time DESC, e.event_id DESC LIMIT 1) ELSE 'new' END AS status
FROM orders o
"""

_SHIFT_AT = """
    coalesce(
        (SELECT s.terminal_id FROM ev s WHERE s.action = 'shift' AND s.member_id = m.member_id {cond}
         ORDER BY s.event_time DESC, s.event_id DESC LIMIT 1),
        CASE WHEN NOT EXISTS (SELECT 1 FROM ev s WHERE s.action = 'shift' AND s.member_id = m.member_id {cond})
             THEN m.active_terminal_id END)"""

ACTIVE_SHIFTS = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM bot_events ORDER BY event_id),
m AS (
    SELECT member_id, active_terminal_id FROM guests
    UNION SELECT DISTINCT member_id, NULL FROM ev WHERE action = 'shift' AND member_id NOT IN (SELECT member_id FROM guests)
),
t AS (SELECT m.member_id, """ + _SHIFT_AT.format(cond="") + """ AS terminal_id FROM m)
SELECT member_id, terminal_id FROM t WHERE terminal_id IS NOT NULL
"""

ROUTE_ORDERS = VALIDATED + """,
m AS (
    SELECT member_id, active_terminal_id FROM guests
    UNION SELECT DISTINCT member_id, NULL FROM ev WHERE action = 'shift' AND member_id NOT IN (SELECT member_id FROM guests)
),
shift_at AS (
    SELECT o.order_id, o.terminal_id AS order_terminal, m.member_id,
        """ + _SHIFT_AT.format(cond="AND s.event_time <= o.created_at") + """ AS shift_terminal
    FROM orders o, m
),
rec AS (SELECT order_id, member_id FROM shift_at WHERE shift_terminal = order_terminal)
SELECT o.order_id, r.member_id AS recipient_id, r.member_id IS NULL AS is_fallback
FROM orders o LEFT JOIN rec r USING (order_id)
"""

ORDER_TICKETS = VALIDATED + """,
texts AS (
    SELECT l.order_id, l.line_no,
        mc.name || CASE WHEN cardinality(l.modifiers) > 0
            THEN ' (' || array_to_string(list_transform(list_sort(map_entries(l.modifiers)), lambda e: e.value), ', ') || ')'
            ELSE '' END || ' x' || l.quantity AS text
    FROM lines l LEFT JOIN menu_catalog mc USING (menu_item_id)
)
SELECT o.order_id, coalesce(s.store_name, o.terminal_id) AS store_name, o.member_id, o.total_amount,
    coalesce((SELECT list(t.text ORDER BY t.line_no) FROM texts t WHERE t.order_id = o.order_id), []) AS lines
FROM orders o LEFT JOIN store_terminals s ON s.terminal_id = o.terminal_id
"""

_LAST = VALIDATED + """,
latest AS (
    SELECT member_id, order_id, terminal_id FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY created_at DESC, order_id DESC) AS rn FROM orders
    ) WHERE rn = 1
)"""

LAST_ORDERS = _LAST + """
SELECT la.member_id, la.order_id, la.terminal_id,
    coalesce((SELECT list(row(l.menu_item_id, l.quantity, l.modifiers) ORDER BY l.line_no)
              FROM lines l WHERE l.order_id = la.order_id), []) AS items
FROM latest la
"""

REPRICE_LAST_ORDERS = _LAST + """,
items AS (
    SELECT la.member_id, l.line_no, l.menu_item_id, l.quantity,
        split_part(l.modifiers['Size'], ' ', 1) AS size
    FROM latest la JOIN lines l ON l.order_id = la.order_id
),
priced AS (
    SELECT i.*, CASE WHEN mc.prices[i.size] > 0 THEN mc.prices[i.size] ELSE list_min(map_values(mc.prices)) END AS unit_price
    FROM items i JOIN menu_catalog mc USING (menu_item_id)
    WHERE mc.is_available
)
SELECT member_id, line_no, menu_item_id, CASE WHEN size = '' THEN NULL ELSE size END AS size, quantity,
    CAST(unit_price AS DECIMAL(18,2)) AS unit_price, CAST(unit_price * quantity AS DECIMAL(18,2)) AS line_total
FROM priced
"""

CONFORM_MENU_ITEMS = """
SELECT menu_item_id, name, coalesce(description, '') AS description, prices,
    coalesce(nullif(category, ''), 'Other') AS category, coalesce(allowed_modifiers, []) AS allowed_modifiers,
    coalesce(is_available, true) AS is_available
FROM menu_catalog
WHERE name IS NOT NULL AND name <> '' AND prices IS NOT NULL AND cardinality(prices) > 0
"""

MENU_BY_CATEGORY = """
SELECT coalesce(nullif(category, ''), 'Other') AS category,
    list(row(menu_item_id, name) ORDER BY menu_item_id) AS items
FROM menu_catalog WHERE is_available GROUP BY 1
"""

MENU_PRICES = """
SELECT menu_item_id, e.key AS size, e.value AS price, list_min(map_values(prices)) AS min_price
FROM (SELECT *, unnest(map_entries(prices)) AS e FROM menu_catalog WHERE is_available)
"""

DEFAULT_OPTIONS = """
WITH opts AS (SELECT DISTINCT * FROM modifier_options),
free AS (
    SELECT group_id, title, name FROM (
        SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY position, option_id) AS rn FROM opts WHERE price = 0
    ) WHERE rn = 1
),
items AS (SELECT menu_item_id, prices, coalesce(allowed_modifiers, []) AS groups FROM menu_catalog WHERE is_available),
chosen AS (
    SELECT i.menu_item_id, f.title, f.name
    FROM (SELECT DISTINCT menu_item_id, unnest(groups) AS group_id FROM items) i JOIN free f USING (group_id)
)
SELECT i.menu_item_id, list_min(map_keys(i.prices)) AS default_size,
    coalesce((SELECT map_from_entries(list(struct_pack(k := c.title, v := c.name))) FROM chosen c WHERE c.menu_item_id = i.menu_item_id), MAP {}) AS choices
FROM items i
"""

_PRICED = VALIDATED + """,
opts AS (SELECT title, name, arg_min(price, position) AS surcharge FROM (SELECT DISTINCT * FROM modifier_options) GROUP BY title, name),
sized AS (
    SELECT l.*, split_part(l.modifiers['Size'], ' ', 1) AS size_key, l.modifiers['Size'] IS NOT NULL AS has_size
    FROM lines l
),
priced AS (
    SELECT s.order_id, s.line_no, CASE WHEN s.has_size THEN s.size_key END AS size,
        CAST(coalesce(mc.prices[s.size_key], 0) + coalesce((
            SELECT sum(o.surcharge) FROM (SELECT unnest(map_entries(s.modifiers)) AS e) x
            JOIN opts o ON o.title = x.e.key AND o.name = x.e.value WHERE x.e.key <> 'Size'), 0) AS DECIMAL(18,2)) AS unit_price,
        s.quantity
    FROM sized s LEFT JOIN menu_catalog mc USING (menu_item_id)
)"""

PRICE_CART_LINES = _PRICED + """
SELECT order_id, line_no, size, unit_price, CAST(unit_price * quantity AS DECIMAL(18,2)) AS line_price FROM priced
"""

CART_TOTALS = _PRICED + """
SELECT o.order_id, CAST(count(p.line_no) AS INTEGER) AS lines,
    CAST(coalesce(sum(p.unit_price * p.quantity), 0) AS DECIMAL(18,2)) AS total_amount,
    o.total_amount AS declared_total,
    CAST(coalesce(sum(p.unit_price * p.quantity), 0) AS DECIMAL(18,2)) = o.total_amount AS matches
FROM orders o LEFT JOIN priced p USING (order_id)
GROUP BY o.order_id, o.total_amount
"""
