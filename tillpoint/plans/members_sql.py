"""Reference SQL (DuckDB dialect) for the member, visit, reward and feedback jobs.

These restate the jobs with window functions, correlated subqueries and a
recursive simulation of redemptions, where the jobs use aggregations, tail
joins and running sums.
"""

from tillpoint.plans.receipts_sql import INGESTED

_CLEAN = "replace(replace({0}, '+', ''), ' ', '')"

EVENTS = """
ev AS (SELECT DISTINCT ON (event_id) * FROM bot_events ORDER BY event_id),
regs AS (SELECT * FROM ev WHERE action = 'register' AND phone IS NOT NULL),
firstreg AS (
    SELECT member_id, event_id AS reg_id, event_time AS reg_time FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY event_time, event_id) AS rn FROM regs
    ) WHERE rn = 1
)"""

INVENTORY = """
inv AS (
    SELECT member_id, reward, count FROM (
        SELECT member_id, unnest(map_keys(inventory)) AS reward, unnest(map_values(inventory)) AS count,
            generate_subscripts(map_keys(inventory), 1) AS pos
        FROM guests
    ) QUALIFY row_number() OVER (PARTITION BY member_id, reward ORDER BY pos DESC) = 1
)"""

GUESTS = """
g AS (
    SELECT member_id, username, phone, client_id, referrer_id,
        CAST(try_strptime(last_visit, '%d.%m.%Y') AS DATE) AS last_visit,
        coalesce(role, 'client') AS role, coalesce(loyalty_level, 1) AS loyalty_level,
        coalesce(visits_count, 0) AS visits_count, coalesce(is_card_migrated, false) AS is_card_migrated,
        active_terminal_id, inventory
    FROM guests
)"""

REFERRALS = EVENTS + """,
newc AS (SELECT * FROM firstreg WHERE member_id NOT IN (SELECT member_id FROM guests)),
clicks AS (
    SELECT member_id, event_time, event_id, TRY_CAST(argument AS BIGINT) AS ref
    FROM ev WHERE action = 'referral_click' AND regexp_full_match(argument, '[0-9]+')
),
cand AS (
    SELECT n.member_id, n.reg_id, n.reg_time, c.ref,
        row_number() OVER (PARTITION BY n.member_id ORDER BY c.event_time DESC, c.event_id DESC) AS rn
    FROM newc n JOIN clicks c ON c.member_id = n.member_id
     AND (c.event_time < n.reg_time OR (c.event_time = n.reg_time AND c.event_id < n.reg_id))
     AND c.ref IS NOT NULL AND c.ref <> n.member_id
),
referred AS (SELECT member_id, reg_id, reg_time, ref FROM cand WHERE rn = 1),
credits AS (
    SELECT reg_id AS event_id, 'newcomer' AS role, member_id, ref AS referrer_id,
        'Friend gift' AS reward, 1 AS count, reg_time
    FROM referred
    UNION ALL
    SELECT r.reg_id, 'referrer', r.ref, r.ref, 'Friend gift', 1, r.reg_time FROM referred r
    WHERE r.ref IN (SELECT member_id FROM guests)
       OR EXISTS (SELECT 1 FROM firstreg f WHERE f.member_id = r.ref
                  AND (f.reg_time < r.reg_time OR (f.reg_time = r.reg_time AND f.reg_id < r.reg_id)))
)"""

RESOLVED = REFERRALS + f""",
dir AS (
    SELECT {_CLEAN.format('phone')} AS cp, client_id,
        row_number() OVER (PARTITION BY {_CLEAN.format('phone')} ORDER BY created_at, client_id) AS rn
    FROM pos_customers WHERE phone IS NOT NULL
),
res AS (
    SELECT r.event_id, r.event_time, r.member_id, r.username, r.first_name,
        {_CLEAN.format('r.phone')} AS cleaned_phone,
        coalesce(d.client_id, 'new-' || sha256({_CLEAN.format('r.phone')})) AS client_id,
        d.client_id IS NULL AS is_new
    FROM regs r LEFT JOIN dir d ON d.cp = {_CLEAN.format('r.phone')} AND d.rn = 1
)"""

_SUFFIX = """CASE WHEN length({0}) > 10 THEN right({0}, 10) ELSE {0} END"""
_CANON = """CASE WHEN length(regexp_replace({0}, '[^0-9]', '', 'g')) = 11
                   AND starts_with(regexp_replace({0}, '[^0-9]', '', 'g'), '8')
              THEN '7' || substr(regexp_replace({0}, '[^0-9]', '', 'g'), 2)
              ELSE regexp_replace({0}, '[^0-9]', '', 'g') END"""

CONFORM_GUESTS = "WITH " + GUESTS + "," + INVENTORY + """
SELECT member_id, username, phone, client_id, referrer_id, last_visit, role, loyalty_level, visits_count,
    is_card_migrated, active_terminal_id,
    coalesce((SELECT map_from_entries(list(struct_pack(k := inv.reward, v := inv.count)))
              FROM inv WHERE inv.member_id = g.member_id), MAP {}) AS inventory
FROM g
"""

NORMALIZE_PHONES = f"""
SELECT member_id, phone, {_CLEAN.format('phone')} AS stored, {_CANON.format('phone')} AS canonical,
    {_SUFFIX.format(_CANON.format('phone'))} AS suffix
FROM guests
"""

MATCH_MEMBERS_BY_PHONE = f"""
WITH lk AS (SELECT client_id, {_SUFFIX.format(_CANON.format('phone'))} AS s FROM pos_customers),
st AS (SELECT member_id, {_CLEAN.format('phone')} AS stored FROM guests)
SELECT lk.client_id,
    (SELECT min(st.member_id) FROM st WHERE lk.s <> '' AND ends_with(st.stored, lk.s)) AS member_id
FROM lk
"""

RESOLVE_POS_CLIENTS = "WITH " + RESOLVED + """
SELECT event_id, member_id, cleaned_phone, client_id, is_new FROM res
"""

REFERRAL_CREDITS = "WITH " + REFERRALS + """
SELECT event_id, role, member_id, referrer_id, reward, count FROM credits
"""

REGISTERED = RESOLVED + "," + GUESTS + """,
firsts AS (
    SELECT member_id, username, first_name FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY event_time, event_id) AS rn FROM res
    ) WHERE rn = 1
),
lasts AS (
    SELECT member_id, cleaned_phone, client_id FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY event_time DESC, event_id DESC) AS rn FROM res
    ) WHERE rn = 1
),
registered AS (
    SELECT g.member_id, g.username,
        CASE WHEN l.member_id IS NOT NULL THEN l.cleaned_phone ELSE g.phone END AS phone,
        CASE WHEN l.member_id IS NOT NULL THEN l.client_id ELSE g.client_id END AS client_id,
        g.referrer_id, g.role, g.loyalty_level, g.visits_count, g.is_card_migrated, false AS is_new_member
    FROM g LEFT JOIN lasts l USING (member_id)
    UNION ALL
    SELECT f.member_id, coalesce(f.username, f.first_name), l.cleaned_phone, l.client_id,
        (SELECT c.referrer_id FROM credits c WHERE c.role = 'newcomer' AND c.member_id = f.member_id),
        'client', 1, 0, false, true
    FROM firsts f JOIN lasts l USING (member_id)
    WHERE f.member_id NOT IN (SELECT member_id FROM guests)
)"""

REGISTER_MEMBERS = "WITH " + REGISTERED + "\nSELECT * FROM registered"

MEMBER_ELIGIBILITY = "WITH " + GUESTS + """
SELECT member_id, role IN ('admin', 'barista') AS is_staff,
    visits_count >= 1 OR role IN ('admin', 'barista') AS can_preorder,
    NOT is_card_migrated AND referrer_id IS NULL AS can_migrate
FROM g
"""

LOYALTY_CARDS = """
WITH lv AS (SELECT DISTINCT loyalty_level, level_name, is_top FROM loyalty_perks),
eff AS (
    SELECT gu.member_id,
        CASE WHEN gu.loyalty_level IN (SELECT loyalty_level FROM lv) THEN gu.loyalty_level ELSE 1 END AS lvl,
        coalesce(gu.visits_count, 0) % 10 AS c
    FROM guests gu
),
nxt AS (SELECT *, CASE WHEN c < 4 THEN 4 WHEN c < 7 THEN 7 ELSE 10 END AS cp FROM eff)
SELECT n.member_id, n.lvl AS loyalty_level, lv.level_name, n.cp - n.c AS visits_to_next, n.cp AS next_checkpoint,
    CASE WHEN lv.is_top THEN NULL ELSE
        (SELECT max(p.reward) FROM loyalty_perks p WHERE p.loyalty_level = n.lvl AND p.checkpoint = n.cp) END AS next_reward
FROM nxt n JOIN lv ON lv.loyalty_level = n.lvl
"""

MIGRATE_CARDS = "WITH " + EVENTS + "," + GUESTS + """,
mig AS (
    SELECT m.*, row_number() OVER (PARTITION BY m.member_id ORDER BY m.event_time, m.event_id) AS rn
    FROM ev m JOIN g ON g.member_id = m.member_id
    WHERE m.action = 'migrate' AND m.loyalty_level BETWEEN 1 AND 6
      AND regexp_full_match(m.argument, '[0-9]+')
      AND NOT g.is_card_migrated AND g.referrer_id IS NULL
)
SELECT member_id, event_id, loyalty_level, TRY_CAST(argument AS INTEGER) AS visits_count, true AS is_card_migrated
FROM mig WHERE rn = 1
"""

VISITS = INGESTED + """,
matched AS (
    SELECT gu.member_id, r.receipt_id, r.transaction_time, coalesce(gu.visits_count, 0) AS opening
    FROM receipts r JOIN guests gu ON gu.client_id = r.client_id
    WHERE r.client_id IS NOT NULL AND r.client_id <> ''
),
visits AS (
    SELECT member_id, receipt_id, transaction_time,
        CAST(opening + row_number() OVER (PARTITION BY member_id ORDER BY transaction_time, receipt_id) AS INTEGER) AS visit_no
    FROM matched
),
primaries AS (
    SELECT min(member_id) AS member_id FROM guests
    WHERE client_id IS NOT NULL AND client_id <> '' GROUP BY client_id
),
tasks AS (
    SELECT member_id, receipt_id, 'visit' AS task_type, transaction_time AS scheduled_time, false AS is_sent
    FROM visits WHERE member_id IN (SELECT member_id FROM primaries)
    UNION ALL
    SELECT member_id, receipt_id, 'feedback', transaction_time + INTERVAL 15 MINUTE, false
    FROM visits WHERE member_id IN (SELECT member_id FROM primaries) AND (visit_no = 1 OR visit_no % 5 = 0)
),
due AS (
    SELECT * FROM tasks
    WHERE NOT is_sent AND scheduled_time <= TIMESTAMP '2026-07-01 00:00:00'
      AND task_type IN ('visit', 'feedback') AND member_id IN (SELECT member_id FROM guests)
),
drained AS (
    SELECT member_id, CAST(count(*) FILTER (WHERE task_type = 'visit') AS INTEGER) AS new_visits,
        coalesce(list(receipt_id ORDER BY scheduled_time, receipt_id) FILTER (WHERE task_type = 'feedback'), []) AS feedback_receipts
    FROM due GROUP BY member_id
),
accrued AS (
    SELECT gu.member_id,
        CAST(coalesce(gu.visits_count, 0) + count(m.receipt_id) AS INTEGER) AS visits_count,
        coalesce(CAST(max(m.transaction_time) AS DATE), CAST(try_strptime(gu.last_visit, '%d.%m.%Y') AS DATE)) AS last_visit,
        CAST(count(m.receipt_id) AS INTEGER) AS new_visits
    FROM guests gu LEFT JOIN matched m ON m.member_id = gu.member_id
    GROUP BY gu.member_id, gu.visits_count, gu.last_visit
),
lv AS (SELECT DISTINCT loyalty_level, is_top FROM loyalty_perks),
perk_level AS (
    SELECT gu.member_id,
        CASE WHEN lv.loyalty_level IS NULL OR lv.is_top THEN 1 ELSE lv.loyalty_level END AS lvl
    FROM guests gu LEFT JOIN lv ON lv.loyalty_level = coalesce(gu.loyalty_level, 1)
),
grants AS (
    SELECT d.member_id, CAST(v.v AS INTEGER) AS visit_no,
        CAST(CASE WHEN v.v % 10 = 0 THEN 10 ELSE v.v % 10 END AS INTEGER) AS checkpoint
    FROM drained d JOIN accrued a USING (member_id),
        LATERAL (SELECT unnest(generate_series(greatest(1, a.visits_count - d.new_visits + 1), a.visits_count)) AS v) v
    WHERE d.new_visits > 0 AND v.v % 10 IN (4, 7, 0)
),
granted AS (
    SELECT gr.member_id, gr.visit_no, gr.checkpoint,
        (SELECT max(p.reward) FROM loyalty_perks p WHERE p.loyalty_level = pl.lvl AND p.checkpoint = gr.checkpoint) AS reward
    FROM grants gr JOIN perk_level pl USING (member_id)
)"""

NUMBER_VISITS = VISITS + "\nSELECT * FROM visits"
SCHEDULE_TASKS = VISITS + "\nSELECT * FROM tasks"
DRAIN_DUE_TASKS = VISITS + "\nSELECT * FROM drained"
ACCRUE_MEMBER_VISITS = VISITS + "\nSELECT * FROM accrued"
GRANT_REWARDS = VISITS + "\nSELECT * FROM granted"

CREDIT_INVENTORY = (
    "WITH "
    + REGISTERED
    + ","
    + VISITS.lstrip()[len("WITH ") :]
    + ","
    + INVENTORY
    + """,
opening AS (SELECT member_id, reward, count FROM inv),
added AS (
    SELECT member_id, reward, coalesce(count, 0) AS count FROM opening
    UNION ALL SELECT member_id, reward, 1 FROM granted WHERE reward IS NOT NULL
    UNION ALL SELECT member_id, reward, count FROM credits
)
SELECT member_id, reward, CAST(sum(count) AS INTEGER) AS count FROM added
WHERE member_id IN (SELECT member_id FROM registered)
GROUP BY member_id, reward
"""
)

AVAILABLE_REWARDS = "WITH " + INVENTORY + """
SELECT member_id, reward, count FROM inv WHERE count > 0
"""

REDEEM_REWARDS = "WITH RECURSIVE " + REFERRALS + "," + INVENTORY + """,
reqs AS (SELECT event_id, event_time, member_id, argument AS reward FROM ev WHERE action = 'redeem'),
keys AS (SELECT DISTINCT member_id, reward FROM reqs),
opening AS (
    SELECT k.member_id, k.reward, coalesce(max(e.count), 0) AS bal
    FROM keys k LEFT JOIN inv e ON e.member_id = k.member_id AND e.reward IS NOT DISTINCT FROM k.reward
    GROUP BY k.member_id, k.reward
),
steps AS (
    SELECT member_id, reward, event_time, event_id, -1 AS delta, true AS is_request FROM reqs
    UNION ALL
    SELECT c.member_id, c.reward, c.reg_time, c.event_id, c.count, false
    FROM credits c JOIN keys k ON k.member_id = c.member_id AND k.reward = c.reward
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY member_id, reward ORDER BY event_time, event_id, is_request) AS i FROM steps
),
sim(member_id, reward, i, bal, event_id, is_request, accepted) AS (
    SELECT member_id, reward, 0, bal, NULL::BIGINT, false, false FROM opening
    UNION ALL
    SELECT s.member_id, s.reward, o.i,
        CASE WHEN o.is_request THEN (CASE WHEN s.bal > 0 THEN s.bal - 1 ELSE 0 END) ELSE s.bal + o.delta END,
        o.event_id, o.is_request, o.is_request AND s.bal > 0
    FROM sim s JOIN ordered o ON o.member_id = s.member_id AND o.reward IS NOT DISTINCT FROM s.reward AND o.i = s.i + 1
)
SELECT event_id, member_id, reward, accepted, CAST(bal AS INTEGER) AS balance_after FROM sim WHERE is_request
"""

RECORD_FEEDBACK = "WITH " + EVENTS + """,
rates AS (SELECT * FROM ev WHERE action = 'rate' AND rating IS NOT NULL),
notes AS (SELECT * FROM ev WHERE action = 'comment')
SELECT r.event_id AS feedback_id, r.receipt_id, r.member_id, r.rating,
    (SELECT c.argument FROM notes c
     WHERE c.receipt_id = r.receipt_id AND c.member_id = r.member_id
       AND (c.event_time > r.event_time OR (c.event_time = r.event_time AND c.event_id > r.event_id))
     ORDER BY c.event_time DESC, c.event_id DESC LIMIT 1) AS comment,
    r.event_time AS created_at
FROM rates r
"""

LOW_RATING_ALERTS = INGESTED + "," + EVENTS + """,
rates AS (SELECT * FROM ev WHERE action = 'rate' AND rating IS NOT NULL),
notes AS (SELECT * FROM ev WHERE action = 'comment'),
rated AS (
    SELECT c.event_id, c.receipt_id, c.member_id, c.argument AS comment,
        (SELECT r.rating FROM rates r
         WHERE r.receipt_id = c.receipt_id AND r.member_id = c.member_id
           AND (r.event_time < c.event_time OR (r.event_time = c.event_time AND r.event_id < c.event_id))
         ORDER BY r.event_time DESC, r.event_id DESC LIMIT 1) AS rating
    FROM notes c
)
SELECT a.event_id, a.receipt_id, a.member_id, a.rating, a.comment,
    CASE WHEN r.receipt_id IS NULL THEN 'Unknown' ELSE coalesce(s.store_name, r.terminal_id) END AS store_name,
    coalesce(r.cashier_name, 'Unknown') AS cashier_name,
    coalesce((SELECT list(l.item_name || ' (x' || CAST(trunc(l.quantity) AS BIGINT) || ')' ORDER BY l.line_no)
              FROM receipt_lines l WHERE l.receipt_id = a.receipt_id), []) AS lines
FROM rated a
LEFT JOIN receipts r ON r.receipt_id = a.receipt_id
LEFT JOIN store_terminals s ON s.terminal_id = r.terminal_id
WHERE a.rating BETWEEN 1 AND 3
"""

UNIFY_CUSTOMERS = f"""
WITH RECURSIVE registered_members AS ({REGISTER_MEMBERS}),
records AS (
    SELECT 'member:' || member_id AS record, client_id, phone FROM registered_members
    UNION ALL SELECT 'client:' || client_id, client_id, phone FROM pos_customers
),
suffixes AS (SELECT record, client_id, {_SUFFIX.format(_CANON.format("phone"))} AS suffix FROM records),
keys AS (
    SELECT record, 'c' || client_id AS shared FROM suffixes WHERE client_id <> ''
    UNION SELECT record, 'p' || suffix FROM suffixes WHERE length(suffix) = 10
),
links AS (SELECT DISTINCT a.record AS one, b.record AS other FROM keys a JOIN keys b USING (shared)),
reached AS (
    SELECT record AS start, record FROM records
    UNION SELECT start, other FROM reached JOIN links ON reached.record = links.one
),
persons AS (SELECT start AS record, min(record) AS person FROM reached GROUP BY start)
SELECT record, person,
    count(*) FILTER (record LIKE 'member:%') OVER (PARTITION BY person) AS members,
    count(*) FILTER (record LIKE 'client:%') OVER (PARTITION BY person) AS clients
FROM persons
"""

REFERRAL_RESULTS = f"""
WITH registered_members AS ({REGISTER_MEMBERS}),
stored_receipts AS ({INGESTED} SELECT * FROM receipts),
gifts AS ({REFERRAL_CREDITS}),
clicks AS (
    SELECT DISTINCT TRY_CAST(argument AS BIGINT) AS referrer_id, member_id FROM bot_events
    WHERE action = 'referral_click' AND regexp_full_match(argument, '[0-9]+') AND TRY_CAST(argument AS BIGINT) <> member_id
),
referrers AS (
    SELECT referrer_id FROM clicks UNION SELECT referrer_id FROM registered_members WHERE referrer_id IS NOT NULL
)
SELECT referrer_id,
    (SELECT count(*) FROM clicks c WHERE c.referrer_id = r.referrer_id) AS clicked_members,
    (SELECT count(*) FROM registered_members m WHERE m.referrer_id = r.referrer_id) AS referred_members,
    (SELECT count(*) FROM registered_members m WHERE m.referrer_id = r.referrer_id AND m.client_id <> ''
        AND m.client_id IN (SELECT client_id FROM stored_receipts WHERE client_id IS NOT NULL)) AS buyers,
    coalesce(revenue, 0) AS revenue,
    (SELECT count(*) FROM gifts g WHERE g.referrer_id = r.referrer_id) AS gifts
FROM referrers r LEFT JOIN (
    SELECT referrer_id, sum(amount) AS revenue
    FROM (SELECT DISTINCT referrer_id, client_id FROM registered_members WHERE client_id <> '') JOIN stored_receipts USING (client_id)
    GROUP BY referrer_id
) USING (referrer_id)
"""
