"""DuckDB reference queries for `accounts`."""

from tickloom.plans.shared_sql import (
    ACCOUNT_LINKS_CTES,
    OPENINGS_CTES,
    UNMARKED_CTES,
    abs_diff_seconds,
)

ACCOUNT_PAIRS_REPORT = f"WITH {ACCOUNT_LINKS_CTES} FROM links"

BUCKET_PAIR_COUNTS = f"WITH {ACCOUNT_LINKS_CTES} FROM episodes"

ACCOUNT_PAIR_EVIDENCE = f"""WITH {ACCOUNT_LINKS_CTES}
SELECT login1, login2, count(*) AS episodes, count(DISTINCT symbol) AS symbols,
    sum(pair_count)::BIGINT AS total_pairs, max(pair_count) AS max_pairs,
    min(time_bucket) AS first_bucket, max(time_bucket) AS last_bucket,
    first(symbol ORDER BY in_symbol DESC, symbol) AS top_symbol
FROM (SELECT *, count(*) OVER (PARTITION BY login1, login2, symbol) AS in_symbol FROM episodes)
GROUP BY ALL"""

ACCOUNT_PAIR_EXCLUSIVITY = f"""WITH {ACCOUNT_LINKS_CTES},
active AS (
    SELECT DISTINCT login, symbol, time_bucket FROM openings
    WHERE symbol IS NOT NULL AND open_time IS NOT NULL AND action IS NOT NULL)
SELECT *, episodes / (SELECT count(*) FROM active WHERE login = login1) AS share1,
    episodes / (SELECT count(*) FROM active WHERE login = login2) AS share2
FROM (SELECT login1, login2, count(*) AS episodes FROM episodes GROUP BY ALL)"""

ACCOUNT_PAIRS_ANY_WINDOW = f"""WITH {OPENINGS_CTES},
starts AS (
    SELECT symbol, start, unnest([time_bucket, time_bucket + INTERVAL 30 SECOND]) AS time_bucket
    FROM (SELECT DISTINCT symbol, open_time AS start, time_bucket FROM openings)),
inside AS (
    SELECT symbol, start, login, action FROM starts JOIN openings USING (symbol, time_bucket)
    WHERE open_time >= start AND open_time < start + INTERVAL 30 SECOND)
SELECT login1, login2, max(pairs) AS max_pairs FROM (
    SELECT a.login AS login1, b.login AS login2, symbol, start, count(*) AS pairs
    FROM inside a JOIN inside b USING (symbol, start)
    WHERE a.login < b.login AND a.action <> b.action GROUP BY ALL)
WHERE pairs > 10 GROUP BY ALL"""

SAME_SIDE_ACCOUNT_PAIRS = f"""WITH {OPENINGS_CTES}
SELECT login1, login2, count(*) AS episodes, sum(pairs)::BIGINT AS total_pairs,
    count(DISTINCT time_bucket::DATE) AS active_days
FROM (SELECT a.login AS login1, b.login AS login2, time_bucket, symbol, count(*) AS pairs
    FROM openings a JOIN openings b USING (time_bucket, symbol, action)
    WHERE a.login < b.login AND action IN (0, 1) GROUP BY ALL)
WHERE pairs > 10 GROUP BY ALL"""

MIRRORED_ROUND_TRIPS = f"""WITH {UNMARKED_CTES},
held AS (FROM trades WHERE cmd IN (0, 1) AND close_time >= open_time)
SELECT a.login AS login1, b.login AS login2, count(*) AS mirrored_pairs,
    count(DISTINCT a.ticket) AS trades1, count(DISTINCT b.ticket) AS trades2
FROM held a JOIN held b USING (symbol)
WHERE a.login < b.login AND a.cmd <> b.cmd AND {abs_diff_seconds("a.open_time", "b.open_time")} <= 30
    AND {abs_diff_seconds("a.close_time", "b.close_time")} <= 30
GROUP BY ALL HAVING mirrored_pairs > 10"""

BUSIEST_BUCKETS = f"""WITH {OPENINGS_CTES},
crowds AS (
    SELECT symbol, time_bucket, count(*) AS openings, count(DISTINCT login) AS accounts
    FROM openings WHERE login IS NOT NULL AND action IS NOT NULL GROUP BY ALL),
opposed AS (
    SELECT symbol, time_bucket, count(*) AS opposite_pairs
    FROM openings a JOIN openings b USING (symbol, time_bucket)
    WHERE a.login < b.login AND a.action <> b.action GROUP BY ALL)
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY opposite_pairs DESC, time_bucket))::INT
        AS bucket_rank,
    time_bucket, openings, accounts, opposite_pairs
FROM crowds JOIN opposed USING (symbol, time_bucket) QUALIFY bucket_rank <= 10"""

# Exact set of qualifying pairs. `similar_accounts` is approximate and may miss a few of them.
ALL_SIMILAR_PAIRS = f"""WITH {OPENINGS_CTES},
footprints AS (
    SELECT *, count(*) OVER (PARTITION BY login) AS size FROM (
        SELECT DISTINCT login, symbol, action, time_bucket FROM openings
        WHERE action IN (0, 1) AND symbol IS NOT NULL AND open_time IS NOT NULL))
SELECT a.login AS login1, b.login AS login2, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM footprints a JOIN footprints b USING (symbol, action, time_bucket)
WHERE a.login < b.login GROUP BY a.login, b.login, a.size, b.size
HAVING shared >= 5 AND jaccard >= 0.5"""

_GRAPH = f"""RECURSIVE {ACCOUNT_LINKS_CTES},
arcs AS MATERIALIZED (
    SELECT login1 AS login, login2 AS partner FROM links
    UNION ALL SELECT login2, login1 FROM links),
nodes AS MATERIALIZED (SELECT login, count(*) AS partners FROM arcs GROUP BY ALL)"""

_WALKS = f"""{_GRAPH},
walks(start, login, parity) AS (
    SELECT login, login, 0 FROM nodes
    UNION SELECT start, partner, 1 - parity FROM walks JOIN arcs USING (login)),
ring_of AS (SELECT login, min(start) AS ring_id FROM walks GROUP BY ALL)"""

ACCOUNT_RINGS = f"""WITH {_WALKS}
SELECT login, ring_id, count(*) OVER ring AS ring_size,
    (sum(partners) OVER ring // 2)::BIGINT AS ring_links
FROM ring_of JOIN nodes USING (login) WINDOW ring AS (PARTITION BY ring_id)"""

RING_SIDES = f"""WITH {_WALKS}
SELECT login, ring_id, count(*) = 1 AS two_camps, if(count(*) = 1, min(parity), NULL) AS camp
FROM ring_of JOIN walks USING (login) WHERE start = ring_id GROUP BY ALL"""

ACCOUNT_INFLUENCE = f"""WITH {_GRAPH},
scores(iteration, login, score) AS (
    SELECT 0, login, 1 / (SELECT count(*) FROM nodes) FROM nodes
    UNION ALL
    SELECT iteration + 1, partner,
        0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score / partners)
    FROM scores JOIN nodes USING (login) JOIN arcs USING (login)
    WHERE iteration < 20 GROUP BY iteration, partner)
SELECT login, partners, score FROM scores JOIN nodes USING (login) WHERE iteration = 20"""

# k-core decomposition: repeatedly remove logins with degree below k; increase k when there are none.
ACCOUNT_CORE_NUMBERS = f"""WITH {_GRAPH},
cores(k, login, partner) AS (
    SELECT 1::BIGINT, login, partner FROM arcs
    UNION ALL
    SELECT * FROM (
        SELECT greatest(k, min(weakest) OVER ()) AS next_k, login, partner FROM (
            SELECT *, least(count(*) OVER (PARTITION BY login),
                count(*) OVER (PARTITION BY partner)) AS weakest
            FROM cores)
        QUALIFY weakest > k))
SELECT login, partners, max(k)::INT AS core_number
FROM cores JOIN nodes USING (login) GROUP BY ALL"""

ACCOUNT_TRIANGLES = f"""WITH {_GRAPH},
trios AS (
    SELECT login, count(*) AS found FROM arcs a JOIN arcs b USING (login)
    JOIN links ON login1 = a.partner AND login2 = b.partner GROUP BY ALL)
SELECT login, partners, coalesce(found, 0) AS triangles,
    triangles / nullif(partners * (partners - 1) / 2, 0) AS clustering
FROM nodes LEFT JOIN trios USING (login)"""

HOPS_FROM_MARKED_ACCOUNTS = f"""WITH {_GRAPH},
origins AS (
    SELECT login FROM (
        SELECT login, ticket FROM mt4_trades SEMI JOIN excluded4 USING (ticket)
        UNION ALL SELECT DISTINCT login, positionid
        FROM mt5_deals SEMI JOIN excluded5 USING (positionid))
    GROUP BY login HAVING count(*) >= 10),
walks(login, hops, origin) AS (
    SELECT login, 0, login FROM origins
    UNION ALL
    SELECT partner, hops + 1, min(origin) FROM walks JOIN arcs USING (login)
    WHERE hops < (SELECT count(*) FROM nodes) GROUP BY partner, hops)
SELECT login, min(hops) AS hops, first(origin ORDER BY hops, origin) AS nearest_origin
FROM nodes LEFT JOIN walks USING (login) GROUP BY login"""

ACCOUNT_PAIR_PROFIT_TRANSFER = f"""WITH {ACCOUNT_LINKS_CTES},
parties AS (SELECT *, unnest([login1, login2]) AS login FROM episodes),
own4 AS (
    FROM parties JOIN (FROM openings WHERE platform = 'MT4') USING (time_bucket, symbol, login)),
own5 AS (
    FROM parties JOIN (
        SELECT *, time_bucket(INTERVAL 30 SECOND, time) AS time_bucket FROM deals WHERE entry = 0)
    USING (time_bucket, symbol, login)),
amounts AS (
    SELECT login1, login2, login, volume, profit_cents
    FROM own4 JOIN mt4_ledger ON ticket = trade_id
    UNION ALL SELECT login1, login2, login, volume, 0 FROM own5 JOIN mt5_ledger USING (deal)
    UNION ALL SELECT login1, login2, login, 0, profit_cents
    FROM (SELECT DISTINCT login1, login2, login, positionid FROM own5)
    JOIN mt5_deals USING (login, positionid) JOIN mt5_ledger USING (deal) WHERE action IN (0, 1))
SELECT login1, login2, episodes,
    coalesce(sum(volume) FILTER (login = login1), 0)::BIGINT AS volume1,
    coalesce(sum(volume) FILTER (login = login2), 0)::BIGINT AS volume2,
    coalesce(sum(profit_cents) FILTER (login = login1), 0)::BIGINT AS profit1_cents,
    coalesce(sum(profit_cents) FILTER (login = login2), 0)::BIGINT AS profit2_cents,
    greatest(0, least(profit1_cents, -profit2_cents), least(profit2_cents, -profit1_cents))
        AS transferred_cents,
    CASE WHEN transferred_cents > 0 THEN if(profit1_cents > 0, login1, login2) END AS receiver
FROM (SELECT login1, login2, count(*) AS episodes FROM episodes GROUP BY ALL)
LEFT JOIN amounts USING (login1, login2) GROUP BY login1, login2, episodes"""

RING_PROFIT_FLOWS = f"""WITH transfers AS MATERIALIZED ({ACCOUNT_PAIR_PROFIT_TRANSFER}),
members AS MATERIALIZED ({ACCOUNT_RINGS}),
received AS (SELECT receiver AS login, sum(transferred_cents) AS cents FROM transfers GROUP BY ALL),
paid AS (
    SELECT if(receiver = login1, login2, login1) AS login, sum(transferred_cents) AS cents
    FROM transfers GROUP BY ALL),
netted AS (
    SELECT login, ring_id, ring_size, coalesce(received.cents, 0)::BIGINT AS received_cents,
        coalesce(paid.cents, 0)::BIGINT AS paid_cents, received_cents - paid_cents AS net_cents
    FROM members LEFT JOIN received USING (login) LEFT JOIN paid USING (login))
SELECT *, greatest(net_cents, 0)
    / nullif(sum(greatest(net_cents, 0)) OVER (PARTITION BY ring_id), 0) AS gain_share
FROM netted"""
