"""DuckDB reference SQL for the network queries that have a closed-form result."""

from tallyhouse.plans.sql import COMPLETED

_PAYMENTS = f"""(
    SELECT *, account_number_from AS a, account_number_to AS b
    FROM {COMPLETED} WHERE b > 0 AND a <> b
)"""

WEIGHTED_LINKS = f"""
    SELECT a AS source, b AS target, count(*) AS weight FROM {_PAYMENTS} GROUP BY ALL
"""

ACCOUNT_COMPONENTS = f"""
    WITH RECURSIVE links AS (SELECT a, b FROM {_PAYMENTS} UNION SELECT b, a FROM {_PAYMENTS}),
    lowest (account_number, component_id) USING KEY (account_number) AS (
        SELECT DISTINCT a, a FROM links
        UNION ALL
        SELECT b, min(l.component_id)
        FROM lowest l
        JOIN links ON a = l.account_number
        JOIN recurring.lowest known ON known.account_number = b
        WHERE l.component_id < known.component_id GROUP BY b
    )
    SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
"""

TRACE_REVERSED_FUNDS = f"""
    WITH RECURSIVE payments AS (
        SELECT a, b, transaction_dt AS time, EXISTS (
            FROM stg_transactions r WHERE r.operation_id = p.operation_id AND r.status = 'reversed'
        ) AS is_disputed
        FROM {_PAYMENTS} p WHERE amount > 0 AND transaction_dt IS NOT NULL
    ),
    arrivals AS (
        SELECT b AS account, time FROM payments WHERE is_disputed
        UNION
        SELECT b, p.time FROM arrivals JOIN payments p ON a = account AND p.time >= arrivals.time
    )
    SELECT b AS account_number, min(time) AS reached_at, count(*) AS n_tainted,
        count(*) FILTER (is_disputed) AS n_disputed
    FROM payments p
    WHERE is_disputed OR EXISTS (FROM arrivals WHERE account = a AND arrivals.time <= p.time)
    GROUP BY ALL
"""

PAYMENT_CYCLES = f"""
    WITH links AS (SELECT DISTINCT a, b FROM {_PAYMENTS})
    SELECT a AS account_number, count(*) FILTER (size = 2) AS n_mutual,
        count(*) FILTER (size = 3) AS n_triangles
    FROM (
        SELECT x.a, 2 AS size FROM links x JOIN links y ON y.a = x.b AND y.b = x.a
        UNION ALL
        SELECT x.a, 3 FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = y.b AND z.b = x.a
    )
    GROUP BY ALL
"""
