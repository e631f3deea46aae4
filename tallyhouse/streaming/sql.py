"""DuckDB reference SQL for the final results of the streaming queries."""

from tallyhouse.plans.sql import COLUMNS, completed, converted, events, metrics
from tallyhouse.plans.staging.sql import LOAD_RATES, PARSED_TRANSACTIONS, inserted

_EVENTS = events("transaction_batches")
_NUMBERED_ROWS = (
    f"(FROM {PARSED_TRANSACTIONS} WHERE reason IS NULL AND batch_no IS NOT NULL)"
)

INGEST_NEW_FILES = f"FROM {inserted(_NUMBERED_ROWS)}"

KEEP_WAREHOUSE_CURRENT = f"""
    WITH staged AS (SELECT 0 AS batch_no, * FROM stg_transactions UNION ALL ({INGEST_NEW_FILES})),
    rates AS ({LOAD_RATES}),
    by_payments AS (
        SELECT transaction_dt::DATE AS date_update, currency_code AS currency_from,
            'transactions_batch_' || nullif(max(first_batch), 0) || '.csv' AS batch_file
        FROM (SELECT {COLUMNS}, min(batch_no) AS first_batch FROM staged GROUP BY ALL)
        WHERE status = 'done' AND account_number_from > 0 GROUP BY ALL
    ),
    by_quotes AS (
        SELECT DISTINCT transaction_date AS date_update, currency_code AS currency_from,
            'currencies_history.csv' AS rates_file
        FROM (FROM {converted("staged", "rates")} EXCEPT FROM {converted("staged")})
    )
    SELECT m.*, coalesce(rates_file, batch_file) AS last_changed_by
    FROM {metrics("staged", "rates")} m
    LEFT JOIN by_payments USING (date_update, currency_from)
    LEFT JOIN by_quotes USING (date_update, currency_from)
"""

STREAM_DAILY_METRICS = f"FROM {metrics('transaction_batches')}"

STREAM_DEDUP_TRANSACTIONS = f"SELECT DISTINCT {COLUMNS} FROM transaction_batches"

STREAM_BLOCKED_SHARE = f"""
    SELECT time_bucket(INTERVAL 15 MINUTES, transaction_dt) - to_minutes(earlier) AS window_start,
        currency_code,
        count(*) FILTER (status = 'done') AS n_done,
        count(*) FILTER (status = 'blocked') AS n_blocked,
        count(*) FILTER (status = 'blocked') / count(*) AS blocked_share
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ({STREAM_DEDUP_TRANSACTIONS}))
    WHERE status IN ('done', 'blocked') AND transaction_dt IS NOT NULL GROUP BY ALL
"""

STREAM_OPERATION_STATE = f"""
    SELECT operation_id, last(status ORDER BY transaction_dt, rank) AS current_status,
        max(transaction_dt) AS status_dt, min(transaction_dt) AS first_dt,
        bool_or(status = 'blocked') AS was_blocked
    FROM {_EVENTS} GROUP BY ALL
"""

STREAM_SETTLEMENT_TIMEOUTS = f"""
    SELECT q.operation_id, q.transaction_dt AS queued_at,
        coalesce(first(o.status ORDER BY o.transaction_dt, o.status DESC), 'timed_out') AS outcome,
        min(o.transaction_dt) AS outcome_at
    FROM {_EVENTS} q
    LEFT JOIN (FROM {_EVENTS} WHERE status IN ('done', 'blocked')) o
        ON o.operation_id = q.operation_id
        AND o.transaction_dt BETWEEN q.transaction_dt AND q.transaction_dt + INTERVAL 1 HOUR
    WHERE q.status = 'queued' GROUP BY ALL
"""

STREAM_SENDER_SESSIONS = f"""
    SELECT account_number_from, min(transaction_dt) AS session_start,
        max(transaction_dt) AS session_end, count(*) AS n_rows
    FROM (
        SELECT *, count(*) FILTER (transaction_dt > previous + INTERVAL 30 MINUTES)
            OVER (PARTITION BY account_number_from ORDER BY transaction_dt) AS session_no
        FROM (
            SELECT *, lag(transaction_dt)
                OVER (PARTITION BY account_number_from ORDER BY transaction_dt) AS previous
            FROM {completed("transaction_batches")} WHERE transaction_dt IS NOT NULL
        )
    )
    GROUP BY account_number_from, session_no
"""
