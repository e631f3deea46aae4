"""DuckDB reference SQL for the operation queries."""

from tallyhouse.plans.sql import events

_EVENT_ORDER_WINDOW = (
    "WINDOW in_order AS (PARTITION BY operation_id ORDER BY transaction_dt, rank)"
)


def _spans(opening_statuses: str, closing_statuses: str) -> str:
    return f"""(
        SELECT opened_at, (
            SELECT min(transaction_dt) FROM stg_transactions c
            WHERE c.operation_id = o.operation_id AND status IN ({closing_statuses})
                AND transaction_dt >= opened_at
        ) AS closed_at
        FROM (
            SELECT operation_id, min(transaction_dt) AS opened_at
            FROM {events()} WHERE status IN ({opening_statuses}) GROUP BY ALL
        ) o
    )"""


OPERATION_STATUS_HISTORY = f"""
    SELECT operation_id, row_number() OVER in_order AS step_no, status,
        transaction_dt AS valid_from, lead(transaction_dt) OVER in_order AS valid_to,
        valid_to IS NULL AS is_current
    FROM {events()} {_EVENT_ORDER_WINDOW}
"""

STATUS_TRANSITIONS = f"""
    SELECT from_status, to_status, count(*) AS n_events,
        count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share_of_status,
        avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
    FROM (
        SELECT status AS from_status, lead(status) OVER in_order AS to_status,
            (epoch_us(lead(transaction_dt) OVER in_order) - epoch_us(transaction_dt)) / 1e6
                AS seconds
        FROM {events()} {_EVENT_ORDER_WINDOW}
    )
    GROUP BY from_status, to_status
"""

SETTLEMENT_TIMES = f"""
    SELECT queued_date, n_queued, n_settled,
        sorted[(n_settled * 50 + 99) // 100] AS p50_micros,
        sorted[(n_settled * 95 + 99) // 100] AS p95_micros,
        sorted[(n_settled * 99 + 99) // 100] AS p99_micros,
        sorted[n_settled] AS max_micros
    FROM (
        SELECT opened_at::DATE AS queued_date, count(*) AS n_queued, count(closed_at) AS n_settled,
            list_sort(list(epoch_us(closed_at) - epoch_us(opened_at)), 'ASC', 'NULLS LAST')
                AS sorted
        FROM {_spans("'queued'", "'done'")} GROUP BY ALL
    )
"""

OPEN_OPERATIONS_BACKLOG = f"""
    WITH spans AS {_spans("'queued', 'processing'", "'done', 'blocked', 'reversed'")},
    calendar AS (
        SELECT unnest(generate_series(
            min(opened_at)::DATE, max(greatest(opened_at, closed_at))::DATE, INTERVAL 1 DAY
        ))::DATE AS report_date
        FROM spans
    )
    SELECT report_date,
        count(*) FILTER (opened_at::DATE = report_date) AS n_opened,
        count(*) FILTER (closed_at::DATE = report_date) AS n_closed,
        count(*) FILTER (closed_at IS NULL OR closed_at::DATE > report_date) AS n_open,
        min(opened_at) FILTER (closed_at IS NULL OR closed_at::DATE > report_date) AS oldest_open_at
    FROM calendar JOIN spans ON opened_at::DATE <= report_date
    GROUP BY report_date
"""
