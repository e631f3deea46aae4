"""DuckDB reference SQL for the metrics queries and their intermediate steps."""

from tallyhouse.plans.sql import (
    COLUMNS,
    COMPLETED,
    CONVERTED,
    METRIC_AGGREGATES,
    converted,
    metrics,
)
from tallyhouse.plans.staging.sql import (
    LOAD_RATES,
    LOAD_TRANSACTIONS,
    MERGE_BATCHES_IN_ORDER,
)

_BACKFILL_DATE_FILTER = "date_update BETWEEN '2022-09-30' AND '2022-10-31'"
_MERGED = f"({MERGE_BATCHES_IN_ORDER})"
_LOADED_RATES = f"({LOAD_RATES})"

GLOBAL_METRICS = f"FROM {metrics()}"

CONVERT_TRANSACTIONS = (
    f"SELECT {COLUMNS}, currency_with_div, amount_base FROM {CONVERTED}"
)

ACCOUNT_DAY_TOTALS = f"""
    SELECT currency_code, transaction_date, account_number_from,
        sum(amount_base) AS amount_total, count(operation_id) AS cnt_transactions_per_acc
    FROM {CONVERTED} GROUP BY ALL
"""

REFRESH_METRICS_DAY = f"FROM {metrics()} WHERE date_update = '2022-10-31'"

BACKFILL_METRICS = f"FROM {metrics()} WHERE {_BACKFILL_DATE_FILTER}"

LANDING_TO_METRICS = f"FROM {metrics(f'({LOAD_TRANSACTIONS})', _LOADED_RATES)} WHERE {_BACKFILL_DATE_FILTER}"

MERGE_METRICS = f"""
    FROM (
        SELECT *, 1 AS load_no FROM {metrics()}
        UNION ALL SELECT *, 2 FROM {metrics(_MERGED, _LOADED_RATES)}
    )
    QUALIFY load_no = min(load_no) OVER (PARTITION BY date_update, currency_from)
"""

RESTATE_METRICS = f"""
    SELECT n.*, o.amount_total AS old_amount_total, o.cnt_transactions AS old_cnt_transactions,
        o.cnt_accounts_make_transactions AS old_cnt_accounts
    FROM {metrics(_MERGED)} n LEFT JOIN {metrics()} o USING (date_update, currency_from)
    WHERE EXISTS (
        FROM ({converted(_MERGED)} EXCEPT {CONVERTED}) gained
        WHERE gained.transaction_date = n.date_update AND gained.currency_code = n.currency_from
    )
"""

METRICS_CARRIED_RATES = f"""
    WITH quotes AS (
        SELECT currency_code, date_update AS rate_date, max(currency_with_div) AS rate
        FROM currencies_history WHERE currency_code_with = '430' AND currency_code <> '430'
        GROUP BY ALL
        UNION SELECT currency_code, transaction_date, 1 FROM {COMPLETED} WHERE currency_code = '430'
    )
    SELECT transaction_date AS date_update, currency_code AS currency_from, {METRIC_AGGREGATES},
        rate_date
    FROM (
        SELECT t.*, rate_date, amount * rate AS amount_base
        FROM {COMPLETED} t
        ASOF JOIN quotes q
            ON q.currency_code = t.currency_code AND t.transaction_date >= q.rate_date
    )
    GROUP BY ALL
"""

METRICS_EVERY_BASE = f"""
    WITH rated AS (
        SELECT DISTINCT t.*, base_currency,
            if(t.currency_code = base_currency, 1, currency_with_div) AS rate
        FROM {COMPLETED} t
        JOIN currencies_history r
            ON r.currency_code = t.currency_code AND r.date_update = t.transaction_date
        JOIN (SELECT DISTINCT currency_code_with AS base_currency FROM currencies_history)
            ON base_currency IN (r.currency_code, r.currency_code_with)
    )
    SELECT base_currency, transaction_date AS date_update, currency_code AS currency_from,
        {METRIC_AGGREGATES}
    FROM (SELECT *, amount * rate AS amount_base FROM rated) GROUP BY ALL
"""

METRICS_NET_OF_REVERSALS = f"""
    SELECT transaction_date AS date_update, currency_code AS currency_from,
        count(*) AS n_rows, count(*) FILTER (is_reversed) AS n_reversed,
        coalesce(sum(amount_base) FILTER (is_reversed), 0) AS amount_reversed,
        coalesce(sum(amount_base) FILTER (NOT is_reversed), 0) AS amount_net
    FROM (
        SELECT *, EXISTS (
            FROM stg_transactions r
            WHERE r.operation_id = t.operation_id AND r.status = 'reversed'
                AND r.transaction_dt >= t.transaction_dt
        ) AS is_reversed
        FROM {CONVERTED} t
    )
    GROUP BY ALL
"""

METRICS_BY_PERIOD = f"""
    SELECT period_kind, period_start, currency_code AS currency_from, {METRIC_AGGREGATES}
    FROM (
        SELECT *, unnest(['week', 'month', 'all']) AS period_kind,
            unnest([
                date_trunc('week', transaction_date), date_trunc('month', transaction_date), NULL
            ])::DATE AS period_start
        FROM {CONVERTED}
    )
    GROUP BY period_kind, period_start, ROLLUP (currency_code)
"""

METRICS_CUBE = f"""
    SELECT grouping(currency_code) = 0 AS by_currency, grouping(country) = 0 AS by_country,
        grouping(transaction_type) = 0 AS by_type, currency_code, country, transaction_type,
        {METRIC_AGGREGATES}
    FROM {CONVERTED} GROUP BY CUBE (currency_code, country, transaction_type) HAVING count(*) > 0
"""

METRICS_TRENDS = f"""
    WITH m AS {metrics()}
    SELECT m.date_update, m.currency_from, m.amount_total,
        sum(e.amount_total) FILTER (e.date_update = m.date_update - 1) AS total_day_before,
        sum(e.amount_total) FILTER (e.date_update = m.date_update - 7) AS total_week_before,
        sum(e.amount_total) FILTER (e.date_update > m.date_update - 7) AS total_7_days,
        sum(e.amount_total) FILTER (e.date_update >= date_trunc('month', m.date_update))
            AS total_month_to_date,
        m.amount_total / nullif(sum(m.amount_total) OVER (PARTITION BY m.date_update), 0)
            AS share_of_day
    FROM m JOIN m e ON e.currency_from = m.currency_from AND e.date_update <= m.date_update
    GROUP BY m.date_update, m.currency_from, m.amount_total
"""

FILTER_POSITIVE_SENDER = "FROM stg_transactions WHERE account_number_from > 0"

FILTER_COMPLETED = "FROM stg_transactions WHERE status = 'done'"

FILTER_REPORT_DAY = "FROM stg_transactions WHERE transaction_dt::DATE = '2022-10-31'"

TIMESTAMP_TO_DAY = (
    "SELECT *, transaction_dt::DATE AS transaction_date FROM stg_transactions"
)

PREVIOUS_DAY = """
    SELECT DISTINCT strftime(transaction_dt, '%Y-%m-%d') AS run_date,
        strftime(transaction_dt - INTERVAL 1 DAY, '%Y-%m-%d') AS report_date
    FROM stg_transactions WHERE transaction_dt IS NOT NULL
"""

JOIN_DAILY_RATE = f"""
    SELECT t.*, currency_code_with, currency_with_div
    FROM ({TIMESTAMP_TO_DAY}) t
    JOIN currencies_history r
        ON r.currency_code = t.currency_code AND date_update = transaction_date
"""

FILTER_BASE_QUOTE = (
    f"FROM ({JOIN_DAILY_RATE}) WHERE '430' IN (currency_code, currency_code_with)"
)

PROJECT_EFFECTIVE_RATE = """
    SELECT t.*, rate AS currency_with_div
    FROM stg_transactions t
    JOIN (
        SELECT DISTINCT currency_code, date_update,
            if(currency_code = '430', 1, currency_with_div) AS rate
        FROM currencies_history WHERE '430' IN (currency_code, currency_code_with)
    ) r ON r.currency_code = t.currency_code AND date_update = transaction_dt::DATE
"""

CONVERT_AMOUNT = f"""
    SELECT *, amount * currency_with_div AS amount_base FROM ({PROJECT_EFFECTIVE_RATE})
"""

DISTINCT_CONVERTED = f"SELECT {COLUMNS}, currency_with_div FROM {CONVERTED}"

CURRENCY_DAY_AMOUNT = (
    f"SELECT date_update, currency_from, amount_total FROM {metrics()}"
)

CURRENCY_DAY_COUNT = (
    f"SELECT date_update, currency_from, cnt_transactions FROM {metrics()}"
)

CURRENCY_DAY_AVG_PER_ACCOUNT = f"""
    SELECT date_update, currency_from, avg_transactions_per_account FROM {metrics()}
"""

CURRENCY_DAY_ACCOUNTS = f"""
    SELECT date_update, currency_from, cnt_accounts_make_transactions FROM {metrics()}
"""

# These queries produce the same metrics through different code paths.
PROJECT_METRICS_COLUMNS = GLOBAL_METRICS
SINK_CSV = GLOBAL_METRICS
