"""DuckDB reference SQL for the account queries."""

from tallyhouse.plans.sql import COLUMNS, COMPLETED

_HAS_REQUIRED_FIELDS = (
    "transaction_dt IS NOT NULL AND currency_code IS NOT NULL AND amount IS NOT NULL"
)
_PAYMENT_MATCH_KEY = "account_number_from, account_number_to, currency_code, amount"

TOP_SENDERS = f"""
    SELECT transaction_date, currency_code,
        row_number() OVER (market ORDER BY sum(amount) DESC, account_number_from)::INTEGER
            AS sender_rank,
        account_number_from, sum(amount)::BIGINT AS amount_sum, count(*) AS n_rows,
        sum(amount) / nullif(sum(sum(amount)) OVER market, 0) AS amount_share
    FROM {COMPLETED} WHERE {_HAS_REQUIRED_FIELDS}
    GROUP BY transaction_date, currency_code, account_number_from
    WINDOW market AS (PARTITION BY transaction_date, currency_code)
    QUALIFY sender_rank <= 10
"""

ACCOUNT_RUNNING_FLOWS = f"""
    WITH payments AS (SELECT DISTINCT * FROM stg_transactions WHERE status = 'done' AND {_HAS_REQUIRED_FIELDS})
    SELECT account_number, currency_code, transaction_dt::DATE AS transaction_date,
        sum(received)::BIGINT AS paid_in, sum(sent)::BIGINT AS paid_out,
        sum(sum(received - sent)) OVER (
            PARTITION BY account_number, currency_code ORDER BY transaction_date
        )::BIGINT AS running_net
    FROM (
        SELECT *, account_number_to AS account_number, amount AS received, 0 AS sent FROM payments
        UNION ALL SELECT *, account_number_from, 0, amount FROM payments
    )
    WHERE account_number > 0 GROUP BY account_number, currency_code, transaction_date
"""

BILATERAL_NETTING = f"""
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, currency_code,
        least(account_number_from, account_number_to) AS account_low,
        greatest(account_number_from, account_number_to) AS account_high,
        sum(if(account_number_from < account_number_to, amount, 0))::BIGINT AS low_to_high,
        sum(if(account_number_from > account_number_to, amount, 0))::BIGINT AS high_to_low,
        sum(if(account_number_from < account_number_to, amount, -amount))::BIGINT AS net_amount,
        count(*) AS n_rows
    FROM {COMPLETED}
    WHERE {_HAS_REQUIRED_FIELDS} AND account_number_to > 0 AND account_number_to <> account_number_from
    GROUP BY ALL
"""

ROLLING_ACTIVE_ACCOUNTS = f"""
    WITH visits AS (
        SELECT DISTINCT currency_code, transaction_date AS day, account_number_from AS sender
        FROM {COMPLETED}
    )
    SELECT d.currency_code, d.day AS transaction_date,
        count(DISTINCT sender) FILTER (v.day = d.day) AS active_1_day,
        count(DISTINCT sender) FILTER (v.day > d.day - 7) AS active_7_days,
        count(DISTINCT sender) FILTER (v.day > d.day - 28) AS active_28_days,
        count(DISTINCT sender) - count(DISTINCT sender) FILTER (v.day < d.day) AS new_accounts,
        count(DISTINCT sender) AS accounts_to_date
    FROM (SELECT DISTINCT currency_code, day FROM visits) d
    JOIN visits v ON v.currency_code = d.currency_code AND v.day <= d.day
    GROUP BY d.currency_code, d.day
"""

RETENTION_COHORTS = f"""
    WITH weeks AS (
        SELECT *, min(week) OVER (PARTITION BY sender) AS cohort_week
        FROM (
            SELECT DISTINCT account_number_from AS sender,
                date_trunc('week', transaction_date)::DATE AS week
            FROM {COMPLETED} WHERE transaction_dt IS NOT NULL
        )
    ),
    grid AS (
        SELECT cohort_week, cohort_size,
            unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7))::INTEGER
                AS weeks_since
        FROM (SELECT cohort_week, count(DISTINCT sender) AS cohort_size FROM weeks GROUP BY ALL)
    )
    SELECT g.cohort_week, weeks_since, cohort_size, count(sender) AS n_active,
        count(sender) / cohort_size AS retention
    FROM grid g
    LEFT JOIN weeks w ON w.cohort_week = g.cohort_week AND w.week = g.cohort_week + 7 * weeks_since
    GROUP BY g.cohort_week, weeks_since, cohort_size
"""

DOUBLE_CHARGES = f"""
    SELECT *, lag(operation_id) OVER alike AS previous_operation_id,
        lag(transaction_dt) OVER alike AS previous_dt
    FROM (
        SELECT operation_id, {_PAYMENT_MATCH_KEY}, min(transaction_dt) AS transaction_dt
        FROM {COMPLETED}
        WHERE {_HAS_REQUIRED_FIELDS} AND operation_id IS NOT NULL AND account_number_to IS NOT NULL
        GROUP BY ALL
    )
    WINDOW alike AS (PARTITION BY {_PAYMENT_MATCH_KEY} ORDER BY transaction_dt, operation_id)
    QUALIFY transaction_dt <= previous_dt + INTERVAL 60 SECONDS
"""

SENDER_VELOCITY = f"""
    SELECT account_number_from, count(*) AS n_rows, max(velocity) AS peak_velocity,
        first(transaction_dt ORDER BY velocity DESC, transaction_dt) AS peak_at
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY account_number_from ORDER BY epoch_us(transaction_dt)
            RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
        ) AS velocity
        FROM {COMPLETED} WHERE transaction_dt IS NOT NULL
    )
    GROUP BY ALL
"""

AMOUNT_OUTLIERS = f"""
    SELECT {COLUMNS}, median_amount,
        median(abs(amount - median_amount)) OVER wallet AS median_deviation
    FROM (
        SELECT *,
            median(amount) OVER (PARTITION BY account_number_from, currency_code) AS median_amount
        FROM {COMPLETED} WHERE currency_code IS NOT NULL AND amount IS NOT NULL
    )
    WINDOW wallet AS (PARTITION BY account_number_from, currency_code)
    QUALIFY count(*) OVER wallet >= 10 AND median_deviation > 0
        AND abs(amount - median_amount) > 10 * median_deviation
"""

RECURRING_PAYMENTS = f"""
    SELECT {_PAYMENT_MATCH_KEY}, count(*) AS n_days, min(day) AS first_date, max(day) AS last_date,
        quantile_disc(gap, 0.5)::INTEGER AS period_days,
        max(day) + quantile_disc(gap, 0.5)::INTEGER AS next_date
    FROM (
        SELECT *, day - lag(day) OVER (PARTITION BY {_PAYMENT_MATCH_KEY} ORDER BY day) AS gap
        FROM (
            SELECT DISTINCT {_PAYMENT_MATCH_KEY}, transaction_date AS day
            FROM {COMPLETED} WHERE {_HAS_REQUIRED_FIELDS} AND account_number_to IS NOT NULL
        )
    )
    GROUP BY ALL HAVING n_days >= 4 AND max(gap) - min(gap) <= 3
"""
