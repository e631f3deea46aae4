"""DuckDB reference SQL for the exact results used to validate the estimates."""

_COMPLETED_PAYMENTS = (
    "(FROM stg_transactions WHERE status = 'done' AND account_number_from > 0)"
)

EXACT_ACTIVE_ACCOUNTS = f"""
    SELECT period_kind, period_start, currency_code, count(DISTINCT account_number_from) AS accounts
    FROM (
        SELECT *, unnest(['day', 'week', 'month', 'all']) AS period_kind,
            unnest([day, date_trunc('week', day), date_trunc('month', day), NULL])::DATE
                AS period_start
        FROM (SELECT *, transaction_dt::DATE AS day FROM {_COMPLETED_PAYMENTS})
        WHERE day IS NOT NULL AND currency_code IS NOT NULL
    )
    GROUP BY period_kind, period_start, ROLLUP (currency_code)
"""

EXACT_CURRENCY_OVERLAP = f"""
    WITH currencies AS (
        SELECT currency_code AS code, list(DISTINCT account_number_from) AS senders
        FROM {_COMPLETED_PAYMENTS} GROUP BY ALL
    )
    SELECT a.code AS currency_a, b.code AS currency_b,
        len(list_distinct(a.senders || b.senders)) AS n_either,
        len(list_intersect(a.senders, b.senders)) AS n_both
    FROM currencies a JOIN currencies b ON a.code < b.code
"""

SORTED_AMOUNTS = f"""
    SELECT currency_code, transaction_type, list(amount ORDER BY amount) AS amounts
    FROM {_COMPLETED_PAYMENTS} WHERE amount IS NOT NULL GROUP BY ALL
"""

ROWS_PER_ACCOUNT = """
    SELECT account_side, account_number, count(*) AS n_rows,
        sum(count(*)) OVER (PARTITION BY account_side)::BIGINT AS n_total
    FROM stg_transactions
    UNPIVOT (
        account_number FOR account_side IN (
            account_number_from AS sender, account_number_to AS receiver
        )
    )
    GROUP BY account_side, account_number
"""

SAMPLED_POPULATION = f"""
    SELECT DISTINCT * FROM {_COMPLETED_PAYMENTS}
    WHERE transaction_dt IS NOT NULL AND currency_code IS NOT NULL ORDER BY transaction_dt
"""
