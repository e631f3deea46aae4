"""DuckDB reference SQL for the model queries, excluding their prediction columns."""

from tallyhouse.plans.sql import COMPLETED

FORECAST_FACTS = f"""
    SELECT currency_code, forecast_date,
        count(*) FILTER (forecast_date - transaction_date IN (7, 14, 21, 28)) / 4 AS baseline_count,
        count(*) FILTER (forecast_date = transaction_date) AS actual_count
    FROM (SELECT *, DATE '2022-10-31' + unnest(range(7))::INTEGER AS forecast_date FROM {COMPLETED})
    WHERE currency_code IS NOT NULL
    GROUP BY currency_code, forecast_date HAVING min(transaction_date) < '2022-10-31'
"""

BLOCKING_FACTS = """
    SELECT DISTINCT * FROM stg_transactions
    WHERE status IN ('done', 'blocked') AND account_number_from > 0
        AND transaction_dt >= '2022-10-24'
"""

CHURN_FACTS = f"""
    SELECT account_number_from, count(*) FILTER (days_ago > 0) AS n_rows,
        min(days_ago) FILTER (days_ago > 0)::INTEGER AS days_idle,
        count(*) FILTER (transaction_date BETWEEN '2022-10-24' AND '2022-11-06') = 0 AS churned
    FROM (SELECT *, DATE '2022-10-24' - transaction_date AS days_ago FROM {COMPLETED})
    GROUP BY ALL HAVING n_rows > 0
"""

SEGMENT_FACTS = f"""
    SELECT account_number_from, ln(count(*)) AS log_rows,
        count(*) FILTER (transaction_type = 'card_payment') / count(*) AS card_share,
        count(*) FILTER (transaction_type = 'transfer') / count(*) AS transfer_share,
        count(*) FILTER (transaction_type = 'cash_withdrawal') / count(*) AS cash_share
    FROM {COMPLETED} GROUP BY ALL
"""
