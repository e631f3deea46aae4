"""DuckDB SQL fragments shared by the ``sql`` modules.

The reference SQL reads each dataset table through a view of the same name. It favors simplicity
over scalability so that it serves as an independent check of the Spark plans.
"""

KEY = (
    "operation_id, account_number_from, account_number_to, currency_code, country, status, "
    "transaction_type, transaction_dt"
)
COLUMNS = (
    "operation_id, account_number_from, account_number_to, currency_code, country, status, "
    "transaction_type, amount, transaction_dt"
)

# Aggregate expressions for the four metrics. The input must have an ``amount_base`` column.
METRIC_AGGREGATES = """
    sum(amount_base) AS amount_total,
    count(operation_id) AS cnt_transactions,
    count(operation_id) / count(DISTINCT account_number_from) AS avg_transactions_per_account,
    count(DISTINCT account_number_from) AS cnt_accounts_make_transactions
"""


def key_join_condition(left: str, right: str, operator: str = "=") -> str:
    return " AND ".join(
        f"{left}.{name} {operator} {right}.{name}" for name in KEY.split(", ")
    )


def completed(transactions: str = "stg_transactions") -> str:
    return f"""(
        SELECT DISTINCT {COLUMNS}, transaction_dt::DATE AS transaction_date
        FROM {transactions} WHERE status = 'done' AND account_number_from > 0
    )"""


def converted(
    transactions: str = "stg_transactions", rates: str = "currencies_history"
) -> str:
    return f"""(
        SELECT *, amount * currency_with_div AS amount_base
        FROM (
            SELECT DISTINCT t.*,
                if(t.currency_code = '430', 1, r.currency_with_div) AS currency_with_div
            FROM {completed(transactions)} t
            JOIN {rates} r
                ON r.currency_code = t.currency_code AND r.date_update = t.transaction_date
            WHERE '430' IN (r.currency_code, r.currency_code_with)
        )
    )"""


def metrics(
    transactions: str = "stg_transactions", rates: str = "currencies_history"
) -> str:
    return f"""(
        SELECT transaction_date AS date_update, currency_code AS currency_from, {METRIC_AGGREGATES}
        FROM {converted(transactions, rates)} GROUP BY ALL
    )"""


def events(transactions: str = "stg_transactions") -> str:
    return f"""(
        SELECT DISTINCT operation_id, transaction_dt, status,
            list_position(['queued', 'processing', 'blocked', 'done', 'reversed'], status) AS rank
        FROM {transactions}
        WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL AND rank IS NOT NULL
    )"""


COMPLETED = completed()
CONVERTED = converted()

QUOTED_DAYS = """(
    SELECT DISTINCT currency_code, date_update AS transaction_date
    FROM currencies_history WHERE '430' IN (currency_code, currency_code_with)
)"""
