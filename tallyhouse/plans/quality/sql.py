"""DuckDB reference SQL for the data quality queries."""

from tallyhouse.plans.sql import COLUMNS, KEY, QUOTED_DAYS, key_join_condition

AUDIT_TRANSACTION_KEYS = f"""
    SELECT {KEY}, count(*) AS n_rows, count(DISTINCT [amount]) AS n_amounts,
        min(amount) AS min_amount, max(amount) AS max_amount,
        ({key_join_condition("t", "t")}) IS NULL AS has_null_key
    FROM stg_transactions t GROUP BY {KEY} HAVING n_rows > 1
"""

LATE_ARRIVALS = """
    SELECT batch_no,
        if(transaction_dt IS NULL, NULL, greatest(frontier - transaction_dt::DATE, 0))::INTEGER
            AS days_late,
        count(*) AS n_rows,
        count(*) FILTER (status = 'done' AND account_number_from > 0) AS n_completed
    FROM (
        SELECT *, (
            SELECT max(transaction_dt)::DATE
            FROM transaction_batches e WHERE e.batch_no < b.batch_no
        ) AS frontier
        FROM transaction_batches b
    )
    GROUP BY ALL
"""

PROFILE_TRANSACTIONS = " UNION ALL ".join(f"""
    SELECT transaction_date, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
        max(n_alike) AS top_count,
        max(length({column}::VARCHAR)) FILTER (typeof({column}) = 'VARCHAR')::INTEGER AS max_length
    FROM (
        SELECT {column}, transaction_dt::DATE AS transaction_date,
            count({column}) OVER (PARTITION BY transaction_date, {column}) AS n_alike
        FROM stg_transactions
    )
    GROUP BY transaction_date
    """ for column in COLUMNS.split(", "))

RECONCILE_METRICS_INPUTS = f"""
    SELECT transaction_date, currency_code, count(*) AS n_staged,
        count(*) FILTER (fate = 'repeated') AS n_repeated,
        count(*) FILTER (fate = 'not done') AS n_not_done,
        count(*) FILTER (fate = 'bad sender') AS n_bad_sender,
        count(*) FILTER (fate = 'no rate') AS n_no_rate,
        count(*) FILTER (fate = 'counted') AS n_counted
    FROM (
        SELECT t.transaction_dt::DATE AS transaction_date, t.currency_code,
            CASE
                WHEN copy_no > 1 THEN 'repeated'
                WHEN status IS DISTINCT FROM 'done' THEN 'not done'
                WHEN coalesce(account_number_from, 0) <= 0 THEN 'bad sender'
                WHEN q.currency_code IS NULL THEN 'no rate'
                ELSE 'counted'
            END AS fate
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {COLUMNS}) AS copy_no FROM stg_transactions
        ) t
        LEFT JOIN {QUOTED_DAYS} q
            ON q.currency_code = t.currency_code AND q.transaction_date = t.transaction_dt::DATE
    )
    GROUP BY ALL
"""

AUDIT_SPELLINGS = r"""
    SELECT *, first_value(spelling) OVER alike AS usual_spelling,
        first_value(n_rows) OVER alike AS n_usual_rows
    FROM (
        SELECT column_name, spelling, count(*) AS n_rows
        FROM stg_transactions
        UNPIVOT (spelling FOR column_name IN (currency_code, country, status, transaction_type))
        GROUP BY ALL
    )
    WINDOW alike AS (
        PARTITION BY column_name, regexp_replace(
            translate(strip_accents(lower(spelling)), ' _', ''), '^0*(\d+)(\.0+)?$', '\1'
        )
        ORDER BY n_rows DESC, spelling DESC
    )
    QUALIFY spelling <> usual_spelling
"""

AUDIT_OPERATION_CONFLICTS = f"""
    SELECT operation_id, count(*) AS n_rows,
        count(DISTINCT account_number_from) > 1 AS senders_differ,
        count(DISTINCT account_number_to) > 1 AS receivers_differ,
        count(DISTINCT amount) > 1 AS amounts_differ,
        count(DISTINCT ({COLUMNS})) FILTER (status = 'done') > 1 AS done_twice
    FROM stg_transactions WHERE operation_id IS NOT NULL GROUP BY operation_id
    HAVING senders_differ OR receivers_differ OR amounts_differ OR done_twice
"""
