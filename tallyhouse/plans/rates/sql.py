"""DuckDB reference SQL for the expected results of the exchange rate queries."""

from tallyhouse.plans.sql import COMPLETED, QUOTED_DAYS
from tallyhouse.plans.staging.sql import DELIVERED_RATES


def _daily_rates(rates: str = "currencies_history") -> str:
    return f"""(
        SELECT currency_code, date_update AS transaction_date, max(currency_with_div) AS rate
        FROM {rates} WHERE currency_code_with = '430' AND currency_code <> '430' GROUP BY ALL
    )"""


AUDIT_UNIQUE_KEY = """
    SELECT currency_code, currency_code_with, date_update, count(*) AS n_rows,
        count(DISTINCT currency_with_div) AS n_rates,
        min(currency_with_div) AS min_rate, max(currency_with_div) AS max_rate
    FROM currencies_history GROUP BY ALL HAVING n_rows > 1
"""

AUDIT_RATE_KEYS = f"""
    SELECT *, (
        SELECT count(*) FROM {COMPLETED} t
        WHERE t.currency_code = k.currency_code AND t.transaction_date = k.date_update
            AND k.n_rates > 1 AND k.currency_code_with = '430' AND k.currency_code <> '430'
    ) AS n_overcounted
    FROM ({AUDIT_UNIQUE_KEY}) k
"""

AUDIT_RATE_MOVES = """
    WITH quotes AS (
        SELECT currency_code, currency_code_with, date_update, max(currency_with_div) AS rate
        FROM currencies_history WHERE isfinite(currency_with_div) GROUP BY ALL
    )
    SELECT q.*, p.date_update AS previous_date, q.rate / p.rate AS move_ratio,
        q.rate * o.rate AS round_trip,
        coalesce(
            q.rate <= 0 OR least(move_ratio, round_trip) < 0.8
                OR greatest(move_ratio, round_trip) > 1.25,
            false
        ) AS is_suspect
    FROM quotes q
    ASOF LEFT JOIN (FROM quotes WHERE rate > 0) p
        ON p.currency_code = q.currency_code AND p.currency_code_with = q.currency_code_with
        AND q.date_update > p.date_update
    LEFT JOIN quotes o
        ON o.currency_code = q.currency_code_with AND o.currency_code_with = q.currency_code
        AND o.date_update = q.date_update
"""

MISSING_RATE_EXPOSURE = f"""
    SELECT *,
        (
            SELECT max(q.transaction_date) FROM {QUOTED_DAYS} q
            WHERE q.currency_code = d.currency_code AND q.transaction_date < d.transaction_date
        ) AS last_quoted,
        EXISTS (
            FROM currencies_history r
            WHERE r.currency_code = '430' AND r.currency_code_with = d.currency_code
                AND r.date_update = d.transaction_date
        ) AS has_inverse
    FROM (
        SELECT transaction_date, currency_code, count(*) AS n_rows,
            count(DISTINCT account_number_from) AS n_senders, sum(amount)::BIGINT AS amount_sum
        FROM {COMPLETED} ANTI JOIN {QUOTED_DAYS} USING (currency_code, transaction_date)
        WHERE transaction_date IS NOT NULL AND currency_code IS NOT NULL GROUP BY ALL
    ) d
"""

RATE_CORRECTION_IMPACT = f"""
    SELECT currency_code, transaction_date AS date_update,
        s.rate AS stored_rate, d.rate AS delivered_rate, count(status) AS n_rows,
        coalesce(sum(amount), 0)::BIGINT AS amount_sum,
        coalesce(sum(amount), 0) * (d.rate - s.rate) AS amount_change
    FROM {_daily_rates()} s
    JOIN {_daily_rates(DELIVERED_RATES)} d USING (currency_code, transaction_date)
    LEFT JOIN {COMPLETED} USING (currency_code, transaction_date)
    WHERE s.rate <> d.rate GROUP BY currency_code, transaction_date, s.rate, d.rate
"""

REVALUE_AT_MONTH_END = f"""
    WITH rates AS (
        SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM {_daily_rates()}
    )
    SELECT *, amount_sum * closing_rate AS at_closing_rate
    FROM (
        SELECT month_start, currency_code, sum(amount)::BIGINT AS amount_sum,
            sum(amount * rate) AS at_daily_rates
        FROM {COMPLETED} JOIN rates USING (currency_code, transaction_date)
        WHERE amount IS NOT NULL GROUP BY ALL
    )
    JOIN (
        SELECT month_start, currency_code, max(transaction_date) AS closing_date,
            arg_max(rate, transaction_date) AS closing_rate
        FROM rates GROUP BY ALL
    ) USING (month_start, currency_code)
"""

CONVERT_VIA_RATE_ROUTES = f"""
    WITH RECURSIVE quotes AS (
        SELECT date_update AS day, currency_code AS a, currency_code_with AS b,
            max(currency_with_div) AS rate
        FROM currencies_history WHERE isfinite(currency_with_div) AND currency_with_div > 0
        GROUP BY ALL
    ),
    steps AS (
        FROM quotes
        UNION ALL
        FROM (SELECT day, b AS a, a AS b, 1 / rate FROM quotes) ANTI JOIN quotes USING (day, a, b)
    ),
    totals AS (
        SELECT transaction_date, currency_code, count(*) AS n_rows, sum(amount) AS amount
        FROM {COMPLETED} WHERE transaction_date IS NOT NULL AND currency_code IS NOT NULL
        GROUP BY ALL
    ),
    routes (day, code, codes, rate) USING KEY (day, code) AS (
        SELECT DISTINCT transaction_date, '430', ['430'], 1::DOUBLE FROM totals
        UNION ALL
        SELECT s.day, s.a, min(list_prepend(s.a, r.codes)), arg_min(s.rate * r.rate, r.codes)
        FROM routes r JOIN steps s ON s.day = r.day AND s.b = r.code
        WHERE NOT EXISTS (FROM recurring.routes known WHERE known.day = s.day AND known.code = s.a)
        GROUP BY s.day, s.a
    )
    SELECT transaction_date, currency_code, n_rows, array_to_string(codes, '>') AS route,
        (len(codes) - 1)::INTEGER AS n_steps, rate, rate * amount AS amount_total
    FROM totals LEFT JOIN routes ON day = transaction_date AND code = currency_code
"""
