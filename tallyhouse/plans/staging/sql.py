"""DuckDB SQL reference implementations of the staging queries."""

from tallyhouse.plans.sql import COLUMNS, KEY, key_join_condition

_RATE_COLUMNS = "currency_code, currency_code_with, currency_with_div, date_update"


def _fields(lines: str, n_fields: int) -> str:
    """Build a subquery of data lines with their fields in ``f``, null if the count is wrong."""
    pattern = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * n_fields)
    groups = ", ".join(
        f"regexp_extract(raw_line, '^{pattern}$', {n + 1})" for n in range(n_fields)
    )
    return f"""(
        SELECT source_file, raw_line,
            CASE WHEN regexp_full_match(raw_line, '{pattern}') THEN [
                nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN [{groups}]
            ] END AS f
        FROM {lines} WHERE line_no <> 1 AND raw_line <> ''
    )"""


def _cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {sql_type}), NULL)"


def _parse_integer(expr: str) -> str:
    return _cast_if_matches(expr, r"[+-]?\d+", "BIGINT")


def _parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return (
        f"if({expr} LIKE '0000%', NULL, {_cast_if_matches(expr, pattern, 'TIMESTAMP')})"
    )


_LENGTH_VIOLATIONS = """list_filter([
    if(length(operation_id) > 60, 'too_long:operation_id', NULL),
    if(length(currency_code) > 200, 'too_long:currency_code', NULL),
    if(length(country) > 30, 'too_long:country', NULL),
    if(length(status) > 30, 'too_long:status', NULL),
    if(length(transaction_type) > 30, 'too_long:transaction_type', NULL)
], lambda reason: reason IS NOT NULL)"""

BATCH_NO = r"""
    try_cast(regexp_extract(source_file, '^transactions_batch_([1-9]\d*)\.csv$', 1) AS BIGINT)
"""


def _parsed_transactions(lines: str) -> str:
    return f"""(
        SELECT *, if(is_malformed, 'malformed', {_LENGTH_VIOLATIONS}[1]) AS reason
        FROM (
            SELECT source_file, raw_line, {BATCH_NO} AS batch_no,
                f[1] AS operation_id,
                {_parse_integer("f[2]")} AS account_number_from,
                {_parse_integer("f[3]")} AS account_number_to,
                f[4] AS currency_code, f[5] AS country, f[6] AS status, f[7] AS transaction_type,
                {_parse_integer("f[8]")} AS amount,
                {_parse_timestamp("f[9]")} AS transaction_dt,
                f IS NULL
                    OR (f[2] IS NULL) <> (account_number_from IS NULL)
                    OR (f[3] IS NULL) <> (account_number_to IS NULL)
                    OR (f[8] IS NULL) <> (amount IS NULL)
                    OR (f[9] IS NULL) <> (transaction_dt IS NULL) AS is_malformed
            FROM {_fields(lines, 9)}
        )
    )"""


PARSED_TRANSACTIONS = _parsed_transactions("transaction_lines")

_DATE = _cast_if_matches("f[3]", r"\d{4}-\d\d-\d\d", "DATE")
_NUMBER = _cast_if_matches("f[4]", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DOUBLE")

_PARSED_RATES = f"""(
    SELECT source_file, raw_line, f[1] AS currency_code, f[2] AS currency_code_with,
        if(f[3] LIKE '0000%', NULL, {_DATE}) AS date_update,
        if(isfinite({_NUMBER}), {_NUMBER}, NULL) AS currency_with_div,
        CASE
            WHEN f IS NULL OR (f[3] IS NULL) <> (date_update IS NULL)
                OR (f[4] IS NULL) <> (currency_with_div IS NULL) THEN 'malformed'
            WHEN f[1] IS NULL THEN 'null:currency_code'
            WHEN f[2] IS NULL THEN 'null:currency_code_with'
            WHEN f[3] IS NULL THEN 'null:date_update'
            WHEN f[4] IS NULL THEN 'null:currency_with_div'
            WHEN length(f[1]) > 200 THEN 'too_long:currency_code'
            WHEN length(f[2]) > 200 THEN 'too_long:currency_code_with'
        END AS reason
    FROM {_fields("rate_lines", 4)}
)"""

DELIVERED_RATES = f"""(
    SELECT DISTINCT {_RATE_COLUMNS} FROM {_PARSED_RATES}
    WHERE reason IS NULL AND source_file = 'currencies_history.csv'
)"""

# Batch N is loaded only if the running batch count is N, i.e. no earlier batch is missing.
_FILE_STATES = f"""(
    SELECT source_file, batch_no,
        CASE
            WHEN batch_no IS NULL THEN 'ignored'
            WHEN batch_no = count(batch_no) OVER (ORDER BY batch_no) THEN 'loaded'
            ELSE 'held_back'
        END AS file_state
    FROM (SELECT DISTINCT source_file, {BATCH_NO} AS batch_no FROM transaction_lines)
)"""


def inserted(batches: str, equality_op: str = "=") -> str:
    """Build a subquery of the rows inserted by merging ``batches`` into staging sequentially."""
    return f"""(
        WITH incoming AS (SELECT DISTINCT batch_no, {COLUMNS} FROM {batches})
        SELECT * FROM incoming i
        WHERE NOT EXISTS (FROM stg_transactions s WHERE {key_join_condition("i", "s", equality_op)})
            AND NOT EXISTS (
                FROM incoming e WHERE e.batch_no < i.batch_no AND {key_join_condition("i", "e", equality_op)}
            )
    )"""


SCAN_NUMBERED_BATCHES = f"""
    SELECT batch_no, source_file, raw_line
    FROM transaction_lines JOIN {_FILE_STATES} USING (source_file)
    WHERE file_state = 'loaded' AND line_no <> 1 AND raw_line <> ''
"""

LOAD_CSV_TYPED = f"""
    SELECT batch_no, {COLUMNS} FROM {PARSED_TRANSACTIONS} JOIN {_FILE_STATES} USING (batch_no)
    WHERE file_state = 'loaded' AND reason IS NULL
"""

_INSERTED_FROM_FILES = inserted(f"({LOAD_CSV_TYPED})")

LOAD_TRANSACTIONS = (
    f"FROM stg_transactions UNION ALL SELECT {COLUMNS} FROM {_INSERTED_FROM_FILES}"
)

MERGE_RATES = f"""
    FROM {DELIVERED_RATES}
    ANTI JOIN currencies_history USING (currency_code, currency_code_with, date_update)
"""

LOAD_RATES = f"FROM currencies_history UNION ALL ({MERGE_RATES})"


def _load_report(
    table: str, file_states: str, parsed: str, columns: str, new_rows: str
) -> str:
    return f"""
        SELECT '{table}' AS target_table, source_file, file_state,
            coalesce(n_lines, 0) AS data_lines,
            if(file_state = 'loaded', coalesce(n_lines - n_good, 0), 0) AS n_rejected,
            if(file_state = 'loaded', coalesce(n_good - n_distinct, 0), 0) AS n_repeated,
            if(file_state = 'loaded', coalesce(n_distinct, 0) - coalesce(n_new, 0), 0) AS n_known,
            coalesce(n_new, 0) AS n_inserted
        FROM {file_states}
        LEFT JOIN (
            SELECT source_file, count(*) AS n_lines, count(*) FILTER (reason IS NULL) AS n_good,
                count(DISTINCT ({columns})) FILTER (reason IS NULL) AS n_distinct
            FROM {parsed} GROUP BY ALL
        ) USING (source_file)
        LEFT JOIN (
            SELECT source_file, count(*) AS n_new FROM {new_rows} GROUP BY ALL
        ) USING (source_file)
    """


_TRANSACTION_LOAD_REPORT = _load_report(
    "stg_transactions",
    _FILE_STATES,
    PARSED_TRANSACTIONS,
    COLUMNS,
    f"{_INSERTED_FROM_FILES} JOIN {_FILE_STATES} USING (batch_no)",
)

_RATE_LOAD_REPORT = _load_report(
    "currencies_history",
    """(
        SELECT DISTINCT source_file,
            if(source_file = 'currencies_history.csv', 'loaded', 'ignored') AS file_state
        FROM rate_lines
    )""",
    _PARSED_RATES,
    _RATE_COLUMNS,
    f"(SELECT 'currencies_history.csv' AS source_file FROM ({MERGE_RATES}))",
)

LOAD_STAGING = f"{_TRANSACTION_LOAD_REPORT} UNION ALL {_RATE_LOAD_REPORT}"

PARSE_TRANSACTION_FILES = f"""
    SELECT source_file, {COLUMNS} FROM {PARSED_TRANSACTIONS} WHERE reason IS NULL
"""

DEDUP_FILE_ROWS = (
    f"SELECT *, count(*) AS n_copies FROM ({PARSE_TRANSACTION_FILES}) GROUP BY ALL"
)

QUARANTINE_TRANSACTION_LINES = f"""
    SELECT source_file, raw_line, reason, count(*) AS n_copies
    FROM {PARSED_TRANSACTIONS} WHERE reason IS NOT NULL GROUP BY ALL
"""

QUARANTINE_RATE_LINES = f"""
    SELECT source_file, raw_line, reason, count(*) AS n_copies
    FROM {_PARSED_RATES} WHERE reason IS NOT NULL GROUP BY ALL
"""

LOAD_REJECTS = f"""
    SELECT target_table, source_file, reason, sum(n_copies)::BIGINT AS n_lines
    FROM (
        SELECT 'stg_transactions' AS target_table, * FROM ({QUARANTINE_TRANSACTION_LINES})
        UNION ALL SELECT 'currencies_history', * FROM ({QUARANTINE_RATE_LINES})
    )
    GROUP BY ALL
"""

INFER_FILE_SCHEMAS = rf"""
    SELECT *, inferred_type NOT IN (
        'empty',
        CASE
            WHEN column_name IN ('account_number_from', 'account_number_to', 'amount') THEN 'bigint'
            WHEN column_name = 'transaction_dt' THEN 'timestamp'
            ELSE 'string'
        END
    ) AS differs
    FROM (
        SELECT source_file, column_name,
            CASE count(x)
                WHEN 0 THEN 'empty'
                WHEN count({_parse_integer("x")}) THEN 'bigint'
                WHEN count_if(regexp_full_match(x, '[+-]?\d+(\.\d+)?')) THEN 'double'
                WHEN count({_parse_timestamp("x")}) THEN 'timestamp'
                ELSE 'string'
            END AS inferred_type,
            count(x) AS n_values,
            count(*) - count(x) AS n_empty
        FROM (
            SELECT source_file, unnest(string_split('{COLUMNS}', ', ')) AS column_name,
                unnest(f) AS x
            FROM {_fields("transaction_lines", 9)} WHERE f IS NOT NULL
        )
        GROUP BY source_file, column_name
    )
"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'

INSPECT_LANDING_FILES = rf"""
    WITH lines AS (
        SELECT *, CASE WHEN regexp_full_match(raw_line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
            if(x[1] = '"', replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(raw_line || ',', '({_CSV_FIELD_PATTERN}),', 1)
        ] END AS f
        FROM (
            SELECT 'transaction_lines' AS line_table, * FROM transaction_lines
            UNION ALL SELECT 'rate_lines', * FROM rate_lines
        )
        WHERE raw_line <> ''
    ), headers AS (
        SELECT line_table, source_file, f AS names FROM lines WHERE line_no = 1 AND f IS NOT NULL
    ), body AS (
        SELECT *, coalesce(len(f) = len(names), false) AS is_record
        FROM lines JOIN headers USING (line_table, source_file) WHERE line_no <> 1
    ), cells AS (
        SELECT *, CASE
            WHEN x = '' THEN NULL
            WHEN {_parse_integer("x")} IS NOT NULL THEN 1
            WHEN regexp_full_match(x, '[+-]?\d+(\.\d+)?') THEN 2
            WHEN {_parse_timestamp("x")} IS NOT NULL THEN 3
            WHEN {_parse_timestamp("(x || ' 00:00:00')")} IS NOT NULL THEN 4
            ELSE 5
        END AS kind
        FROM (
            SELECT line_table, source_file, line_no, unnest(f) AS x,
                generate_subscripts(f, 1) AS column_no
            FROM (
                SELECT line_table, source_file, f, min(line_no) AS line_no
                FROM body WHERE is_record GROUP BY ALL
            )
        )
    )
    SELECT line_table, source_file, column_no::INTEGER AS column_no, column_name,
        count(x) AS n_records, coalesce(any_value(n_ragged), 0) AS n_ragged,
        count(x) - count(kind) AS n_empty,
        ['bigint', 'double', 'timestamp', 'date', 'string'][
            first(kind ORDER BY n_alike DESC, kind)
        ] AS usual_type,
        count(kind) - coalesce(max(n_alike), 0) AS n_other_type,
        first(x ORDER BY line_no) FILTER (x <> '') AS first_value
    FROM (
        SELECT line_table, source_file, unnest(names) AS column_name,
            generate_subscripts(names, 1) AS column_no
        FROM headers
    )
    LEFT JOIN (
        SELECT *, count(kind) OVER (PARTITION BY line_table, source_file, column_no, kind) n_alike
        FROM cells
    ) USING (line_table, source_file, column_no)
    LEFT JOIN (
        SELECT line_table, source_file, count(*) AS n_ragged
        FROM body WHERE NOT is_record GROUP BY ALL
    ) USING (line_table, source_file)
    GROUP BY line_table, source_file, column_no, column_name
"""

_TRANSACTION_LINE_PATTERN = ",".join([_CSV_FIELD_PATTERN] * 9)

# Each repair attempt is parsed under a synthetic ``source_file``: its file, raw line and repair.
_ATTEMPTED_LINES = (
    "(SELECT name AS source_file, 2 AS line_no, mended AS raw_line FROM attempts)"
)

RECOVER_REJECTED_LINES = f"""
    WITH rejected AS (
        SELECT DISTINCT p.source_file, raw_line, batch_no
        FROM {PARSED_TRANSACTIONS} p JOIN {_FILE_STATES} USING (batch_no)
        WHERE file_state = 'loaded' AND reason IS NOT NULL
    ), attempts AS (
        SELECT *, concat_ws('/', source_file, raw_line, repair) AS name
        FROM (
            SELECT *, unnest(['separator', 'extra_fields']) AS repair, unnest([
                replace(raw_line, ';', ','),
                regexp_extract(raw_line, '^({_TRANSACTION_LINE_PATTERN})(,{_CSV_FIELD_PATTERN})+$', 1)
            ]) AS mended
            FROM rejected
        )
    ), repaired AS (
        SELECT a.source_file, a.raw_line, a.batch_no, repair, {COLUMNS}
        FROM attempts a JOIN {_parsed_transactions(_ATTEMPTED_LINES)} p ON p.source_file = a.name
        WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY a.source_file, a.raw_line ORDER BY repair DESC) = 1
    ), staged AS ({LOAD_TRANSACTIONS})
    SELECT source_file, raw_line, repair,
        CASE
            WHEN repair IS NULL THEN 'rejected'
            WHEN EXISTS (FROM staged s WHERE {key_join_condition("r", "s")})
                OR EXISTS (FROM repaired e WHERE e.batch_no < r.batch_no AND {key_join_condition("r", "e")})
                THEN 'known'
            WHEN raw_line > min(raw_line) OVER (PARTITION BY source_file, repair IS NULL, {COLUMNS})
                THEN 'repeated'
            ELSE 'inserted'
        END AS outcome, {COLUMNS}
    FROM rejected LEFT JOIN repaired r USING (source_file, raw_line)
"""

CHECK_TABLE_CONTRACT = f"""
    SELECT *, {_LENGTH_VIOLATIONS}[1] AS reason, len({_LENGTH_VIOLATIONS})::INTEGER AS n_violations
    FROM transaction_batches WHERE n_violations > 0
"""

ENFORCE_TABLE_CONTRACT = f"FROM transaction_batches WHERE len({_LENGTH_VIOLATIONS}) = 0"

DEDUP_BATCH_ROWS = (
    "SELECT *, count(*) AS n_copies FROM transaction_batches GROUP BY ALL"
)

ANTI_JOIN_NEW_ROWS = f"""
    FROM transaction_batches i WHERE NOT EXISTS (FROM stg_transactions s WHERE {key_join_condition("i", "s")})
"""

CLASSIFY_INCOMING_ROWS = f"""
    SELECT i.*,
        CASE
            WHEN ({key_join_condition("i", "i")}) IS NULL THEN 'null_key'
            WHEN n_staged = 0 THEN 'new'
            WHEN is_same THEN 'same'
            ELSE 'changed'
        END AS outcome,
        n_staged, staged_amount
    FROM (SELECT DISTINCT * FROM transaction_batches) i,
    LATERAL (
        SELECT count(*) AS n_staged, max(s.amount) AS staged_amount,
            bool_or(s.amount IS NOT DISTINCT FROM i.amount) AS is_same
        FROM stg_transactions s WHERE {key_join_condition("i", "s")}
    )
"""

MERGE_TRANSACTIONS = f"""
    FROM stg_transactions UNION ALL SELECT DISTINCT {COLUMNS} FROM ({ANTI_JOIN_NEW_ROWS})
"""

MERGE_BATCHES_IN_ORDER = f"""
    SELECT NULL::BIGINT AS batch_no, * FROM stg_transactions
    UNION ALL FROM {inserted("transaction_batches")}
"""

MERGE_BATCHES_NULL_SAFE = (
    f"FROM {inserted('transaction_batches', 'IS NOT DISTINCT FROM')}"
)

UPSERT_CORRECTIONS = f"""
    WITH versions AS (
        SELECT batch_no, {KEY}, max(amount) AS amount
        FROM (FROM transaction_batches UNION ALL BY NAME FROM stg_transactions) GROUP BY ALL
    )
    SELECT batch_no, {COLUMNS},
        CASE
            WHEN first_value(batch_no) OVER oldest_first IS NOT NULL THEN 'inserted'
            WHEN first_value(amount) OVER oldest_first IS DISTINCT FROM amount THEN 'updated'
            ELSE 'kept'
        END AS outcome
    FROM versions
    WINDOW oldest_first AS (PARTITION BY {KEY} ORDER BY batch_no NULLS FIRST)
    QUALIFY lead(batch_no) OVER oldest_first IS NULL
"""

EXPORT_TRANSACTIONS_CSV = """
    SELECT * REPLACE (
        nullif(operation_id, '') AS operation_id, nullif(currency_code, '') AS currency_code,
        nullif(country, '') AS country, nullif(status, '') AS status,
        nullif(transaction_type, '') AS transaction_type
    )
    FROM stg_transactions
"""

STORE_TRANSACTIONS_BY_DAY = """
    SELECT *, transaction_dt::DATE AS transaction_date FROM stg_transactions
"""

SINK_PARTITIONED_BY_DAY = """
    SELECT transaction_dt::DATE AS transaction_date, count(*) AS n_rows,
        min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
    FROM stg_transactions GROUP BY ALL
"""

STORE_BUCKETED_SORTED = """
    SELECT account_number_from, count(*) AS n_rows, count(DISTINCT operation_id) AS n_operations,
        min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
    FROM stg_transactions GROUP BY ALL
"""

SINK_BUCKETED_SORTED = "FROM stg_transactions"
