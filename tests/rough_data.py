"""A small synthetic test dataset made up entirely of edge cases.

Values are drawn from small pools, so ties, duplicates, conflicts and boundary values are common.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.declarations import RATES, TRANSACTIONS
from tests.support import make_arrow_table

_LINES_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("raw_line", StringType()),
    ]
)
BATCHES_SCHEMA = StructType([StructField("batch_no", LongType()), *TRANSACTIONS.schema])
_SCHEMAS = {
    "stg_transactions": TRANSACTIONS.schema,
    "transaction_batches": BATCHES_SCHEMA,
    "transaction_lines": _LINES_SCHEMA,
    "currencies_history": RATES.schema,
    "rate_lines": _LINES_SCHEMA,
}

# Covers day and month boundaries, and the DST gap and overlap in the test time zone.
_BASE_TIMESTAMPS = [
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 9, 30, 23, 30),
    datetime(2022, 10, 3, 12),
    datetime(2022, 10, 10, 12),
    datetime(2022, 10, 17, 12),
    datetime(2022, 10, 24),
    datetime(2022, 10, 31, 23),
    datetime(2022, 11, 6, 1),
]
_OFFSETS = [
    timedelta(minutes=minutes, microseconds=jitter)
    for minutes in (0, 0, 1, 30, 60, 90)
    for jitter in (0, 0, 0, -1, 1)
]
_CURRENCIES = ["430", "410", "008", "8", "450", "é", "Z"]

_MALFORMED_LINES = [
    "",
    "   ",
    "#not a comment",
    ",".join(TRANSACTIONS.columns),
    ",,,,,,,,",
    '"","","","","","","","",""',
    '"a,""b""",+1,-0,008,NA,null,done ,"007","2022-10-01 10:00:00.5"',
    "a,9223372036854775807,-9223372036854775808,430,x,queued,y,1,2022-10-01 10:00:00",
    "a,9223372036854775808,1,430,x,done,y,1,2022-10-01 10:00:00",
    "a, 1,1,430,x,done,y,1,2022-10-01 10:00:00",
    "a,١,1,430,x,done,y,1,2022-10-01 10:00:00",
    "a,1,1,430,x,done,y,1.0,2022-10-01 10:00:00",
    "a,1,1,430,x,done,y,1e3,2022-10-01 10:00:00",
    "a,1,1,430,x,done,y,1,2022-10-01T10:00:00",
    "a,1,1,430,x,done,y,1,2022-10-01",
    "a,1,1,430,x,done,y,1,2022-02-29 10:00:00",
    "a,1,1,430,x,done,y,1,2022-10-01 24:00:00",
    "a,1,1,430,x,done,y,1,2022-10-01 10:00:60",
    "a,1,1,430,x,done,y,1,2022-10-01 10:00:00.",
    "a,1,1,430,x,done,y,1,2022-10-01 10:00:00.1234567",
    "a,1,1,430,x,done,y,1,2022-10-01 10:00:00Z",
    "a,1,1,430,x,done,y,1,2022-10-01 10:00:00,",
    'a,1,1,430,x"y,done,y,1,2022-10-01 10:00:00',
    'a,1,1,430,"x"y,done,y,1,2022-10-01 10:00:00',
    'a,1,1,430,"x,done,y,1,2022-10-01 10:00:00',
    'a,1,1,430,"x\\",done,y,1,2022-10-01 10:00:00',
    f"a,1,1,430,{'😀' * 30},done,y,1,2022-10-01 10:00:00",
    f"{'a' * 61},1,1,430,{'😀' * 31},done,y,1,2022-10-01 10:00:00",
    '"junk"", ' * 2000,
]

_MALFORMED_RATE_LINES = [
    "",
    " ",
    ",,,",
    "410,430,,",
    "410,430,2022-10-05,",
    '410,"",2022-10-05,1',
    ",430,2022-10-32,1",
    "410,430,2022-10-5,1",
    "410,430,2022-10-05,NaN",
    "410,430,2022-10-05,Infinity",
    "410,430,2022-10-05,1e999",
    "410,430,2022-10-05,1d",
    "410,430,2022-10-05, 1",
    "410,430,2022-10-05,0,5",
    '"410","430","2022-10-05","-1.5E+2"',
    "410,430,2022-10-05,-150",
    "410,430,2022-10-05,+.5",
    f"{'x' * 201},{'y' * 201},2022-10-05,1",
    f"{'x' * 201},430,2022-10-05,",
]


def generate_dirty_payments(count: int, seed: int) -> list[tuple]:
    """Generate transactions with scattered nulls, duplicates, conflicting amounts and hot keys."""
    rng = random.Random(seed)
    rows = []
    while len(rows) < count:
        values = [
            rng.choice(
                [
                    "placeholder",
                    "",
                    f"op{rng.randrange(40)}",
                    f"OP{rng.randrange(count)}",
                ]
            ),
            rng.choice([1, 1, 1, 2, 3, 0, -(2**63), 2**63 - 1, rng.randrange(4, 30)]),
            rng.choice([2, 2, 2, 1, 3, -1, 2**63 - 1, rng.randrange(4, 30)]),
            rng.choice(["430", "430", "430", "410", "", *_CURRENCIES]),
            rng.choice(
                ["north", "north", "NA", "", " ", 'a,"b"', "x\r\ny", "ж" * 30, "ж" * 31]
            ),
            rng.choice(
                ["done"] * 8
                + ["queued"] * 4
                + ["processing", "blocked", "DONE", "done "]
            ),
            rng.choice(
                ["transfer", "transfer", "card_payment", "cash_withdrawal", "null"]
            ),
            rng.choice(
                [100, 100, 100, -100, 0, 101, 5 * 10**9, rng.randrange(50, 150)]
            ),
            rng.choice(_BASE_TIMESTAMPS) + rng.choice(_OFFSETS),
        ]
        if rng.random() < 0.01:
            values[5] = "reversed"
        row = tuple(None if rng.random() < 0.03 else value for value in values)
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
        if rng.random() < 0.1:
            rows.append((*row[:7], rng.choice([None, 7]), row[8]))
    return rows


def generate_dirty_batches(
    staged_rows: list[tuple], batch_numbers: list[int], seed: int
) -> list[tuple]:
    """Generate batches that mix new rows, already staged rows and cross-batch duplicates."""
    rng = random.Random(seed)
    pool = generate_dirty_payments(500, seed) + rng.sample(
        staged_rows, min(len(staged_rows), 150)
    )
    pool += [(*row[:7], 1, row[8]) for row in rng.sample(pool, 60)]
    return [(rng.choice(batch_numbers), *row) for row in pool + rng.sample(pool, 200)]


def _generate_dirty_rates(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    days = sorted(
        {
            (timestamp + offset).date()
            for timestamp in _BASE_TIMESTAMPS
            for offset in _OFFSETS
        }
    )
    rate_rows = [
        (
            from_code,
            to_code,
            rng.choice([0.0, -2.0, 0.8, 1.0, 1.0, 1.25, 1.5, 10.0]),
            day,
        )
        for day in days
        for from_code in _CURRENCIES
        for to_code in _CURRENCIES
        if rng.random() < (0.4 if to_code == "430" else 0.15)
        for _ in range(rng.choice([1, 1, 2, 3]))
    ]
    for day in days:
        rate_rows += [
            ("odd", "430", float("nan"), day),
            ("odd", "Z", float("inf"), day),
        ]
    return rate_rows + [
        ("410", "430", 2.0, date(2022, 10, 2)),
        ("odd", "430", 3.0, days[3]),
    ]


def csv_line(values: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\r\n", " ")


def _to_line_rows(files: dict[str, list[str]], header: str) -> list[tuple]:
    return [
        (name, 2 * index + 1, line)
        for name, lines in files.items()
        for index, line in enumerate([header, *lines])
    ]


def generate_dirty_tables(seed: int = 0) -> dict[str, list[tuple]]:
    staged_rows = generate_dirty_payments(2500, seed)
    batch_files = {"transactions_batch_3.csv": []}
    for batch_no, *row in generate_dirty_batches(
        staged_rows, [1, 2, *range(4, 12), 13], seed + 1
    ):
        batch_files.setdefault(f"transactions_batch_{batch_no}.csv", []).append(
            csv_line(row)
        )
    batch_files["transactions_batch_2.csv"] += _MALFORMED_LINES * 2
    for name in (
        "transactions_batch_012.csv",
        "Transactions_batch_12.csv",
        "_a b+[c]%41:é.csv",
    ):
        batch_files[name] = _MALFORMED_LINES
    rate_lines = [
        csv_line((from_code, to_code, day, rate))
        for from_code, to_code, rate, day in _generate_dirty_rates(seed + 2)
    ]
    rate_files = {
        "currencies_history.csv": rate_lines + _MALFORMED_RATE_LINES * 2,
        "currencies_history.csv.old": ["410,430,2022-10-06,3", "junk"],
    }
    return {
        "stg_transactions": staged_rows,
        "transaction_batches": generate_dirty_batches(
            staged_rows, [-(2**63), 0, 2, 10, 2**63 - 1], seed + 3
        ),
        # The header must be skipped even when it parses as a valid record.
        "transaction_lines": _to_line_rows(
            batch_files, "h,1,1,430,x,done,y,1,2022-10-03 10:00:00"
        ),
        "currencies_history": _generate_dirty_rates(seed + 4),
        "rate_lines": _to_line_rows(rate_files, ""),
    }


def write_dataset(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
