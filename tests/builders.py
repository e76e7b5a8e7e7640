"""Test data builders. All ids, names, numbers and corrupted strings are synthetic."""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from creditloom.months import month_starts
from creditloom.schemas import (
    ALL_SOURCES,
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    CORRECTIONS,
    DELIVERIES,
    FINANCIAL_NUMERIC_COLUMNS,
    FINANCIALS,
    LOANS,
    Source,
)

NAN = float("nan")
JAN, FEB, MAR, APR = month_starts("2023-01-01", "2023-04-01")


def loan(**values) -> dict:
    """Build a snapshot row for a loan in its sixth month with nothing overdue."""
    defaults = {
        "loan_id": "L1",
        "customer_id": "C1",
        "loan_start_date": date(2022, 7, 1),
        "tenure": 10,
        "installment_num": 6,
    }
    amounts = {
        "loan_amt": 1000.0,
        "due_amt": 100.0,
        "paid_amt": 100.0,
        "overdue_amt": 0.0,
        "balance": 400.0,
    }
    return {**defaults, **amounts, "snapshot_date": JAN, **values}


def loan_correction(number: int, day: int, **values) -> dict:
    """Build a correction row for :func:`loan`, received on the given day of May 2023."""
    return {
        "correction_id": number,
        "received_at": datetime(2023, 5, day),
        "is_deleted": False,
        **loan(),
        **values,
    }


def applicant(**values) -> dict:
    defaults = {
        "customer_id": "C1",
        "name": "Test Person",
        "age": "30",
        "ssn": "900-00-0001",
        "occupation": "Cook",
    }
    return {**defaults, "snapshot_date": JAN, **values}


def finances(**values) -> dict:
    """Build a financials row whose default values are within all outlier bounds."""
    text_fields = {
        "type_of_loan": "Boat Loan, and Land Loan",
        "credit_mix": "Good",
        "credit_history_age": "2 Years and 3 Months",
        "payment_of_min_amount": "Yes",
        "payment_behaviour": "Low_spent_Small_value_payments",
    }
    return {
        "customer_id": "C1",
        **dict.fromkeys(FINANCIAL_NUMERIC_COLUMNS, "10"),
        **text_fields,
        "snapshot_date": JAN,
        **values,
    }


def clicks(**values) -> dict:
    return {
        "customer_id": "C1",
        **dict.fromkeys(CLICK_MEASURES, 1),
        "snapshot_date": JAN,
        **values,
    }


def _table(source: Source, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(source.schema))


def create_source_df(
    spark: SparkSession, source: Source, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_table(source, rows), source.schema)


def write_extracts(folder: Path, **rows: Iterable[dict]) -> str:
    """Write one Parquet extract per source from rows keyed by source name; omitted sources are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for source in ALL_SOURCES:
        pq.write_table(
            _table(source, rows.get(source.name, [])),
            folder / f"{source.table}.parquet",
        )
    return str(folder)


def write_inbox_file(inbox: Path, source: Source, rows: Iterable[dict]) -> None:
    """Write a new Parquet file to a streaming job's input directory."""
    folder = inbox / source.table
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _table(source, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


_EDGE_CASE_IDS = ["", "  ", None, "C3\t", " c3 ", "C,4", 'C"5', "Ç6", "POOL", "pool "]
_EDGE_CASE_NUMBERS = [
    "",
    "_",
    "41_",
    "__7__",
    " 8 ",
    "-3",
    "1,234.5",
    ".5",
    "1e-05",
    "12.",
    "+4",
    "NaN",
    "3000000000",
    "４２",
    "1f",
]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "____",
    "NM",
    " Employed ",
    "a,b",
    '"q"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "\\N",
    "#1",
    "日本",
    "x\t",
]
_EDGE_CASE_LISTS = [
    "Not Specified",
    "B, A, and B",
    "A,and B",
    " and C",
    "a and and b",
    ",,",
    'A"x, B\\',
    "A\tand\tB,\tC",
]


def _inject_dirty_data(
    rng: random.Random, rows: list[dict], non_nullable: Iterable[str] = ()
) -> list[dict]:
    """Randomly null out values, shift snapshot dates off the month start, and duplicate rows."""
    for row in rows:
        if rng.random() < 0.04:
            row["snapshot_date"] += timedelta(days=rng.choice([14, 27, 30]))
        for name in row:
            if name not in non_nullable and rng.random() < 0.008:
                row[name] = None
    return rows + [dict(row) for row in rng.sample(rows, len(rows) // 15)]


def _generate_edge_case_loans(
    rng: random.Random, customer_id: str | None, number: int, months: tuple[date, ...]
) -> list[dict]:
    rows = []
    overdue = 0.0
    balance = 1000.0
    due = rng.choice([100.0, 33.33, 0.1, 16777.217])
    for installment, month in enumerate(months[:13]):
        billed = 0.0 if installment == 0 or rng.random() < 0.05 else due
        paid = rng.choice(
            [billed] * 6
            + [0.0, 0.0, billed / 2, max(overdue, 0) + billed, 2.5 * billed]
        )
        overdue = round(overdue + billed - paid, 3)
        balance = balance - paid
        amounts = {
            "due_amt": billed,
            "paid_amt": paid,
            "overdue_amt": overdue,
            "balance": balance,
        }
        if rng.random() < 0.05:
            amounts[rng.choice(list(amounts))] = rng.choice([NAN, -5.0, 0.125])
        loan_fields = {
            "loan_id": f"L{number}" if number else "",
            "customer_id": customer_id,
            "loan_start_date": months[0],
        }
        row = loan(
            **loan_fields,
            **amounts,
            installment_num=installment - (rng.random() < 0.03),
            snapshot_date=month,
        )
        rows += [row] * (rng.random() > 0.06) + [{**row, "overdue_amt": 3 * due}] * (
            rng.random() < 0.03
        )
    return rows


def _generate_edge_case_files(rng: random.Random) -> list[dict]:
    field_values = [
        "7",
        "-3.9",
        " 12. ",
        "1e3",
        "1e39",
        "3000000000",
        "9" * 20,
        "NaN",
        "",
        '""',
        '"a,""b"""',
        'x"y',
        '"x" ',
        "b\\",
    ]
    date_values = [
        "2023-07-01",
        " 2023-07-01",
        '"2023-07-01"',
        "2023-02-30",
        "2023-7-1",
        "",
    ]
    paths = [
        "in/a_2023_07_01.csv",
        "in/2023_01_01/a_2023_08_01.csv",
        "in/a_2023_02_30.csv",
        "in/a_2023_07_01.csv.bak",
    ]
    files = [
        ("loans", None),
        ("loans", None),
        ("loans", ""),
        ("attributes", "\r\n\n"),
        ("attributes", "Age,name\r\n"),
    ]
    for _ in range(40):
        source = rng.choice([LOANS, ATTRIBUTES])
        header = rng.sample(
            source.schema.names, len(source.schema) - (rng.random() < 0.2)
        )
        header += ["Extra"] * rng.randrange(2)
        lines = [""] * rng.randrange(3) + [
            ",".join(rng.choice([name, name.upper()]) for name in header)
        ]
        for _ in range(rng.randrange(8)):
            fields = [
                rng.choice(date_values if "date" in name else field_values + ["5"] * 40)
                for name in header
            ]
            lines.append(
                ",".join(rng.choice([fields] * 6 + [fields[1:], [*fields, ""], []]))
            )
        files.append(
            (
                source.name,
                rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n", "\r\n"]),
            )
        )
    rows = [
        {"feed": feed, "path": rng.choice(paths), "content": content}
        for feed, content in files
    ]
    return [{"file_id": file_id, **row} for file_id, row in enumerate(rows + rows[:8])]


def write_edge_case_extracts(folder: Path) -> str:
    """Write extracts with edge cases: blank and shared ids, embedded newlines, NaN, duplicates and conflicting rows."""
    rng = random.Random(7)
    months = month_starts("2022-11-01", "2026-03-01")
    rows = {source.name: [] for source in ALL_SOURCES}

    def sample_number(name: str) -> str:
        typical_value = (
            str(rng.randrange(20))
            if name.startswith(("num_", "interest"))
            else f"{rng.uniform(-50, 5000):.2f}"
        )
        return rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.03 else typical_value

    def sample_text(
        typical_values: list[str], edge_cases: list[str] = _EDGE_CASE_TEXTS
    ) -> str:
        return rng.choice(edge_cases if rng.random() < 0.3 else typical_values)

    for index in range(260):
        customer_id = sample_text([f"C{rng.randrange(150)}"], _EDGE_CASE_IDS)
        start = rng.randrange(24)
        key = {"customer_id": customer_id, "snapshot_date": months[start]}
        pii_fields = {
            "name": sample_text(["Test Person"]),
            "ssn": sample_text(
                [f"900-00-{rng.randrange(500):04d}"],
                ["000-00-0000", "1", "900-00-0001\n"],
            ),
        }
        age = sample_text(
            [str(rng.randrange(17, 102))], ["18", "100", "38_", "?", "-5", "20.9"]
        )
        occupation = sample_text(["Cook", "Vet"])
        rows[ATTRIBUTES.name].append(
            applicant(**key, **pii_fields, age=age, occupation=occupation)
        )
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
            text_fields = {
                "type_of_loan": sample_text(
                    ["Boat Loan", "Land Loan, and Boat Loan"],
                    _EDGE_CASE_LISTS + _EDGE_CASE_TEXTS,
                ),
                "credit_mix": sample_text(["Good", "Bad"]),
                "credit_history_age": sample_text(
                    [f"{rng.randrange(30)} Years and 2 Months"],
                    ["NA", "5 Years", "1 Year and 2 Months"],
                ),
                "payment_of_min_amount": sample_text(["Yes", "No"]),
                "payment_behaviour": sample_text(
                    [
                        " HIGH_spent_High_value_payments",
                        "Low_spent_Large_value_payments",
                    ]
                ),
            }
            rows[FINANCIALS.name].append(
                finances(
                    **key,
                    **{name: sample_number(name) for name in FINANCIAL_NUMERIC_COLUMNS},
                    **text_fields,
                )
            )
        for month in months[
            max(start - rng.randrange(9), 0) : start + rng.randrange(3)
        ]:
            measures = {name: rng.randrange(-200, 400) for name in CLICK_MEASURES}
            rows[CLICKSTREAM.name].append(
                clicks(
                    customer_id=customer_id,
                    **{**measures, "fe_20": 7},
                    snapshot_date=month,
                )
            )
        rows[LOANS.name] += _generate_edge_case_loans(
            rng, customer_id, index, months[start + rng.randrange(2) :]
        )

    correction_candidates = [
        row for row in rows[LOANS.name] if row["snapshot_date"].month in (3, 9)
    ]
    for index in range(300):
        corrected_row = {
            **rng.choice(correction_candidates[:120]),
            "overdue_amt": rng.choice([0.0, 250.0, NAN]),
            "is_deleted": rng.random() < 0.25,
        }
        rows[CORRECTIONS.name].append(
            loan_correction(
                index,
                rng.randrange(1, 4),
                **{
                    **corrected_row,
                    "loan_id": sample_text([corrected_row["loan_id"]], ["NEW"]),
                },
            )
        )
    required_columns = (
        "correction_id",
        "received_at",
        "is_deleted",
        "loan_id",
        "snapshot_date",
    )
    dirty_rows = {
        name: _inject_dirty_data(
            rng,
            [dict(row) for row in table],
            required_columns if name == CORRECTIONS.name else (),
        )
        for name, table in rows.items()
    }
    return write_extracts(
        folder, **{**dirty_rows, DELIVERIES.name: _generate_edge_case_files(rng)}
    )
