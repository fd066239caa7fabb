"""Edge-case versions of the raw tables. All corrupted values are synthetic test data."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.sources.tables import RAW_SCHEMAS, raw_path

NON_NULL_COLUMNS = {
    "stores": ["section_id"],
    "patients": ["patient_id"],
    "repair_jobs": ["job_id"],
    "bike_trips": ["trip_id", "start_time"],
    "telecom_customers": ["customer_id"],
    "bank_customers": ["customer_id"],
    "shop_transactions": ["transaction_id"],
}
# Rows that share one of these keys are always exact duplicates, and must remain so.
DEDUP_KEYS = {"stores": "section_id", "repair_jobs": "job_id", "bike_trips": "trip_id"}
TABLES_WITHOUT_DUPLICATES = ("patients", "telecom_customers", "bank_customers")
# To simulate key skew, about a third of each table's rows copy these columns from its first row.
SKEWED_KEYS = {
    "store_days": ["section_id", "store"],
    "store_events": ["store_id", "store"],
    "patient_conditions": ["patient_id"],
    "patient_observations": ["patient_id"],
    "repair_jobs": ["workshop", "brand"],
    "bike_trips": ["from_station_id", "from_station_name"],
    "telecom_customers": ["tenure", "monthly_charges"],
    "shop_transactions": ["transaction_id"],
}

_NAN = float("nan")
_NUMBER_STRINGS = [
    "",
    " ",
    "1e2",
    "+5",
    "5.",
    ".5",
    " 7.50 ",
    "-0",
    "-3.9",
    "12,5",
    "١٢",
    "18\n",
    "\t9",
    "NaN",
    "0007",
]
_ISO_DATE_STRINGS = [
    "2023-02-29",
    "2024-02-29",
    "2023-2-3",
    " 2023-01-05",
    "2023-01-05 10:00",
]
_DATE_STRINGS = [*_ISO_DATE_STRINGS, "01/01/69", "29/02/00", "1/2/23"]
_DST_TRANSITIONS = [
    datetime.datetime(2019, 3, 10, 2, 30, 0, 250_000),
    datetime.datetime(2019, 11, 3, 1, 30),
]
EDGE_CASE_VALUES = {
    "store": [
        "",
        " ",
        " Loja  -  Nova\u0085",
        "loja-nova",
        "𝒵eta",
        "Ｚeta",
        "Loja\tNova",
    ],
    "revenue": [_NAN, 0.0, -0.0, -12.5],
    "price_rise": [_NAN],
    "productivity": [0.0, _NAN],
    "sale_date": [
        datetime.date(2022, 1, 1),
        datetime.date(2020, 12, 25),
        datetime.date(2016, 2, 29),
    ],
    "holiday_date": [
        datetime.date(2021, 6, 24),
        datetime.date(2019, 6, 13),
        datetime.date(2020, 12, 25),
    ],
    "obs_value": [*_NUMBER_STRINGS, "20", "20.01", "200", "72.2", 'a "b",\r\nc\\'],
    "total_charges": _NUMBER_STRINGS,
    "kms": _NUMBER_STRINGS,
    "delay_days": _NUMBER_STRINGS,
    "parts_estimate": ["10 000,00 €", "10000,01", "-5,5€", "1 200,5", "1.200,50", "€"],
    "scheduled_date": _DATE_STRINGS,
    "start_date": _DATE_STRINGS,
    "start_time": _DST_TRANSITIONS,
    "end_time": [
        timestamp + datetime.timedelta(hours=1) for timestamp in _DST_TRANSITIONS
    ],
    "birth_year": [_NAN, 2013.0, 2013.5, 1924.5, 1924.0, float("inf"), -1e300],
    "user_type": ["　Subscriber", "subscriber", "Member", ""],
    "monthly_charges": [_NAN, float("inf"), 5000.0],
    "senior_citizen": [2],
    "churn": ["", "yes", "Maybe"],
    "phone": ["912345678\n", "00351212345678", "+912345678", "９12345678"],
    "member_no": ["00000", "00120", "12345-I", "12345-i\n"],
    "balance": [_NAN, -0.0],
    "satisfaction": [10],
    "amount": [_NAN],
    "category": ["", "A-B"],
}


def _inject_edge_cases(
    table_name: str, rows: list[dict], schema: pa.Schema
) -> list[dict]:
    rng = random.Random(table_name)
    if table_name in DEDUP_KEYS:
        rows = list({row[DEDUP_KEYS[table_name]]: row for row in rows}.values())
    for row in rows[1:]:
        if rng.random() < 1 / 3:
            row.update({key: rows[0][key] for key in SKEWED_KEYS.get(table_name, [])})
        for field in schema:
            is_string = field.type == "string"
            candidates = [
                value
                for value in EDGE_CASE_VALUES.get(field.name, [])
                if isinstance(value, str) == is_string
            ]
            if candidates and rng.random() < 0.05:
                row[field.name] = rng.choice(candidates)
            elif rng.random() < 0.01 and field.name not in NON_NULL_COLUMNS.get(
                table_name, []
            ):
                row[field.name] = None
    if table_name not in TABLES_WITHOUT_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 20) + rows[:1] * 5
    return rng.sample(rows, len(rows))


def write_edge_case_tables(source_dir: str, target_dir: str) -> str:
    """Write a copy of every raw table with edge cases injected and rows in random order."""
    for name in RAW_SCHEMAS:
        clean_table = pq.read_table(raw_path(source_dir, name))
        rows = _inject_edge_cases(name, clean_table.to_pylist(), clean_table.schema)
        pq.write_table(
            pa.Table.from_pylist(rows, clean_table.schema), raw_path(target_dir, name)
        )
    return target_dir


def write_first_rows(source_dir: str, target_dir: str, num_rows: int) -> str:
    """Write the first ``num_rows`` rows of every raw table."""
    for name in RAW_SCHEMAS:
        pq.write_table(
            pq.read_table(raw_path(source_dir, name)).slice(0, num_rows),
            raw_path(target_dir, name),
        )
    return target_dir
