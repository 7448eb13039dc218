"""Builders for test input tables. All orders, accounts and malformed messages are synthetic."""

import json
import os
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.schemas import INPUT_TABLES

START = datetime(2026, 3, 24, 20, 30, tzinfo=UTC)
NAN = float("nan")
INF = float("inf")
MISSING = object()


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def body(**overrides: object) -> str:
    """Build an order's JSON payload from valid defaults and ``overrides``. Pass ``MISSING`` to omit a field."""
    order = {
        "order_id": "o",
        "user_id": "u",
        "country_code": "CR",
        "product": "Lamp",
        "amount": 10.5,
    } | overrides
    return json.dumps(
        {name: value for name, value in order.items() if value is not MISSING}
    )


def message(message_id: int, seconds: float = 0, **overrides: object) -> tuple:
    return raw_message(message_id, body(**overrides).encode(), seconds)


def raw_message(message_id: int, value: bytes | None, seconds: float = 0) -> tuple:
    return (message_id, 0, timestamp_at(seconds), "CR", value)


def event(
    seq: int,
    seconds: float = 0,
    *,
    order_id=None,
    user="u",
    country="CR",
    product="Lamp",
    amount=10.0,
) -> tuple:
    return (
        seq,
        order_id or f"o{seq}",
        user,
        country,
        product,
        amount,
        timestamp_at(seconds),
        timestamp_at(seconds),
    )


def stored(
    order_id: str,
    *,
    country="CR",
    product="Lamp",
    amount=10.0,
    status="APPROVED",
    time=None,
) -> tuple:
    return (
        order_id,
        "u",
        country,
        product,
        amount,
        status,
        START.isoformat() if time is None else time,
    )


def arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def append_file(data_dir: Path | str, name: str, rows: Sequence[tuple]) -> Path:
    """Atomically append a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, INPUT_TABLES[name]), table_dir / "_next")
    return (table_dir / "_next").rename(
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables. Tables that are not provided are written empty."""
    for name in INPUT_TABLES:
        append_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_in_parts(data_dir: Path, n_parts: int, **tables: Sequence[tuple]) -> str:
    """Split each table into ``n_parts`` files, with modification times one second apart in row order."""
    for name, rows in tables.items():
        for part in range(n_parts):
            append_file(
                data_dir,
                name,
                rows[len(rows) * part // n_parts : len(rows) * (part + 1) // n_parts],
            )
        for part, file in enumerate(
            sorted(Path(data_dir, f"{name}.parquet").iterdir())
        ):
            os.utime(file, (timestamp_at(part).timestamp(),) * 2)
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small tables in arrival order, with many ties, late rows, duplicate IDs and edge-case values."""
    rng = random.Random(seed)
    choice = rng.choice
    users = ["guest"] * 6 + ["Guest", "guest ", "", "é", "é", "￮", "😀", "a", "b", "c"]
    countries = ["US"] * 4 + ["MX", "BR", "CR", "PA", "pa", "CL", "HN", "ES", "🇽🇦"]
    products = ["Lamp"] * 5 + ["lamp", "", 'say "hi"\n\\', "Café", "x" * 3000]
    statuses = ["APPROVED"] * 5 + ["BLOCKED"] * 3 + ["approved", "", None]

    def random_order_id():
        return "hot" if rng.random() < 0.2 else f"o{rng.randrange(400)}"

    def random_order():
        user = choice(users) if rng.random() < 0.8 else f"rare{rng.randrange(80)}"
        if rng.random() < 0.02:
            return (
                random_order_id(),
                "odd",
                choice(["ZY", "ZZ"]),
                choice(["Odd", "Odder"]),
                choice([NAN, INF, -INF, 1e15, 2.5]),
            )
        amount = choice(
            [round(rng.lognormvariate(4, 1), 2)] * 12
            + [0.0, -5.25, 100.0, 500.0, 5000.0, 5000.01]
        )
        return random_order_id(), user, choice(countries), choice(products), amount

    def random_time_offset(position):
        return position // 2 * 5 - choice([0] * 12 + [1e-6, -1e-6, 55, 60, 600])

    def random_timestamp_string():
        timestamp = timestamp_at(
            choice([1800, 1500, -1800, 1800.000001, rng.randrange(-700_000, 4000)])
        )
        utc_iso = timestamp.isoformat()
        local_iso = (
            (timestamp - timedelta(hours=6)).isoformat().replace("+00:00", "-06:00")
        )
        return choice(
            [utc_iso + "Z"] * 5
            + [
                utc_iso,
                local_iso,
                utc_iso[:-6],
                "2026-02-30T10:00:00Z",
                f" {utc_iso}",
                "",
                None,
            ]
        )

    def random_payload(**extra_fields):
        fields = (
            dict(
                zip(
                    ("order_id", "user_id", "country_code", "product", "amount"),
                    random_order(),
                )
            )
            | extra_fields
        )
        if rng.random() < 0.2:
            fields[choice(list(fields))] = choice(
                [MISSING, None, 52, True, "12.50", "-3", "", "USA", [1, "a"], {"k": 1}]
            )
        return choice(
            [body(**fields)] * 40
            + [None, "", "null", f"[{body()}]", body()[:-9], body() + "x"]
        )

    def random_messages(count, extra_fields_factory=dict):
        rows = []
        for position in range(count):
            value = random_payload(**extra_fields_factory())
            value = choice(
                [None if value is None else value.encode()] * 60
                + [b'{"order_id": "\xe9"}']
            )
            row = (
                10 * position,
                choice([0, 0, 1, 2]),
                timestamp_at(random_time_offset(position)),
                choice([*countries, None]),
                value,
            )
            rows += [row] * choice([1] * 15 + [2, 5])
        return rows

    def random_verdict_fields():
        reason = choice(["OK", "RISK_COUNTRY", "HIGH_VELOCITY", None])
        return {
            "status": choice(statuses),
            "reason": reason,
            "timestamp": random_timestamp_string(),
        }

    def random_order_event(position):
        seconds = random_time_offset(position) if position >= 0 else position * 40_000
        return (
            3 * position,
            *random_order(),
            timestamp_at(seconds),
            timestamp_at(max(seconds, position // 2 * 5) if position >= 0 else seconds),
        )

    def inject_nulls(values):
        return (None if rng.random() < 0.05 else value for value in values)

    reviews = [
        (
            i,
            random_order_id(),
            choice([True, False, False, None]),
            timestamp_at(choice([0, 9, 99])),
        )
        for i in range(150)
    ]
    start_epoch = START.timestamp()
    states = [
        f"[3, {start_epoch - 30.5}]",
        f"[7, {start_epoch + 100}]",
        f"[0,{int(start_epoch)}]",
    ]
    states += ["[2.0, 5]", "[2, ", "2", "[1, 5]"]
    return {
        "order_requests": [
            (7 * position, timestamp_at(random_time_offset(position)), random_payload())
            for position in range(400)
        ],
        "order_messages": random_messages(400),
        "verdict_messages": random_messages(400, random_verdict_fields),
        "order_events": [random_order_event(position) for position in range(-40, 600)],
        "stored_orders": [
            (
                f"o{i}",
                *inject_nulls(random_order()[1:]),
                choice(statuses),
                random_timestamp_string(),
            )
            for i in range(150, 450)
        ],
        "velocity_states": list(zip(["guest", "a", "b", "c", "é", "", "idle"], states)),
        "order_reviews": reviews + reviews[:10],
        "risk_countries": [
            ("PA", True),
            ("pa", False),
            ("CL", False),
            ("HN", True),
            ("US", False),
            ("QQ", True),
        ],
        "risk_updates": [
            (
                i,
                choice([*countries, None, "", "USA"]),
                choice([True, False, False, None]),
                timestamp_at(100 * rng.randrange(12)),
            )
            for i in range(80)
        ],
    }
