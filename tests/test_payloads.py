"""Tests for request and message parsing. All payloads, including the malformed ones, are synthetic."""

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    MISSING,
    INF,
    NAN,
    timestamp_at,
    body,
    event,
    frame,
    message,
    raw_message,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.routes import parametrize_slicing
from tillwatch.functions.times import (
    parse_iso_timestamp,
    format_iso_timestamp,
    utc_date,
    utc_floor,
)
from tillwatch.operators.messages import (
    decode_orders,
    decode_verdicts,
    encode_orders,
    filter_valid_messages,
)
from tillwatch.operators.validation import accepted, validate_orders, field_errors
from tillwatch.plans.intake import order_message_publish
from tillwatch.schemas import MESSAGE, ORDER_EVENT, ORDER_FIELDS
from tillwatch.session import SETTINGS
from tillwatch.sources.kafka import from_records, to_records
from tillwatch.sources.tables import read_table

pytestmark = pytest.mark.side_by_side


def with_amount(literal):
    return body(amount="?").replace('"?"', literal)


NON_OBJECT_PAYLOADS = [
    " ",
    "null",
    "12",
    '"text"',
    "[]",
    f"[{body()}]",
    body()[:-1],
    body() + " x",
    body() + body(),
    f"{body()},{body()}",
    body() + "]}",
    "﻿" + body(),
    body().replace('"', "'"),
    body().replace("}", ",}"),
    body().replace(",", ""),
    *(
        body()[:-1] + suffix
        for suffix in [
            ", 1: 2}",
            ", null : 2}",
            ', "a": 1 2}',
            ', "a": truefalse}',
            ', "a": "1}',
        ]
    ),
    body(note="?").replace("?", "\\q"),
    body(note="?").replace("?", "\t"),
    body(note=1).replace("1}", "1e}"),
    body().replace("Lamp", "La\tmp"),
    body().replace('Lamp"', "Lamp\n"),
    body().replace("Lamp", "\\q"),
    *map(
        with_amount,
        ["+INF", "-INF", "+Infinity", "nan", "01", "1.", ".5", "+1", "1 /* dollars */"],
    ),
]

REQUEST_ERRORS = {
    body(): {},
    f" \n{body(order_id='', user_id='', product='', note={'amount': -1})}\t": {},
    body(country_code="🇽🇦", amount="12.50", product='-INF "+Infinity"'): {},
    body(amount=-1)[:-1] + ', "amount": 3}': {},
    body(user_id=MISSING, USER_ID="u"): {"user_id": "missing"},
    body(order_id=None, product=["Lamp"]): {
        "order_id": "string_type",
        "product": "string_type",
    },
    body(country_code=52): {"country_code": "string_type"},
    body(country_code="C"): {"country_code": "string_too_short"},
    body(country_code="CR ", amount=0): {
        "country_code": "string_too_long",
        "amount": "greater_than",
    },
    **{
        body(amount=text): {"amount": "float_parsing"}
        for text in ["", "12,50", " 1", "1\n", "1e3", "NaN", "1.", "١"]
    },
    **{
        body(amount=value): {"amount": "float_type"}
        for value in [None, True, [1], {"value": 1}]
    },
    **{
        body(amount=value): {"amount": "greater_than"}
        for value in [NAN, -INF, "-3", "0.00"]
    },
    **{
        with_amount(text): {"amount": "finite_number"}
        for text in ["Infinity", "1e400", "9" * 1200, f'"{"9" * 400}"']
    },
    with_amount('{"value": 1, "value": 2}'): {"amount": "float_type"},
    "{}": dict.fromkeys(ORDER_FIELDS, "missing"),
    **{text: {"body": "json_invalid"} for text in [None, "", *NON_OBJECT_PAYLOADS]},
}


def messages(spark, payloads):
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    rows = [
        raw_message(message_id, payload) for message_id, payload in enumerate(encoded)
    ]
    return frame(spark, rows, MESSAGE)


def test_validation_reports_first_error_per_field(spark):
    validated = validate_orders(
        frame(spark, [(text,) for text in REQUEST_ERRORS], "body string")
    )
    errors_by_body = defaultdict(
        dict, {row.body: {} for row in accepted(validated).collect()}
    )
    for row in field_errors(validated).collect():
        assert row.message
        errors_by_body[row.body][row.field_name] = row.error_type
    assert errors_by_body == REQUEST_ERRORS


def test_body_is_parsed_once_despite_multiple_filters(spark, data_dirs):
    orders = accepted(
        validate_orders(read_table(spark, data_dirs["tiny"], "order_requests"))
    )
    assert (
        get_physical_plan(orders.where("amount > 5 and user_id <> ''")).count(
            "from_json"
        )
        == 1
    )


def test_flat_object_parsing_matches_general_parsing(spark):
    numbers = [
        "0",
        "-0",
        "7",
        "0.1",
        "1E+2",
        "-2.5e-3",
        "1e400",
        "1e-400",
        "9" * 30,
        "0." + "3" * 50,
    ]
    flat_payloads = [
        *map(with_amount, numbers),
        "{}",
        body(user_id=MISSING, order_id="52", product='\\"é😀', other=1),
    ]

    def decode(payloads):
        return collect_rows(
            decode_orders(messages(spark, payloads))
            .drop("msg_value")
            .orderBy("message_id")
        )

    assert decode(flat_payloads) == decode([f" {text}" for text in flat_payloads])


def test_order_decoding_is_stricter_than_verdict_decoding(spark):
    expected_errors = {
        body(): (None, None),
        body(amount=NAN, country_code="USA"): (None, None),
        None: ("empty", "empty"),
        b"": ("empty", "empty"),
        b'{"order_id": "\xe9"}': ("not_utf8", "not_utf8"),
        b'{"order_id": "\xed\xa0\x80"}': ("not_utf8", "not_utf8"),
        **dict.fromkeys(NON_OBJECT_PAYLOADS, ("not_object", "not_object")),
        body(order_id=None, amount="free"): ("no_order_id", "no_order_id"),
        body(order_id=MISSING): ("no_order_id", "no_order_id"),
        body(amount=None, user_id=5): ("bad_amount", "bad_amount"),
        body(amount=False): ("bad_amount", "bad_amount"),
        body(amount=MISSING): ("bad_amount", None),
        body(amount="12.50"): ("bad_amount", None),
        body(order_id=7): ("bad_field", None),
        body(product=MISSING): ("bad_field", None),
    }
    queue = messages(spark, expected_errors)
    decoded = (
        decode(queue).orderBy("message_id").collect()
        for decode in (decode_orders, decode_verdicts)
    )
    actual_errors = ([row.error_type for row in rows] for rows in decoded)
    assert dict(zip(expected_errors, zip(*actual_errors))) == expected_errors


def test_verdict_decoding_fills_defaults_and_stringifies_other_types(spark):
    non_string_fields = {
        "user_id": [1, {"b": 2.5, "a": None}],
        "country_code": True,
        "status": 0,
        "timestamp": 17,
    }
    payloads = [
        '{"order_id": 7}',
        body(product=None, amount="-3.5", reason="OK", **non_string_fields),
    ]
    decoded = filter_valid_messages(decode_verdicts(messages(spark, payloads)))
    verdicts = decoded.select(*ORDER_FIELDS, "status", "reason", "timestamp_text")
    assert_same_rows(
        verdicts,
        [
            ("7", "", "", "", 0.0, "UNKNOWN", None, "2026-03-24T20:30:00.000000+00:00"),
            ("o", '[1,{"b":2.5,"a":null}]', "true", "", -3.5, "0", "OK", "17"),
        ],
    )


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    literals = [
        "12345678.5",
        "1772247260.5",
        "0.0001",
        "1.50",
        "1E+2",
        "-0",
        "9" * 30,
        "NaN",
        "-Infinity",
        "false",
    ]
    expected = {text: text for text in literals} | {
        '[ 0.0001, NaN, "NaN", "", { "b" : null, "a": "1 2" } ]': '[0.0001,NaN,"NaN","",{"b":null,"a":"1 2"}]',
        '"\\"1\\" true"': '"1" true',
        '"null"': "null",
    }
    payloads = [
        f'{{"order_id":{text},"status":{text},"timestamp":{text}}}' for text in expected
    ]
    decoded = decode_verdicts(messages(spark, payloads)).select(
        "order_id", "status", "timestamp_text"
    )
    assert_same_rows(decoded, [(text,) * 3 for text in expected.values()])


def test_duplicate_nested_key_is_a_field_error_with_default_session_config(spark):
    for setting in SETTINGS:
        if spark.conf.isModifiable(setting):
            spark.conf.unset(setting)
    duplicate_key_json = '{"v":1,"v":2}'
    validated = validate_orders(
        frame(
            spark,
            [(body(product="?").replace('"?"', duplicate_key_json),)],
            "body string",
        )
    )
    assert collect_rows(field_errors(validated).select("field_name", "error_type")) == [
        ("product", "string_type")
    ]
    for decode in (decode_orders, decode_verdicts):
        assert (
            decode(messages(spark, [with_amount(duplicate_key_json)]))
            .first()
            .error_type
            == "bad_amount"
        )


def test_order_encoding_round_trips(spark):
    products = ['a "b"\n\\', '","amount":"NaN"', "Café 😀 \x00", ""]
    amounts = [0.1 + 0.2, 1e300, 5e-324, NAN, INF, -INF]
    events = [
        event(seq, product=products[seq % 4], amount=amounts[seq % 6])
        for seq in range(12)
    ]
    decoded = filter_valid_messages(
        decode_orders(
            encode_orders(frame(spark, events, ORDER_EVENT), "seq", "queued_at")
        )
    )
    assert repr(
        collect_rows(decoded.orderBy("message_id").select(*ORDER_FIELDS))
    ) == repr([row[1:6] for row in events])


@parametrize_slicing
def test_publish_partitions_by_country_and_preserves_order(spark, data_dirs, route):
    orders = {
        row.seq: row
        for row in read_table(spark, data_dirs["awkward"], "order_events").collect()
    }
    published = sorted(order_message_publish(spark, data_dirs["awkward"]).collect())
    assert [row.seq for row in published] == sorted(orders)

    partition_by_key = {}
    offsets = Counter()
    positions = Counter()
    for row in published:
        order = orders[row.seq]
        assert repr(json.loads(row.msg_value)) == repr(
            {name: order[name] for name in ORDER_FIELDS}
        )
        assert row.msg_key == order.country_code
        assert (
            partition_by_key.setdefault(row.msg_key, row.partition_no)
            == row.partition_no
        )
        assert (row.msg_offset, row.key_position) == (
            offsets[row.partition_no],
            positions[row.msg_key] + 1,
        )
        offsets[row.partition_no] += 1
        positions[row.msg_key] += 1
    assert set(offsets) == {0, 1, 2}


def test_kafka_round_trip_preserves_message_order_and_timestamps(spark):
    queue = frame(
        spark,
        [message(message_id, 600 * message_id + 0.000001) for message_id in range(5)],
        MESSAGE,
    )
    # Simulate a broker that stores the records in reverse order with identical timestamps.
    reversed_records = to_records(queue.coalesce(1).orderBy(F.desc("message_id")))
    records = reversed_records.withColumns(
        {
            "offset": F.monotonically_increasing_id(),
            "timestamp": F.lit(timestamp_at(9000)),
        }
    )
    assert_same_rows(from_records(records), collect_rows(queue))
    headerless = from_records(records.withColumn("headers", F.slice("headers", 1, 0)))
    assert_same_rows(
        headerless.select("message_id", "sent_at"),
        [(offset << 12, timestamp_at(9000)) for offset in range(5)],
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu"])
def test_parses_only_valid_iso_timestamps_with_time_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    timestamp = datetime(2026, 3, 9, 10, 11, 12, tzinfo=UTC)
    valid = {
        "2026-03-09T10:11:12Z": timestamp,
        "2026-03-09T10:11:12+00:00Z": timestamp,
        "2026-03-09T09:41:12-00:30": timestamp,
        "2026-03-10T09:41:12+23:30": timestamp,
        "2026-03-09T10:11:12.5+00:00": timestamp.replace(microsecond=500_000),
        "2026-03-09T04:11:12.000001-06:00": timestamp.replace(microsecond=1),
    }
    invalid_suffixes = [
        "",
        "z",
        "Z ",
        "Z\n",
        ".Z",
        ".1234567Z",
        "+01:00Z",
        "+0100",
        "+24:00",
        "+01:60",
    ]
    invalid = [
        *(f"2026-03-09T10:11:12{suffix}" for suffix in invalid_suffixes),
        *(
            "2026-02-30T10:11:12Z",
            "2026-03-09T24:00:00Z",
            "2026-03-09T10:11:60+00:00",
            "2026-03-09 10:11:12Z",
        ),
        *("1772247260", "", None),
    ]
    df = frame(spark, [(text,) for text in [*valid, *invalid]], "text string")
    parsed = df.withColumn("time", parse_iso_timestamp(F.col("text")))
    assert_same_rows(parsed, (valid | dict.fromkeys(invalid)).items())


def test_time_functions_use_utc_even_before_epoch(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    df = frame(spark, [(timestamp,)], "time timestamp")
    result = df.select(
        utc_floor("time", 3600), utc_date("time"), format_iso_timestamp("time")
    )
    assert collect_rows(result) == [
        (
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            timestamp.date(),
            timestamp.isoformat(),
        )
    ]
