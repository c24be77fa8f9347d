"""Tests for payload decoding and validation. The corrupted payloads are synthetic."""

import json
import re
from decimal import Decimal
from random import Random

from playhead.operators.decoding import decode_payloads
from playhead.operators.validation import (
    REJECT_RULES,
    classify_records,
    dead_letters,
    parse_valid_events,
)
from playhead.plans.ingestion.families import dead_letter_families
from playhead.plans.ingestion.load import dead_letter_repair, ingest_events
from playhead.plans.ingestion.reports import payload_field_profile
from playhead.sinks.ingested import IngestedTables
from playhead.sinks.tables import Table
from playhead.sources.tables import read_table
from tests.odd_tables import PAYLOADS
from tests.support import ABSENT, at, make_payload, record, collect_sorted_rows


def make_playback_log(spark, tables, payloads):
    data_dir = tables(playback_records=[record(payload) for payload in payloads])
    return read_table(spark, data_dir, "playback_records")


def collect_in_seq_order(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df, "seq", *columns)]


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_leading_object(text):
    """Parse the leading JSON object with Python's parser, or return None if there is none."""
    decoder = json.JSONDecoder(
        parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
    )
    try:
        value, _ = decoder.raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_decode(payload):
    """Return the expected `readable` flag, string field `t` and integer field `n` of a payload."""
    unreadable = (False, None, None)
    fields = parse_leading_object(payload)
    if fields is None or isinstance(fields.get("t"), (dict, list)):
        return unreadable
    text, number = fields.get("t"), fields.get("n")
    text = json.dumps(text) if isinstance(text, bool) else text
    if number is None or number == "":
        return True, text, None
    is_numeric = isinstance(number, RawJsonNumber) or re.fullmatch(
        r"[+-]?[0-9]+", str(number)
    )
    if is_numeric and -(2**31) - 1 < Decimal(number) < 2**31:
        return True, text, int(Decimal(number))
    return unreadable


def generate_mutated_payloads(count):
    rng = Random(1)
    values = r"""
        null true false 0 -0 7 -12 1.50 -0.9 1e3 2E-1 1e999 2147483647 2147483648 -2147483648.5
        0.99999999999999999 -0.99999999999999999 2147483647.9999999 9.9999999999999999e-1 0e999
        "" "a" "12" "+7" "-007" "1.5" "1e3" "true" ":" "a:1" "{}" "[1" "\"" "\\" "\u0031" "\u00e9"
        {} [] [1,"x"] {"t":1.0,"n":{"n":"x"}}""".split()
    for _ in range(count):
        names = rng.choices(
            ['"t"', '"n"', '"x"', '"T"', r'"\u0074"'], k=rng.randrange(5)
        )
        colon = rng.choice([":", ": ", " :\n"])
        payload = (
            "{" + ",".join(name + colon + rng.choice(values) for name in names) + "}"
        )
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            position = rng.randrange(len(payload) + 1)
            inserted = rng.choice(["", *'"\\{}[]:,01.-e n\t\x01'])
            payload = (
                payload[:position] + inserted + payload[position + rng.randrange(2) :]
            )
        yield payload


def test_decoding_matches_standard_parser_on_mutated_payloads(spark, tables):
    payloads = list(generate_mutated_payloads(30_000))
    decoded_df = decode_payloads(
        make_playback_log(spark, tables, payloads), {"t": "string", "n": "int"}
    )
    results = zip(
        payloads, collect_in_seq_order(decoded_df, "readable", "t", "n"), strict=True
    )
    assert [
        (payload, actual)
        for payload, actual in results
        if actual != reference_decode(payload)
    ] == []


def test_field_profile_counts_only_fields_of_well_formed_payloads(spark, tables):
    payloads = list(generate_mutated_payloads(10_000))
    profile_df = payload_field_profile(
        spark, tables(playback_records=list(map(record, payloads)))
    )
    expected = sum(len(parse_leading_object(payload) or {}) for payload in payloads)
    assert (
        sum(count for (count,) in collect_sorted_rows(profile_df, "records"))
        == expected
    )


def test_classification_assigns_first_matching_reject_reason(spark, tables):
    classified_df = classify_records(
        make_playback_log(spark, tables, [payload for payload, _ in PAYLOADS])
    )
    assert collect_in_seq_order(classified_df, "record_value", "reason") == PAYLOADS


def test_event_time_applies_utc_offset_and_truncates_to_microseconds(spark, tables):
    timestamps = ["2025-01-06T12:00:00.123456789+02:00", "2025-01-06T06:30:00-03:30"]
    events_df = parse_valid_events(
        make_playback_log(
            spark, tables, [make_payload(timestamp=ts) for ts in timestamps]
        )
    )
    assert collect_in_seq_order(events_df, "event_ts") == [
        (at(microseconds=123456),),
        (at(),),
    ]


def test_custom_reject_rule_is_applied(spark, tables):
    records_df = make_playback_log(
        spark, tables, [make_payload(bitrate_kbps=-1), make_payload(), "{}"]
    )
    rejected_df = dead_letters(
        classify_records(records_df, REJECT_RULES | {"bad_bitrate": "bitrate_kbps < 0"})
    )
    assert collect_in_seq_order(rejected_df, "label") == [
        ("bad_bitrate",),
        ("champ requis absent ou null",),
    ]


def test_reingestion_overwrites_events_and_dead_letters(spark, tables, target):
    ingest_events(
        spark, tables(playback_records=[record(make_payload()), record("old")]), target
    )
    ingest_events(spark, tables(playback_records=[record("", key=None)]), target)
    ingested_tables = IngestedTables(spark, target)
    assert ingested_tables.events().isEmpty()
    assert collect_sorted_rows(
        ingested_tables.dead_letters(), "key", "reason", "raw"
    ) == [(None, "unreadable", "")]


def test_repair_leaves_unrecoverable_dead_letters_unchanged(spark, tables, target):
    unrecoverable = ["not json", make_payload(device=" fridge ")]
    payloads = [make_payload(), make_payload(device=" tv "), *unrecoverable]
    data_dir = tables(playback_records=list(map(record, payloads)))
    recovered_df = dead_letter_repair(spark, data_dir, target)
    assert collect_sorted_rows(recovered_df, "reason", "device") == [
        ("unknown_enum", "TV")
    ]
    remaining_df = Table(spark, f"{target}/remaining_dead_letters").read()
    assert collect_in_seq_order(remaining_df, "raw") == [
        (payload,) for payload in unrecoverable
    ]


def test_dead_letters_are_grouped_into_families_by_error(spark, tables):
    payloads_by_family = {
        "object cut off": [make_payload()[:130], make_payload()[:150]],
        "text: timeout after # ms": ["timeout after 31 ms", "timeout after 4000 ms"],
        "no payload": [None],
        "object in single quotes": [make_payload().replace('"', "'")],
        "content_id is an array": [
            make_payload(content_id=["a"]),
            make_payload(content_id=[]),
        ],
        "position_seconds is an unusable string": [
            make_payload(position_seconds="n/a")
        ],
        "user_id is missing; position_seconds is negative": [
            make_payload(user_id=ABSENT, position_seconds=-1)
        ],
        "region has the wrong case": [
            make_payload(region="apac"),
            make_payload(region="Eu-Fr"),
        ],
        'timestamp looks like "9999-99-99"': [make_payload(timestamp="2025-01-06")],
    }
    payloads = [
        make_payload(),
        *(payload for members in payloads_by_family.values() for payload in members),
    ]
    families_df = dead_letter_families(
        spark, tables(playback_records=list(map(record, payloads)))
    )
    assert collect_sorted_rows(families_df, "family", "records", "example") == sorted(
        (family, len(members), members[0])
        for family, members in payloads_by_family.items()
    )
    assert (
        dict(collect_sorted_rows(families_df, "family", "main_device"))[
            "object cut off"
        ]
        == "TV"
    )
