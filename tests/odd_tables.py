"""Small input tables that cover the edge cases of every rule. All data is synthetic,
including the deliberately corrupted payloads and lines."""

import json
from datetime import datetime, timedelta
from random import Random

from playhead.domain import ALLOWED_VALUES
from tests.support import (
    ABSENT,
    at,
    make_event,
    make_catalog_record,
    make_payload,
    record,
    sent,
)

TICK = timedelta(microseconds=1)

USERS = ["guest"] * 6 + [
    "",
    " u1",
    "U1",
    "\u00e9",
    "e\u0301",
    *(f"u{n}" for n in range(8)),
]
CONTENTS = ["hit"] * 5 + ["", "c1 ", "C1", "a|b", "7"]
CONTENTS += ['q"\\\x1f', "\uffee", "\U0001f3ac", "c1", "c2"]
GENRES = ["DRAMA", "drama", "", None, "genre inconnu", "it's", "\U0001f3ac"]

# Durations that fall on, or just either side of, rule thresholds once jittered by one TICK.
EVENT_GAP_SECONDS = [0, 0, 1, 29, 30, 30, 30, 60, 90, 1800]
ARRIVAL_DELAY_SECONDS = [0] * 12 + [
    -5,
    -400,
    120,
    180,
    1800,
    10_800,
    10_860,
    11_100,
    11_400,
    40_000,
]

# (payload, expected rejection reason). The reason is None for valid payloads.
PAYLOADS = [
    (make_payload(), None),
    (make_payload(content_id="", bitrate_kbps=ABSENT), None),
    (make_payload(content_id=7, position_seconds="12", bitrate_kbps=-1), None),
    (make_payload(content_id=True, position_seconds=12.9, bitrate_kbps=""), None),
    (make_payload(content_id='{"id": 1}', position_seconds=-0.5), None),
    (
        make_payload(
            debug={"event_type": "STOP", "note": "a } inside"}, Region="x", _corrupt="y"
        ),
        None,
    ),
    (make_payload(timestamp="2025-01-06T12:00:00.123456789+02:00"), None),
    (make_payload(timestamp="2025-01-05T16:00:00-18:00"), None),
    (make_payload(timestamp="1969-12-31T23:59:59.9999Z"), None),
    (make_payload(trace='a "b"\n' * 12_000), None),
    (make_payload().replace("PLAY", "PL\\u0041Y"), None),
    (
        make_payload().replace(
            "{", '{"content_id": [1], "x": {"k": 1, "k": 2}, "x": 1.0, ', 1
        ),
        None,
    ),
    (f" \r\n\t{make_payload()} and more", None),
    (make_payload() + make_payload(), None),
    (None, "unreadable"),
    ("", "unreadable"),
    ("  ", "unreadable"),
    ("null", "unreadable"),
    ("42", "unreadable"),
    ("gateway \x01\x1f\x7f\u2028 timed out \\u001f", "unreadable"),
    (f"[{make_payload()}]", "unreadable"),
    (make_payload()[:-1], "unreadable"),
    (make_payload()[:-1] + ",}", "unreadable"),
    (make_payload().replace('"', "'"), "unreadable"),
    (make_payload().replace(": 0,", ": 01,"), "unreadable"),
    (make_payload(extra=float("nan")), "unreadable"),
    (make_payload(content_id={"id": "c1"}), "unreadable"),
    (make_payload(device=["TV"]), "unreadable"),
    (make_payload(position_seconds="twelve"), "unreadable"),
    (make_payload(position_seconds="12.5"), "unreadable"),
    (make_payload(position_seconds=" 12"), "unreadable"),
    (make_payload(position_seconds=2**31), "unreadable"),
    (make_payload(bitrate_kbps=True), "unreadable"),
    ("{}", "missing_field"),
    (make_payload(user_id=ABSENT), "missing_field"),
    (make_payload(user_id=None, device=" tv"), "missing_field"),
    (make_payload(timestamp=None), "missing_field"),
    (
        make_payload(content_id=ABSENT, position_seconds=-1, event_type="PLAYY"),
        "missing_field",
    ),
    (make_payload()[:-1] + ', "event_id": null}', "missing_field"),
    (make_payload(position_seconds=-1), "out_of_range"),
    (make_payload(position_seconds=""), "out_of_range"),
    (make_payload(position_seconds=ABSENT, device="FRIDGE"), "out_of_range"),
    (make_payload(timestamp="yesterday"), "out_of_range"),
    (make_payload(timestamp=1736157600000), "out_of_range"),
    (make_payload(timestamp="2025-01-06"), "out_of_range"),
    (make_payload(timestamp="2025-01-06T10:00:00"), "out_of_range"),
    (make_payload(timestamp="2025-01-06T10:00:00Z\n"), "out_of_range"),
    (make_payload(timestamp="2025-02-30T10:00:00Z"), "out_of_range"),
    (make_payload(timestamp="2025-01-06T24:00:00Z"), "out_of_range"),
    (make_payload(timestamp="2025-01-06T23:59:60Z"), "out_of_range"),
    (make_payload(timestamp="2025-01-06T10:00:00+18:01"), "out_of_range"),
    (make_payload(event_type="play"), "unknown_enum"),
    (make_payload(event_type="\u017ftop"), "unknown_enum"),
    (make_payload(device="TV\t"), "unknown_enum"),
    (make_payload(region=" eu-fr "), "unknown_enum"),
    (make_payload(region=None), "unknown_enum"),
    (make_payload(device=ABSENT), "unknown_enum"),
]

# (archive line, expected classification).
LINES = [
    ("", "blank"),
    (" \t\x0b\x0c\r", "blank"),
    ("{}", "record"),
    ('  {"key": null, "value": null, "ts_ms": null, "more": [1]} \r', "record"),
    ('{"key": "k", "ts_ms": 0}', "record"),
    ('{"value": "a\\nb\u2028", "ts_ms": 253402300799999}', "record"),
    ("\u00a0", "malformed"),
    ("[]", "malformed"),
    ("null", "malformed"),
    ('{"key": "k", "value": "cut', "malformed"),
    ('{"key": "k"} x', "malformed"),
    ('{"key": "k"},{"key": "k"}', "malformed"),
    ('{"key": "k"}]}', "malformed"),
    ('{"key": 1}', "malformed"),
    ('{"value": {"a": 1, "a": 2}}', "malformed"),
    ('{"ts_ms": "5"}', "malformed"),
    ('{"ts_ms": 5.5}', "malformed"),
    ('{"ts_ms": -1}', "malformed"),
    ('{"ts_ms": 253402300800000}', "malformed"),
    ('{"ts_ms": 99999999999999999999999}', "malformed"),
]

# (content ID, region, minute, buffering count): isolated, sub-threshold, consecutive and linked storms.
STORMS = [
    ("hit", "APAC", 5, 30),
    ("hit", "APAC", 6, 45),
    ("hit", "APAC", 7, 29),
    ("hit", "APAC", 8, 31),
    ("a|b", "APAC", 9, 33),
    ("a|b", "EU-FR", 10, 36),
    ("", "EU-FR", 10, 40),
    ("", "EU-DE", 9, 34),
    ("c2", "EU-DE", 8, 35),
    ("c1", "US-WEST", 839, 38),
    ("c1", "US-WEST", 840, 32),
    ("c2", "EU-ES", 300, 12),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    events = _make_events(rng)
    records = [sent(row) for row in _make_events(rng) + events[:40]]
    keys = [None, "", "u1"]
    records += [
        record(payload, at(n), keys[n % 3])
        for n, (payload, _) in enumerate(PAYLOADS * 2)
    ]
    catalog = _make_catalog(rng)
    events += rng.sample(events, 30)
    rng.shuffle(events)
    return {
        "playback_events": events,
        "playback_records": _with_shuffled_seq(records, rng),
        "catalog_records": _with_shuffled_seq(catalog, rng),
        "archive_lines": _make_archive(records, catalog, rng),
        "view_requests": _make_requests(records, rng),
        "incident_log": _make_incidents(),
    }


def _jittered_duration(seconds: list[int], rng: Random) -> timedelta:
    return timedelta(seconds=rng.choice(seconds)) + rng.choice([0] * 6 + [-1, 1]) * TICK


def _make_events(rng: Random) -> list[dict]:
    rows = []
    event_types = ["HEARTBEAT"] * 4 + list(ALLOWED_VALUES["event_type"])
    for _ in range(170):
        player = {
            "user_id": rng.choice(USERS),
            "content_id": rng.choice(CONTENTS),
            "device": rng.choice(["TV", "WEB"]),
        }
        event_ts = at(rng.choice([0, 0, 40, 690, 830, 1400, 2900]) + rng.randrange(25))
        for step in range(rng.randrange(1, 9)):
            fields = {
                "region": rng.choice(["APAC", "EU-FR", "US-EAST"]),
                "position_seconds": rng.choice([0, 10, 50, 99, 100, 2**31 - 1]),
                "bitrate_kbps": rng.choice([None, 0, -1, 400, 900, 3000, 6500]),
                "record_ts": event_ts + _jittered_duration(ARRIVAL_DELAY_SECONDS, rng),
            }
            rows.append(
                make_event(
                    rng.choice(event_types) if step else "PLAY",
                    event_ts,
                    **player,
                    **fields,
                )
            )
            event_ts += _jittered_duration(EVENT_GAP_SECONDS, rng)

    for content_id, region, minute, buffering_count in STORMS:
        for _ in range(buffering_count):
            event_ts = at(minute, seconds=rng.randrange(60))
            arrival_ts = rng.choice(
                [event_ts] * 20 + [at(minute + 3), at(minute + 3) - TICK]
            )
            viewer = {
                "user_id": rng.choice(USERS),
                "content_id": content_id,
                "region": region,
            }
            rows.append(
                make_event("BUFFERING", event_ts, record_ts=arrival_ts, **viewer)
            )
            if rng.random() < 0.15:
                stop_ts = rng.choice(
                    [event_ts, event_ts - TICK, at(minute + 3), at(minute + 3) - TICK]
                )
                rows.append(make_event("STOP", stop_ts, **viewer))

    for row in rng.sample(rows, 90):
        new_event = make_event(
            record_ts=row["record_ts"]
            + _jittered_duration([0, 0, 60, 10_800, 90_000], rng)
        )
        duplicate = row | {"seq": new_event["seq"], "record_ts": new_event["record_ts"]}
        rows.append(
            rng.choice(
                [duplicate, duplicate, new_event | {"event_id": row["event_id"]}]
            )
        )

    # Add a chain of titles missing from the catalog, an isolated title, and a storm whose window never closes.
    title_chain = ["hit", "x1", "x2", "x3", "x4"]
    rows += [
        make_event("PLAY", at(n), user_id="walker", content_id=c)
        for n, c in enumerate(title_chain)
    ]
    rows.append(make_event("PLAY", user_id="hermit", content_id="island"))
    rows += [make_event("BUFFERING", at(6000, seconds=second)) for second in range(30)]
    return _with_shuffled_seq(rows, rng)


def _with_shuffled_seq(rows: list[dict], rng: Random) -> list[dict]:
    seq_numbers = rng.sample(range(2**40), len(rows))
    return [row | {"seq": seq} for row, seq in zip(rows, seq_numbers, strict=True)]


def _make_catalog(rng: Random) -> list[dict]:
    rows = []
    for key in [*CONTENTS[3:], None]:
        for _ in range(rng.randrange(2, 7)):
            time = at(rng.choice([-60, 0, 10, 10, 700, 840, 3000, 7000]))
            fields = {
                "content_id": "other",
                "title": rng.choice(["One", 'Two "\\\x0b\n', None, 1.5]),
                "genre": rng.choice(GENRES),
                "duration_seconds": rng.choice(
                    [100, 100, "500", 0, -1, None, 2**31 - 1]
                ),
            }
            rows += [
                make_catalog_record(key, time, **fields),
                make_catalog_record(key, time + timedelta(minutes=1), **fields),
            ]
            if rng.random() < 0.4:
                payload = rng.choice(
                    [None, None, "", '{"title": "cut', '{"genre": ["A"]}', "{}"]
                )
                rows.append(
                    record(payload, time + timedelta(minutes=rng.choice([1, 2])), key)
                )
    rows.append(
        make_catalog_record(
            "hit", at(8000), title="Hit", genre="DRAMA", duration_seconds=100
        )
    )
    return [
        *rows,
        record("failed", key="x1"),
        make_catalog_record("x2", at(-9)),
        record(None, key="x2"),
    ]


def _make_archive(records: list[dict], catalog: list[dict], rng: Random) -> list[dict]:
    def to_json_line(row: dict) -> str:
        ts_ms = (row["record_ts"] - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        return json.dumps(
            {"key": row["record_key"], "value": row["record_value"], "ts_ms": ts_ms}
        )

    edge_case_lines = [line for line, _ in LINES]
    rows = []
    for folder_index, folder in enumerate(["day 1+%", "2/x=y"]):
        files = {
            "playback.events.jsonl": [
                *map(to_json_line, records[folder_index::2]),
                *edge_case_lines,
            ],
            "catalog.jsonl": [*map(to_json_line, catalog[folder_index::2])],
            "catalog.b.jsonl": edge_case_lines,
            "blank.jsonl": ["", " "],
            "catalog.jsonl.tmp": edge_case_lines,
            "notes.JSONL": edge_case_lines,
        }
        for name, lines in files.items():
            rows += [
                {
                    "folder": folder,
                    "file_name": name,
                    "line_no": line_no,
                    "line_text": line,
                }
                for line_no, line in enumerate(rng.sample(lines, len(lines)), start=1)
            ]
    return rows


def _make_requests(records: list[dict], rng: Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "content_id": rng.choice([*CONTENTS, "unknown"]),
            "requested_ts": rng.choice(records)["record_ts"]
            + _jittered_duration([0], rng),
        }
        for request_id in range(300)
    ]


def _make_incidents() -> list[dict]:
    storms = [
        ("hit", "APAC", at(5, seconds=59), at(8)),
        ("hit", "APAC", at(6), None),
        ("hit", "APAC", at(7), at(8) - TICK),
        ("hit", None, at(5), at(9)),
        (None, "APAC", at(5), at(9)),
        ("a|b", "APAC", at(9, seconds=40), at(9, seconds=10)),
        ("a|b", "EU-FR", at(11), at(10)),
        ("", "EU-FR", datetime(1970, 1, 1), datetime(9999, 1, 1)),
        ("c1", "US-WEST", at(500), at(840)),
        ("c2", "EU-ES", at(299), at(301)),
    ]
    incidents = [("buffering_storm", *storm) for storm in storms]
    incidents.append(("maintenance", "c2", "EU-DE", at(0), at(60)))
    columns = (
        "incident_id",
        "incident_kind",
        "content_id",
        "region",
        "started_ts",
        "ended_ts",
    )
    return [
        dict(zip(columns, (n, *incident), strict=True))
        for n, incident in enumerate(incidents)
    ]
