"""Tests that compare reports on small inputs with hand-calculated results."""

import pytest

from playhead.domain import UNKNOWN_GENRE, UNKNOWN_TITLE
from playhead.jobs import JOBS
from tests.support import (
    START,
    at,
    make_event,
    make_catalog_record,
    record,
    collect_sorted_rows,
    write_tables,
)

DAY = START.date()


def make_storm_incident(incident_id, start, end=None, kind="buffering_storm"):
    incident = {
        "incident_id": incident_id,
        "incident_kind": kind,
        "started_ts": start,
        "ended_ts": end,
    }
    return incident | {"content_id": "c1", "region": "APAC"}


def make_viewing_history(user_id, *content_ids):
    return [
        make_event(time=at(n), user_id=user_id, content_id=content_id)
        for n, content_id in enumerate(content_ids)
    ]


# Thirty buffering events across three users, one per second.
BUFFERINGS = [
    make_event("BUFFERING", at(seconds=n), user_id=f"u{n % 3}") for n in range(30)
]

# Job name -> (input tables, expected rows).
CASES = {
    "past_grace_events": (
        {
            "playback_events": [
                make_event(time=at(183)),
                make_event(time=at(0), record_ts=at(184), seq=-1),
                make_event("BUFFERING", at(3), record_ts=at(184)),
                make_event("BUFFERING", at(0.5), record_ts=at(185), seq=-2),
                make_event("BUFFERING", at(1), record_ts=at(185)),
            ]
        },
        [(-2, "BUFFERING", at(0.5), at(3), 1), (-1, "PLAY", at(0), at(183), 3)],
    ),
    "catalog_history": (
        {
            "catalog_records": [
                make_catalog_record("c1", at(0), title="A"),
                make_catalog_record("c1", at(1), title="A"),
                make_catalog_record("c1", at(2), title="B"),
                record(None, at(2), "c1"),
                record("not json", at(3), "c1"),
                make_catalog_record("c1", at(4), title="B"),
            ]
        },
        [
            ("c1", 1, "A", None, None, None, None, at(0), at(2)),
            ("c1", 2, "B", None, None, None, None, at(2), at(2)),
            ("c1", 3, "B", None, None, None, None, at(4), None),
        ],
    ),
    "plays_catalog_as_of": (
        {
            "playback_events": [
                make_event(time=at(n), event_id=f"p{n}") for n in range(3)
            ],
            "catalog_records": [
                make_catalog_record("c1", at(1), title="A"),
                record(None, at(2), "c1"),
            ],
        },
        [
            ("p0", "c1", at(0), False, UNKNOWN_TITLE, UNKNOWN_GENRE),
            ("p1", "c1", at(1), True, "A", None),
            ("p2", "c1", at(2), False, UNKNOWN_TITLE, UNKNOWN_GENRE),
        ],
    ),
    "alert_incident_match": (
        {
            "playback_events": [*BUFFERINGS, make_event("BUFFERING", at(seconds=50))],
            "incident_log": [
                make_storm_incident(1, at(-5), at(0)),
                make_storm_incident(2, at(1)),
                make_storm_incident(3, at(0), kind="dns"),
            ],
        },
        [(1, True, 1, at(seconds=29), 31), (2, False, 0, None, None)],
    ),
    "storm_impact": (
        {
            "playback_events": [
                *BUFFERINGS,
                make_event("STOP", at(2.9), user_id="u0", region="EU-FR"),
                make_event("STOP", at(3), user_id="u1"),
                make_event("STOP", at(seconds=1), user_id="u2"),
            ]
        },
        [("c1", "APAC", at(0), 3, 1, 1 / 3)],
    ),
    "peak_concurrent_sessions": (
        {
            "playback_events": [
                *(make_event(time=at(n), user_id="long") for n in (40, 70)),
                *(make_event(time=at(n), user_id="twice") for n in (9, 40)),
            ]
        },
        [(at(0), 3, 2, at(40)), (at(60), 1, 1, at(60))],
    ),
    "session_summary_daily": (
        {
            "playback_events": [
                make_event(time=at(0)),
                make_event(time=at(2), content_id="c2", device="WEB"),
                make_event(time=at(33)),
            ]
        },
        [(DAY, "TV", 2, 1, 0, 120_000, 1.5)],
    ),
    "playback_quality_daily": (
        {
            "playback_events": [
                make_event("BUFFERING"),
                *(
                    make_event("HEARTBEAT", at(seconds=second), bitrate_kbps=bitrate)
                    for second, bitrate in ((0, 3000), (30, 0), (60, 2000), (121, 1000))
                ),
            ]
        },
        [(DAY, "APAC", "TV", 4, 1, 30.0, 2000.0, 1)],
    ),
    "genre_inference": (
        {
            "playback_events": [
                *make_viewing_history("u1", "war", "near", "far"),
                *make_viewing_history("u2", "near", "art"),
                *make_viewing_history("u3", "alone"),
            ],
            "catalog_records": [
                make_catalog_record("war", genre="War"),
                make_catalog_record("art", genre="Art"),
            ],
        },
        [("alone", None, None), ("far", "Art", 2), ("near", "Art", 1)],
    ),
    "stream_startup_stalls": (
        {
            "playback_events": [
                make_event(time=at(0), record_ts=at(180), event_id="late play"),
                make_event(time=at(0), record_ts=at(181)),
                *(
                    make_event("BUFFERING", at(seconds=second))
                    for second in (-1, 0, 29, 30)
                ),
                make_event("BUFFERING", at(seconds=5), device="WEB"),
            ]
        },
        [("late play", "u1", "c1", at(0), 2, at(0))],
    ),
}


@pytest.fixture(scope="module")
def results(cases, tmp_path_factory):
    make_temp_dir = tmp_path_factory.mktemp
    data_dirs = {
        name: write_tables(make_temp_dir(name), **inputs)
        for name, (inputs, _) in CASES.items()
    }
    return cases(
        lambda spark, name: collect_sorted_rows(JOBS[name](spark, data_dirs[name]))
    )


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(request, results, name):
    assert results[request.node.nodeid].result() == CASES[name][1]
