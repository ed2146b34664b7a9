"""A small dataset of edge-case and malformed rows. All names and corrupted lines are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from spokewise.queries.inputs import ANCHOR, PERIOD
from spokewise.sources.tables import SCHEMAS
from tests.brute_force import make_edge_case_graph
from tests.support import NOON, arrow_table, make_ride

LOCAL_POSITIONS = {
    ANCHOR: (40.7003, -74.0011),
    "jc013": (40.7003, -74.0011),
    "JC013 ": (40.7021, -74.0034),
    "Aa": (40.7112, -73.9923),
    "BB": (40.7112, -73.9923),
    "51.10": (40.7207, -73.9871),
    "51.1": (40.7231, -74.0143),
    "ØF1": (40.6913, -74.0207),
    "🚲": (40.6859, -73.9941),
    "～": (40.7377, -73.9702),
}
REMOTE_POSITIONS = {
    "east": (10.0, 179.9991),
    "west": (10.0007, -179.9993),
    "pole-a": (89.9991, 20.0),
    "pole-b": (89.9987, -150.0),
    "nowhere": (95.0, 200.0),
    "nowhere-too": (95.0, 200.0),
    "alone": (0.0, 0.0),
}
POSITIONS = LOCAL_POSITIONS | REMOTE_POSITIONS


def _make_ride_with_coordinates(
    src: str | None,
    dst: str | None,
    start: datetime = NOON,
    seconds: float = 300,
    **overrides: object,
) -> tuple:
    coordinates = (
        *POSITIONS.get(src, (40.7005, -74.0013)),
        *POSITIONS.get(dst, (40.7114, -73.9921)),
    )
    coordinate_fields = dict(
        zip(("start_lat", "start_lng", "end_lat", "end_lng"), coordinates)
    )
    return make_ride(src, dst, start, seconds, **coordinate_fields | overrides)


def _make_rides() -> list[tuple]:
    rng = random.Random(5)
    pairs = [
        (ANCHOR, "Aa"),
        (ANCHOR, "BB"),
        ("Aa", "BB"),
        ("BB", "Aa"),
        ("Aa", "51.10"),
        ("BB", "51.10"),
    ]
    pairs += [
        (ANCHOR, "jc013"),
        ("jc013", ANCHOR),
        ("jc013", "JC013 "),
        ("51.10", "～"),
        ("51.10", "🚲"),
    ]
    pairs += [
        ("ØF1", ANCHOR),
        ("JC013 ", "51.1"),
        ("51.1", "51.10"),
        ("🚲", ANCHOR),
        (ANCHOR, ANCHOR),
    ]
    regular_rides = [
        _make_ride_with_coordinates(
            *pair,
            datetime(2021, 11, 20) + timedelta(minutes=rng.randrange(100_000)),
            rng.randrange(60, 2000),
            ride_id=f"r{index}",
            rideable_type=rng.choice(["classic", "electric", None]),
            member_casual=rng.choice(["member", "casual", "Member", None]),
        )
        for index, pair in enumerate(pairs * 5)
    ]
    edge_case_rides = [
        *(
            _make_ride_with_coordinates(*pair)
            for pair in [
                ("east", "west"),
                ("pole-a", "pole-b"),
                ("nowhere", "nowhere-too"),
            ]
        ),
        _make_ride_with_coordinates(
            "alone",
            "alone",
            datetime(2022, 6, 1),
            start_station_name=None,
            end_station_name=None,
        ),
        _make_ride_with_coordinates(
            "east", "west", start_station_name=None, end_station_name='West, "the" quay'
        ),
        _make_ride_with_coordinates(ANCHOR, "Aa", PERIOD.start, 0),
        _make_ride_with_coordinates(
            ANCHOR, "Aa", PERIOD.end - timedelta(seconds=10), 10
        ),
        _make_ride_with_coordinates(
            ANCHOR, "Aa", PERIOD.end - timedelta(seconds=10), 10.000001
        ),
        _make_ride_with_coordinates(ANCHOR, "BB", datetime(2022, 1, 20), -70 * 86400),
        _make_ride_with_coordinates("Aa", "51.10", seconds=0.0004),
        _make_ride_with_coordinates(
            "Aa", "51.10", NOON + timedelta(minutes=30), 200_000, end_lat=40.9
        ),
        _make_ride_with_coordinates(
            "Aa", "51.10", datetime(2022, 3, 13, 2, 30), 3600.5
        ),
        _make_ride_with_coordinates("Aa", "51.10", datetime(2021, 11, 7, 0, 50), 7200),
        _make_ride_with_coordinates(
            "Aa", "BB", datetime(1969, 12, 31, 23, 59, 59, 999_400), 0.0012
        ),
        _make_ride_with_coordinates(ANCHOR, None),
        _make_ride_with_coordinates("", "ØF1", ride_id=None),
        _make_ride_with_coordinates(
            None,
            None,
            start_lat=10.0003,
            start_lng=-180.0,
            end_lat=95.0,
            end_lng=200.0,
            ended_at=None,
        ),
        _make_ride_with_coordinates(ANCHOR, "ghost", start_lat=math.nan),
        _make_ride_with_coordinates(ANCHOR, "ghost", start_lat=math.nan),
        _make_ride_with_coordinates(None, "ghost", start_lng=math.inf, end_lat=None),
        (None,) * 13,
        (None,) * 13,
    ]
    # Rides without station IDs: starts are scattered across the antimeridian, ends are densely clustered.
    dockless_rides = [
        _make_ride_with_coordinates(
            None,
            "",
            start_lat=rng.uniform(10, 10.006),
            start_lng=(rng.uniform(179.997, 180.003) + 180) % 360 - 180,
            end_lat=rng.uniform(40.8, 40.8004),
            end_lng=rng.choice([-74, -73.9985]) + rng.uniform(0, 0.0004),
        )
        for _ in range(40)
    ]
    all_rides = (
        regular_rides
        + edge_case_rides
        + dockless_rides
        + [_make_ride_with_coordinates("51.1", "51.10", ride_id="copied")] * 50
    )
    rng.shuffle(all_rides)
    return all_rides


def _to_line_records(file_prefix: str, lines: list[str]) -> list[tuple]:
    return [
        (f"{file_prefix} {index % 2}.txt", index // 2 + 1, line)
        for index, line in enumerate(lines)
    ]


def _make_ride_lines() -> list[str]:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(_make_rides())
    valid_line = "x,classic,2021-12-6 0:0:0,2021-12-06 00:10:00 local,A,JC013,B,Aa,40.7,-74,4.07e1,-74.,member"
    malformed_lines = [
        valid_line.replace("12-6", "11-31"),
        valid_line.replace("40.7", "n/a"),
        valid_line.removesuffix("member"),
        valid_line[:40],
    ]
    unclosed_quote_line = valid_line.replace("member", '"cut, off ')
    return [
        "",
        "," * 12,
        valid_line,
        valid_line + ",extra",
        unclosed_quote_line,
        *malformed_lines,
        *buffer.getvalue().splitlines(),
    ]


def _make_revisions() -> list[tuple]:
    null_fields = (None,) * 12
    station_update = (
        2,
        NOON,
        False,
        *_make_ride_with_coordinates("～", "new", ride_id="r0"),
    )
    return [
        (1, NOON, False, *_make_ride_with_coordinates("Aa", "ØF1", ride_id="r0")),
        station_update,
        station_update,
        (3, NOON + timedelta(days=1), True, "copied", *null_fields),
        (4, NOON, False, *_make_ride_with_coordinates("Aa", "east", ride_id="copied")),
        (5, NOON, True, "unknown", *null_fields),
        (6, NOON, True, "r", *null_fields),
        (7, NOON, False, *_make_ride_with_coordinates(ANCHOR, "51.1", ride_id="late")),
    ]


def _tables() -> dict[str, list[tuple]]:
    users, edges = make_edge_case_graph(seed=2)
    profiles = [
        (user, f"user{user % 30}", f"nick{user}") for user in users if user % 11
    ]
    profiles += [
        (7, None, None),
        (8, "user8", ""),
        (8, "user8", None),
        (9, "user9", "nick9"),
        (500, None, "é" * 2000),
    ]
    routes = [
        None,
        [],
        [ANCHOR],
        [ANCHOR, ANCHOR],
        [None, None],
        ["ghost", "ghost"],
        ["Aa", None, "alone"],
    ]
    routes += [
        [ANCHOR, "Aa", "Aa", "BB", "51.10"],
        ["Aa", "51.10", "🚲", ANCHOR],
        ["Aa", "BB"],
        ["Aa", ANCHOR],
    ]
    routes += [
        ["jc013", "JC013 ", "51.1", "51.10", "🚲", ANCHOR] * laps for laps in (20, 3, 2)
    ]
    routes += [["Aa", "BB", "BB", "", "51.1", "51.10"]] * 3
    periods = [(PERIOD.start, PERIOD.end)] * 2 + [
        (PERIOD.end, PERIOD.start),
        (PERIOD.start, PERIOD.start),
    ]
    periods += [
        (datetime(1900, 1, 1), datetime(2200, 1, 1)),
        (datetime(2001, 1, 1), datetime(2001, 2, 1)),
    ]
    malformed_user_lines = [
        "",
        "id,name",
        "1.0,x",
        " 5,x",
        f"{2**63},x",
        "600",
        "601,,",
        "602,a,b,c",
    ]
    malformed_edge_lines = [
        "",
        "# 1 2",
        "1",
        "1  2",
        "1\t2",
        "1,2",
        "1 2 3",
        "1 2 ",
        "1 2e0",
    ]
    return {
        "rides": _make_rides(),
        "ride_lines": _to_line_records("rides", _make_ride_lines()),
        "ride_revisions": _make_revisions(),
        "planned_routes": list(enumerate(routes)),
        "anchor_stations": list(
            enumerate([ANCHOR, ANCHOR, "jc013", "BB", "Aa", "alone", "ghost", None])
        ),
        "report_periods": [
            (period_id, *bounds) for period_id, bounds in enumerate(periods)
        ],
        "user_profiles": profiles,
        "follow_edges": edges,
        "user_lines": _to_line_records(
            "users",
            [
                f"{user_id},{name or ''},{nickname or ''}"
                for user_id, name, nickname in profiles
            ]
            + malformed_user_lines,
        ),
        "follower_lines": _to_line_records(
            "edges", [f"{src} {dst}" for src, dst in edges] + malformed_edge_lines
        ),
        "watched_names": [
            ("user7",),
            ("user7",),
            ("user3",),
            ("User4",),
            ("user10",),
            ("user0",),
            ("nobody",),
        ],
    }


def write_dataset(output_dir: Path, *, empty: bool = False) -> Path:
    """Write each edge-case table to a directory as Parquet. If ``empty`` is set, write the schemas with no rows."""
    for name, records in _tables().items():
        pq.write_table(
            arrow_table([] if empty else records, SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return output_dir
