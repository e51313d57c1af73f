"""Small test tables of edge-case rows. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import LARGEST_ID, SMALLEST_ID, create_arrow_table
from tricorn.sources.tables import SCHEMAS

HUB_VERTEX = 3
VERTEX_IDS = [SMALLEST_ID, -7, *range(28), 2**40, LARGEST_ID]

# Daylight saving time starts in North America on this date, so local time skips an hour.
START_TIME = datetime(2025, 3, 9)

FILE_NAMES = [
    "007",
    "B.txt",
    "_hidden",
    "a b+c%20.txt",
    "a.txt",
    "x=1",
    "é.txt",
    "～.txt",
    "😀.txt",
]

IRREGULAR_EDGE_LINES = [
    "",
    " \t ",
    "7",
    "8,9",
    "1\xa02",
    "4 5 6",
    "# a note",
    "+3\f001",
    "\t2\t 3  ",
    "5 5\r",
    "-0 +0",
    "0" * 30 + "4 3",
    "# note",
    "src dst",
    "1.0 2",
    "1e3 2",
    "\v1 2",
    "1 2\x85",
    "1 2\x00",
    "١ 2",
    "- 1",
    "+-1 2",
    f"{LARGEST_ID + 1} 1",
    f"1 {SMALLEST_ID - 1}",
]

IRREGULAR_KEYED_LINES = [
    "",
    "\t ",
    "1,2",
    "1,2 x",
    "1,2\t1.0",
    "1,2\t+0",
    "1,2 2 extra",
    "1,2\t-1\r",
    "2,1\t0",
    "2,1\t1",
    "01,2\t0",
    "01,2\t1",
    "1;2\t0",
    "1;2\t1",
    "5,\t0",
    "5,\t1",
    "21\t0",
    "21\t1",
    "1,2,3\t0",
    "1,2,3\t1",
    "-3,4\t0",
    "-3,4\t1",
    "6,6\t0",
    "6,6\t1",
    f"1,2\t{LARGEST_ID + 1}",
]

SUBTOTAL_LINES = [
    "0\t4",
    "0\t4",
    "00\t1",
    "+0\t-1",
    "fix\t5",
    "Fix\t5",
    "Fix\t-5",
    f"over\t{LARGEST_ID}",
    "over\t1",
    f"back\t{LARGEST_ID}",
    "back\t9",
    "back\t-10",
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every table to ``data_dir`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return data_dir


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    edges = _edges(rng)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.08 else value

    def generate_timestamp() -> datetime:
        return START_TIME + timedelta(
            days=rng.choice([0, 0, 0, 1, 3]), minutes=30 * rng.randrange(8)
        )

    def assign_to_files(lines: list[str]) -> list[tuple]:
        offsets = rng.sample(range(10**6), len(lines))
        return [
            (rng.choice(FILE_NAMES), offset, line)
            for offset, line in zip(offsets, lines)
        ]

    events = []
    for event_id in range(260):
        src, dst = rng.choice(edges) if event_id % 3 else rng.sample(range(7), 2)
        op = rng.choice(
            ["follow", "follow", "follow", "unfollow", "unfollow", "Follow", "mute"]
        )
        event_time = generate_timestamp()
        received_time = event_time + timedelta(
            hours=rng.choice([-1, 0, 0, 24, 24.5, 100])
        )
        events.append(
            (
                event_id,
                maybe_null(src),
                dst,
                maybe_null(op),
                maybe_null(event_time),
                received_time,
            )
        )

    ages = [timedelta(days=days) for days in (0, 0, 0, 7, 30, 400)]
    regions = [
        "North",
        " north ",
        "NORTH",
        "\tnorth",
        "Ödland",
        "ソル",
        "Unknown",
        "",
        "  ",
        None,
    ]
    pair_lines = [
        f"{min(e)},{max(e)}\t{rng.choice([0, 1, 1])}" for e in rng.choices(edges, k=200)
    ]
    edge_lines = [f"{u}\t{v}" for u, v in edges]
    return {
        "edge_lines": assign_to_files(edge_lines + IRREGULAR_EDGE_LINES)
        + [("blank", 0, "")],
        "pair_lines": assign_to_files(pair_lines + IRREGULAR_KEYED_LINES),
        "subtotal_lines": assign_to_files(SUBTOTAL_LINES + IRREGULAR_KEYED_LINES),
        "graph_files": [
            ("large", "\n".join(f"{u} {v}" for u, v in edges)),
            ("line ends", "1 2\r2 3\r\n3 1\n\n1 1\n4 5 6"),
            ("same ids", "1 2\n2 3\n"),
            ("bad", "1 2\r\n\r2 3\n3 1\nx y\n1 z"),
            ("empty", ""),
            ("unreadable", None),
        ],
        "follow_edges": [
            (maybe_null(u), v, maybe_null(generate_timestamp() - rng.choice(ages)))
            for u, v in edges
        ]
        + [
            (1, None, None),
            (None, None, START_TIME),
            *[(HUB_VERTEX, 9, START_TIME)] * 12,
        ],
        "follow_events": events + rng.choices(events, k=20),
        "accounts": [
            (i, rng.choice(regions), maybe_null(i % 3 == 0))
            for i in [*VERTEX_IDS[2:], 77]
        ],
        "group_members": [
            (rng.choice([1, 1, 1, 2, 3]), rng.choice(VERTEX_IDS)) for _ in range(90)
        ]
        + [(group, HUB_VERTEX) for group in range(12)]
        + [(1, None), (50, None), (51, 99)],
        "follow_offers": [
            (
                i,
                maybe_null(rng.choice(VERTEX_IDS)),
                rng.choice([HUB_VERTEX, 99, *VERTEX_IDS[:9]]),
                maybe_null(i % 2 == 0),
            )
            for i in range(-10, 110)
        ],
        "lineitem": [
            (
                rng.choice([0, rng.randrange(25)]),
                maybe_null(rng.choice(VERTEX_IDS)),
                maybe_null(i % 3),
            )
            for i in range(140)
        ],
    }


def _edges(rng: random.Random) -> list[tuple[int, int]]:
    """Generate a hub, a clique, random edges, self-loops and two small components, with duplicates."""
    edges = [(HUB_VERTEX, vertex) for vertex in VERTEX_IDS]
    edges += combinations([SMALLEST_ID, 0, 1, 2, 10, LARGEST_ID], 2)
    edges += [tuple(rng.choices(VERTEX_IDS, k=2)) for _ in range(70)]
    edges += [(0, 0), (100, 101), (101, 102), (102, 100), (200, 201), (300, 300)]
    return [edge[:: rng.choice([1, -1])] for edge in edges + rng.choices(edges, k=70)]
