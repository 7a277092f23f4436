"""Small input tables with dirty data and edge cases. All accounts, labels and corrupted lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MIN_ID, MAX_ID = -(2**63), 2**63 - 1
HUB_ID = 0
IDS = [HUB_ID, -1, MIN_ID, MAX_ID, -7, 2**32, 2**32 + 1, *range(1, 44)]

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_FILE_LINES = {"file_name": _TEXT, "line_no": _LONG, "line_text": _TEXT}
SCHEMAS = {
    "follow_edges": {"user_id": _LONG, "follower_id": _LONG, "followed_at": _TIME},
    "friend_edges": {
        "user_id": _LONG,
        "friend_id": _LONG,
        "befriended_at": _TIME,
        "messages": _LONG,
    },
    "follow_events": {
        "event_id": _LONG,
        "user_id": _LONG,
        "follower_id": _LONG,
        "kind": _TEXT,
        "event_time": _TIME,
        "arrived_at": _TIME,
    },
    "accounts": {
        "account_id": _LONG,
        "home_area": _TEXT,
        "created_at": _TIME,
        "closed_at": _TIME,
        "spam_label": pa.bool_(),
    },
    "upload_lines": {"upload_id": _LONG, "line_no": _LONG, "line_text": _TEXT},
    "lineitem": {"l_orderkey": _LONG, "l_partkey": _LONG},
    **dict.fromkeys(
        ("edge_lines", "contact_lines", "record_lines", "tally_lines"), _FILE_LINES
    ),
}
SKIPPED_LINES = ["", "   ", "12\t", "1,2", "#c", "1\xa02", "1　2", "\x01\x1f"]
NOT_INTEGER_LINES = [
    "# a b",
    "1, 2",
    "1.5 2",
    "1\x01 2",
    "١ ٢",
    "﻿1 2",
    '"1" "2"',
    "1e3 2",
    "+ 2",
    "1 2\x85",
]
OUT_OF_RANGE_LINES = [f"{MAX_ID + 1} 1", f"1 {MIN_ID - 1}"]


def write(folder: Path, rows: dict[str, list[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``rows`` are written empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read(folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a table as row tuples."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def generate_dirty_pairs(rng: random.Random) -> list[tuple]:
    """Generate a skewed edge list with self-loops, nulls and duplicates.

    The graph has overlapping communities, a hub on about a third of the rows, a path and a disconnected clique.
    """
    communities = [rng.sample(IDS, size) for size in (9, 8, 7, 6, 6, 5, 5, 4)] + [
        IDS[:6]
    ]
    pairs = [
        pair
        for community in communities
        for pair in combinations(community, 2)
        if rng.random() < 0.85
    ]
    pairs += [(b, a) for a, b in pairs if rng.random() < 0.4]
    pairs += [(HUB_ID, rng.choice(IDS)) for _ in range(len(pairs) // 2)]
    pairs += [(vertex, vertex + 1) for vertex in range(43, 48)] + list(
        combinations((900, 901, 902, 903), 2)
    )
    pairs += [(-1, -1), (777, 777), (None, 5), (5, None), (None, None)]
    return pairs + rng.sample(pairs, 20)


def generate_dirty_lines(rng: random.Random, pairs: list[tuple]) -> list[str]:
    """Generate valid but inconsistently formatted lines for the pairs, mixed with lines that readers skip."""
    templates = [
        "{} {}",
        "{}\t{}",
        "  {}   {}  ",
        "\x01{}\x0b\x0c{}\x02",
        "{} {} 0.5 x",
        "{} {:+04d}",
        "{} {}\r",
    ]
    lines = [
        rng.choice(templates).format(*pair) for pair in pairs if None not in pair
    ] + SKIPPED_LINES
    return rng.sample(lines, len(lines))


def _random_timestamp(rng: random.Random, boundary: datetime) -> datetime | None:
    """Return a random timestamp at, near or far from the boundary, or occasionally ``None``."""
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    offsets = [
        0 * hour,
        -microsecond,
        hour,
        hour + microsecond,
        rng.random() * hour,
        rng.uniform(-1500, 700) * hour,
    ]
    return None if rng.random() < 0.08 else boundary + rng.choice(offsets)


def _generate_events(rng: random.Random, follows: list[tuple]) -> list[tuple]:
    start = datetime(2025, 1, 1, tzinfo=UTC)
    max_delay = timedelta(hours=48)
    microsecond = timedelta(microseconds=1)
    kinds = ["follow"] * 8 + ["unfollow"] * 4 + ["mute", "FOLLOW", "unfollow ", None]
    rows = []
    for event_id, pair in enumerate(
        generate_dirty_pairs(rng) + rng.choices(follows, k=150)
    ):
        event_time = (
            start
            + rng.choice([0, 0, 0, 0, 1, 6, 24, 96]) * timedelta(hours=1)
            + rng.choice([-1, 0, 0, 9]) * microsecond
        )
        delay = rng.choice(
            [
                0 * microsecond,
                max_delay,
                max_delay + microsecond,
                -microsecond,
                *[rng.random() * max_delay] * 6,
            ]
        )
        rows.append(
            (
                event_id,
                *pair,
                rng.choice(kinds),
                None if rng.random() < 0.03 else event_time,
                event_time + delay,
            )
        )
    redelivered = [(*row[:5], row[5] + max_delay / 2) for row in rng.sample(rows, 40)]
    conflicting = [
        (*row[:3], "unfollow", row[4], row[5] - max_delay)
        for row in rng.sample(rows, 20)
    ]
    return rows + redelivered + conflicting + rows[:10]


def _generate_uploads(rng: random.Random) -> list[tuple]:
    small_ids = range(-3, 5)
    files = [
        generate_dirty_lines(
            rng, [tuple(rng.choices(small_ids, k=2)) for _ in range(size)]
        )
        for size in range(0, 36, 2)
    ]
    files += [
        ["1 2", "2 3", invalid_line, "3 1", invalid_line]
        for invalid_line in NOT_INTEGER_LINES + OUT_OF_RANGE_LINES
    ]
    files += [
        generate_dirty_lines(rng, generate_dirty_pairs(rng)),
        [None],
        ["4 4"],
        [f"{MAX_ID + 1} x"],
    ]
    return [
        (upload_id, line_no, line)
        for upload_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_sales(rng: random.Random) -> list[tuple]:
    orders = [
        rng.sample(IDS, size)
        for size in (25, 12, 9, 8, 7, 6, 6, 5, 5, 5, 4, 4, *[3] * 12, *[2] * 12, 1)
    ]
    orders += [[500] * 30, [501, None], [None, None], [1, 1, 2, 2], orders[-5]]
    return [
        (order_key, part_key)
        for order_key, part_keys in enumerate(orders)
        for part_key in part_keys
    ]


def generate_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of a small, dirty, skewed dataset, keyed by table name."""
    rng = random.Random(seed)
    midyear = datetime(2024, 7, 1, tzinfo=UTC)
    offsets = [*range(7), *[0] * 11, *[1] * 6]
    bot_follows = [
        (user, bot)
        for bot, offset in enumerate(offsets, 600)
        for user in IDS[offset // 2 : 10 + offset]
    ]
    follows = generate_dirty_pairs(rng) + bot_follows
    areas = ["North"] * 6 + ["NORTH", " North", "Sør", "～", "\U0001f30d", "", None]
    return {
        "follow_edges": [(*pair, _random_timestamp(rng, midyear)) for pair in follows],
        "friend_edges": [
            (
                *pair,
                _random_timestamp(rng, midyear),
                rng.choice([None, -4, 0, 1, 7, 7, 2**40]),
            )
            for pair in generate_dirty_pairs(rng)
        ],
        "follow_events": _generate_events(rng, follows),
        "accounts": [
            (
                account_id,
                rng.choice(areas),
                None,
                rng.choice([midyear, *[None] * 5]),
                rng.choice([None, True, False]),
            )
            for account_id in (*IDS[:-5], 555)
        ],
        "upload_lines": _generate_uploads(rng),
        "lineitem": _generate_sales(rng),
    }
