"""NumPy steps that a task takes on one chunk of a graph; see ``wedgework.plans.chunks``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# An odd factor, so that multiplying by it reorders the 64-bit integers without merging any two.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_UINT64_MODULUS = 1 << 64


def group_linked(
    u: np.ndarray, v: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each end of the edges, and the first vertex that it can reach in an order that the seed fixes."""
    factor = pow(_HASH_MULTIPLIER, seed + 1, _UINT64_MODULUS)
    tickets, ends = np.unique(
        np.stack([u, v]).view(np.uint64) * np.uint64(factor), return_inverse=True
    )
    first = np.arange(len(tickets))
    while ends.size:
        np.minimum.at(first, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(first, further := first[first]):
            first = further
        ends = first[ends]
        ends = ends[:, ends[0] != ends[1]]
    vertices = (tickets * np.uint64(pow(factor, -1, _UINT64_MODULUS))).view(np.int64)
    return vertices, vertices[first]


def count_circles(
    _group: np.ndarray, ego: np.ndarray, one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Each ego, the number of components that the links among its neighbours form, their members, and the largest."""
    egos, owner = np.unique(ego, return_inverse=True)
    neighbors, ends = np.unique(np.stack([one, other]), return_inverse=True)
    circles, sizes = np.unique(
        group_linked(*(owner * len(neighbors) + ends), seed=0)[1], return_counts=True
    )
    firsts = circles.searchsorted(np.arange(len(egos)) * len(neighbors))
    return (
        egos,
        np.diff(firsts, append=len(sizes)),
        np.add.reduceat(sizes, firsts),
        np.maximum.reduceat(sizes, firsts),
    )


def peel_level(
    own_level: np.ndarray,
    _shard: np.ndarray,
    member: np.ndarray,
    level: np.ndarray,
    cells: np.ndarray,
    *mates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ``(member, lower, cause)``: who falls from the common ``own_level`` to which level, if the cause does.

    Each input row stands for some ``cells`` of a member, with their ``level`` and their other members at this level;
    the member itself fills the place of any others. A member needs as many cells at its level as that level is
    high. One that falls takes its cells along, which may fell its mates in turn; each wave looks only at the rows
    it hits. A member that falls here is its own cause. If some mates lie in other shards, each member that is
    left without a spare cell also gets a row for every mate that it depends on.
    """
    needed, level = own_level[0], level.copy()
    members = np.unique(member)
    owner = members.searchsorted(member).astype(np.int32)
    held = np.bincount(owner, cells * (level == needed))
    mate, row_of_mate = _index_rows_by_neighbor(
        mates, [(level == needed) & (mate != member) for mate in mates]
    )
    falling = members[held < needed]
    while len(falling):
        rows = row_of_mate[
            _concat_ranges(
                mate.searchsorted(falling), mate.searchsorted(falling, "right")
            )
        ]
        rows = np.unique(rows[level[rows] == needed])
        level[rows] -= 1
        standing = np.unique(owner[rows][held[owner[rows]] >= needed])
        np.subtract.at(held, owner[rows], cells[rows])
        falling = members[standing[held[standing] < needed]]
    fallen = members[held < needed]
    rows = np.flatnonzero((held < needed)[owner])
    lower = _h_indexes(owner[rows], level[rows], cells[rows])

    mates_here = (
        mate.searchsorted(members, "right") - mate.searchsorted(members)
    ).sum()
    depends = ((held == needed)[owner] & (level == needed) & (mates_here < len(mate)))[
        row_of_mate
    ]
    endangered = (
        member[row_of_mate[depends]],
        own_level[row_of_mate[depends]] - 1,
        mate[depends],
    )
    return tuple(
        map(np.concatenate, zip((fallen, lower, fallen), endangered, strict=True))
    )


def _index_rows_by_neighbor(
    mates: Sequence[np.ndarray], matter: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The mates that ``matter`` in ascending order, and the row of each."""
    rows = [np.flatnonzero(chosen).astype(np.int32) for chosen in matter]
    mate = np.concatenate(
        [column[chosen] for column, chosen in zip(mates, rows, strict=True)]
    )
    rows = np.concatenate(rows)[mate.argsort()]
    mate.sort()
    return mate, rows


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All integers from each start up to its stop, in one array."""
    lengths = stops - starts
    return np.repeat(stops - lengths.cumsum(), lengths) + np.arange(lengths.sum())


def _h_indexes(
    owner: np.ndarray, values: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    """For each owner in ascending order, the largest ``h`` such that ``h`` of its repeated values reach ``h``."""
    order = np.lexsort((-values, owner))
    firsts = np.flatnonzero(np.diff(owner[order], prepend=np.int32(-1)))
    as_high = repeats[order]
    as_high[firsts[1:]] -= np.add.reduceat(as_high, firsts)[:-1]
    as_high.cumsum(out=as_high)
    return np.maximum.reduceat(np.minimum(values[order], as_high, out=as_high), firsts)
