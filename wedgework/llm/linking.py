"""Cluster similar members within groups of any size, without materializing all pairs or a whole group in one task.

Each group is hash-partitioned into blocks of bounded weight, and its smallest node, the *pivot*, is replicated to
every block. A task finds a block's connected components, skipping already connected pairs. In a large group of
duplicates, this links nearly all members to the pivot in linear time. Only the remaining *loose* members can have
undiscovered edges, so a second pass compares blocks of them against every block in their group. No connectivity
is lost, and a task emits at most one edge per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
)

from wedgework.functions.arithmetic import deterministic_randint
from wedgework.llm.arrays import run_offsets
from wedgework.llm.batches import Batches
from wedgework.operators.components import connected_components
from wedgework.plans.checkpoints import Checkpoint, materialize_counted
from wedgework.plans.sizes import SizedTable, with_join_hint, table_bytes
from wedgework.plans.skew import count_keys, compact_for_write

# Given a tile's payloads, returns a function that maps (row index, candidate indices) to the similar candidates.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_TILE_COLUMNS = ("group", "block", "loose_block")
_MEMBER_COLUMNS = ("group", "blocks", "pivot", "node", "weight", "payload")
_BLOCK_SEED = 101
_LINKS_PER_TASK = 250_000


def find_similarity_components(
    members: DataFrame,
    max_rows: int,
    matcher: Matcher,
    block_weight: int,
    payloads: SizedTable | None = None,
) -> DataFrame:
    """Return ``(node, component)`` for the graph of similar pairs that share a group, omitting isolated nodes.

    ``members`` has up to ``max_rows`` distinct ``(group, node, weight)`` rows and is read twice. The matcher compares
    ``payload``, which is either a column of ``members`` or joined from ``payloads`` on ``node``. The total weight
    of a block is limited to roughly ``block_weight``.
    """

    def count_blocks(name: str) -> Column:
        return (
            least(count("*"), ceil(F.sum("weight") / block_weight))
            .cast("int")
            .alias(name)
        )

    def find_tile_components(tiles: DataFrame) -> DataFrame:
        sorted_tiles = tiles.repartition(*_TILE_COLUMNS).sortWithinPartitions(
            *_TILE_COLUMNS, "passive", "node"
        )
        schema = tiles.select(*_MEMBER_COLUMNS, "root").schema.toNullable()
        return sorted_tiles.mapInArrow(
            lambda batches: _merge_tiles(batches, matcher), schema
        )

    pivot = F.min("node").alias("pivot")
    group_sizes, profile = count_keys(
        members,
        ["group"],
        "size",
        count_blocks("blocks"),
        pivot,
        at_least=2,
        count=max_rows,
    )
    enriched_members = profile.lookup(
        members, group_sizes.drop("size"), ["group"], spread=["node"]
    )
    if payloads:
        enriched_members = enriched_members.join(with_join_hint(*payloads), "node")
    tiles = enriched_members.withColumn(
        "block", _blocks_to_join("blocks", everywhere=col("node") == col("pivot"))
    )
    initial_tiles = tiles.withColumns(
        {"loose_block": lit(0), "passive": lit(False), "root": col("node")}
    )
    is_loose = (col("blocks") > 1) & (col("root") != col("pivot"))
    is_link = col("node") != col("root")
    tile_components = find_tile_components(initial_tiles).withColumn(
        "payload", when(col("blocks") > 1, col("payload"))
    )
    first_pass = Checkpoint(
        compact_for_write(tile_components, profile.rows),
        loose=count_if(is_loose),
        links=count_if(is_link),
    )
    links = first_pass.rows.filter(is_link).select("root", "node")
    link_count = first_pass.metrics["links"]
    if first_pass.metrics["loose"]:
        multi_block_members = first_pass.rows.filter(
            (col("blocks") > 1) & (col("node") != col("pivot"))
        )
        loose_block_counts = (
            multi_block_members.filter(is_loose)
            .groupBy("group")
            .agg(count_blocks("loose_blocks"))
        )
        size_bytes = table_bytes(
            loose_block_counts, min(profile.keys, first_pass.metrics["loose"])
        )
        second_pass_members = profile.lookup(
            multi_block_members,
            loose_block_counts,
            ["group"],
            spread=["node"],
            size=size_bytes,
        )
        passive_flags = when(is_loose, array(lit(False), lit(True))).otherwise(
            array(lit(True))
        )
        tiles = (
            second_pass_members.withColumn("passive", explode(passive_flags))
            .withColumn("block", _blocks_to_join("blocks", everywhere=~col("passive")))
            .withColumn(
                "loose_block",
                _blocks_to_join("loose_blocks", everywhere=col("passive")),
            )
        )
        extra_links = find_tile_components(tiles).filter(is_link).select(links.columns)
        extra_links, extra_link_count = materialize_counted(
            compact_for_write(extra_links, profile.rows)
        )
        links = links.unionByName(extra_links)
        link_count = link_count + extra_link_count
    # Each task merges all edges in its partition, so a few large partitions need fewer passes than many small ones.
    edges = links.toDF("u", "v").coalesce(1 + link_count // _LINKS_PER_TASK)
    return connected_components(edges).toDF("node", "component")


def _blocks_to_join(block_count_col: str, everywhere: Column) -> Column:
    assigned_block = array(
        deterministic_randint(block_count_col, _BLOCK_SEED, "node").cast("int")
    )
    return explode(
        when(everywhere, sequence(lit(0), col(block_count_col) - 1)).otherwise(
            assigned_block
        )
    )


def _align_batches_to_tiles(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to tile boundaries, each with its tile offsets."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        offsets = run_offsets(*(batch[name].to_numpy() for name in _TILE_COLUMNS))
        yield batch.slice(0, offsets[-2]), offsets[:-1]
        carryover = [batch.slice(offsets[-2])]
    for batch in carryover:
        yield batch, np.array([0, len(batch)])


def _merge_tiles(batches: Batches, matcher: Matcher) -> Iterator[pa.RecordBatch]:
    for batch, offsets in _align_batches_to_tiles(batches):
        roots = np.array(batch["root"])
        is_passive = np.asarray(batch["passive"])
        payloads = batch["payload"]
        for start, stop in pairwise(offsets.tolist()):
            _merge(
                roots[start:stop],
                np.count_nonzero(is_passive[start:stop]),
                matcher(payloads[start:stop]),
            )
        yield batch.select(_MEMBER_COLUMNS).append_column("root", pa.array(roots))


def _merge(
    roots: np.ndarray,
    n_passive: int,
    find_similar: Callable[[int, np.ndarray], np.ndarray],
) -> None:
    """Update ``roots`` in place so that connected rows share their minimum root.

    If ``n_passive`` is nonzero, the leading rows are compared only against the last ``n_passive`` rows.
    """
    n_probes = len(roots) - n_passive
    for row in range(n_probes):
        unconnected = (roots != roots[row]).nonzero()[0]
        if not len(unconnected):
            return
        candidates = unconnected[unconnected >= (n_probes if n_passive else row)]
        if len(candidates) and len(matches := find_similar(row, candidates)):
            merged_roots = np.append(roots[matches], roots[row])
            if len(matches) == len(unconnected):
                roots[:] = merged_roots.min()
                return
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
