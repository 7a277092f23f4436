"""Exact similarity join over sets, such as the accounts that each account follows.

Uses prefix filtering: similar sets must share one of their rarest members, so only those members generate
candidate pairs, and a hub that everyone follows generates none (Bayardo et al. 2007; Xiao et al. 2008).
Identical sets are deduplicated first and compared only once, through a single representative.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log2,
    sequence,
    struct,
)

from wedgework import settings
from wedgework.functions.arithmetic import deterministic_randint
from wedgework.operators.graph import ordered_ends
from wedgework.plans.checkpoints import materialize, materialize_counted
from wedgework.plans.sizes import materialize_sized, table_bytes
from wedgework.plans.skew import (
    KeyProfile,
    count_keys,
    skew_aware_join,
    salted_join,
    repartition_for_fanout,
    with_key_totals,
)
from wedgework.plans.tiles import combinations
from wedgework.plans.totals import union_all

# Sets are compared in hashed chunks of about this many members, so that no row holds a whole large set.
CHUNK_MEMBERS = 4096
_CHUNK_SEED = 17
# Order-independent hash. Sets with the same size and fingerprint are then checked for exact equality.
_FINGERPRINT = "bit_xor(xxhash64(1, member)) AS fingerprint"
# Each member flips one of the 64 bits of its set's signature.
_SIGNATURE = "bit_xor(shiftleft(1L, int(xxhash64(3, member) & 63))) AS signature"
# Order members by frequency, using a few hash bits to break ties.
_TIER = "popularity * 64 + (xxhash64(4, member) & 63)"


def similar_sets(
    df: DataFrame,
    owner_col: str,
    member_col: str,
    min_jaccard: float = 0.7,
    min_size: int = 10,
) -> DataFrame:
    """Return all owner pairs ``u < v`` with at least ``min_size`` members each and ``jaccard >= min_jaccard``."""
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    ids = df.select(
        col(owner_col).cast("long").alias("owner"),
        col(member_col).cast("long").alias("member"),
    )
    memberships = materialize(ids.dropna().distinct())
    sizes, owner_profile = count_keys(
        memberships, ["owner"], "size", expr(_SIGNATURE), expr(_FINGERPRINT)
    )
    owner_mapping = _find_duplicate_sets(
        memberships, sizes.filter(col("size") >= min_size), owner_profile
    )
    originals = owner_mapping.filter("owner = original")

    sets = owner_profile.lookup(
        memberships,
        originals.select("owner", "size", "signature"),
        ["owner"],
        spread=["member"],
    )
    frequencies, member_profile = count_keys(sets, ["member"], "popularity")
    sets = materialize(
        member_profile.lookup(sets, frequencies, ["member"], spread=["owner"])
    )
    candidates = materialize(_generate_candidate_pairs(sets, owner_profile, threshold))
    matches = _count_shared_members(candidates, sets).filter(
        _meets_jaccard_threshold(col("shared"), threshold)
    )
    pairs = union_all(
        matches.selectExpr(
            "u", "v", "shared", "shared / (u_size + v_size - shared) AS jaccard"
        ),
        originals.filter("copies > 1").selectExpr(
            "owner AS u", "owner AS v", "size AS shared", "1D AS jaccard"
        ),
    )
    return _expand_duplicate_pairs(
        materialize(pairs), owner_mapping, owner_profile.keys
    )


def _find_duplicate_sets(
    memberships: DataFrame, sizes: DataFrame, owner_profile: KeyProfile
) -> DataFrame:
    """Map each owner in ``sizes`` to a representative with the same members (``original``) and its ``copies`` count.

    On a fingerprint collision, an owner whose set differs from that of the smallest owner id represents itself.
    """
    min_owner = F.min("owner").alias("original")
    unverified = materialize(
        with_key_totals(
            sizes, ["size", "fingerprint"], "alike", min_owner, spread=["owner"]
        )
    )
    candidates = unverified.filter("owner != original").select("owner", "original")
    candidate_members = owner_profile.lookup(
        memberships, candidates, ["owner"], spread=["member"]
    )
    originals = unverified.filter("owner = original AND alike > 1").select("owner")
    original_members, size = materialize_sized(
        owner_profile.lookup(memberships, originals, ["owner"], spread=["member"]).toDF(
            "original", "member"
        )
    )
    unmatched = skew_aware_join(
        candidate_members,
        original_members,
        original_members.columns,
        size=size,
        spread=["owner"],
        how="left_anti",
    )
    collisions = unmatched.selectExpr("owner", "owner AS own").distinct()
    verified = materialize(
        unverified.join(collisions, "owner", "left").withColumn(
            "original", coalesce("own", "original")
        )
    )
    return materialize(
        with_key_totals(verified, ["original"], "copies", spread=["owner"])
    )


def _expand_duplicate_pairs(
    pairs: DataFrame, owner_mapping: DataFrame, owner_count: int
) -> DataFrame:
    """Expand each pair of representatives into all pairs of the owners they represent, tile by tile."""
    block_size = settings.tile_side_length(pairs.sparkSession)
    block_id = deterministic_randint(
        ceil(col("copies") / block_size), _CHUNK_SEED, "owner"
    )
    blocks = owner_mapping.groupBy("original", block_id).agg(collect_list("owner"))
    size = 2 * table_bytes(blocks, owner_count)
    for side in "uv":
        side_blocks = blocks.toDF(side, f"{side}_block", f"{side}_copy")
        pairs = skew_aware_join(
            pairs, side_blocks, [side], size=size, spread=["u", "v"]
        )
    return (
        repartition_for_fanout(
            pairs, ["u", "v", "u_block", "v_block"], block_size * owner_count
        )
        .withColumn("u_copy", explode("u_copy"))
        .withColumn("v_copy", explode("v_copy"))
        .filter("u != v OR u_copy < v_copy")
        .select(*ordered_ends("u_copy", "v_copy"), "shared", "jaccard")
    )


def _meets_jaccard_threshold(
    overlap: Column, threshold: Fraction, sizes: str = "u_size + v_size"
) -> Column:
    """Check the Jaccard threshold in exact arithmetic. ``sizes`` is a SQL expression for the sum of both set sizes."""
    return overlap * threshold.denominator >= threshold.numerator * (
        expr(sizes) - overlap
    )


def _generate_candidate_pairs(
    sets: DataFrame, owner_profile: KeyProfile, threshold: Fraction
) -> DataFrame:
    """Return pairs that share a prefix member and would meet the threshold if all later members also matched.

    The smaller set must share a larger fraction of its members, so it uses a shorter prefix. Each bit that
    differs between two signatures implies one more unshared member (Sandes et al. 2020). Both filters run
    inside the tiles, so rejected pairs are never shuffled.
    """
    entries = _prefix_members(sets, owner_profile, threshold).withColumn(
        "entry", struct("size", "owner", "rest", "signature")
    )
    in_short_prefix = _meets_jaccard_threshold(col("rest"), threshold, sizes="2 * size")
    hamming_distance = "bit_count(u.signature ^ v.signature)"
    return (
        combinations(entries, ["member"], "entry", ["u", "v"], may_lead=in_short_prefix)
        .withColumn(
            "at_most",
            expr(
                f"least(u.rest, v.rest, (u.size + v.size - {hamming_distance}) div 2)"
            ),
        )
        .filter(
            _meets_jaccard_threshold(col("at_most"), threshold, sizes="u.size + v.size")
        )
        .selectExpr(
            "u.owner AS u", "v.owner AS v", "u.size AS u_size", "v.size AS v_size"
        )
        .distinct()
    )


def _prefix_members(
    sets: DataFrame, owner_profile: KeyProfile, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix: the members that could be the rarest one it shares with a similar set.

    ``rest`` is the number of members in the same or a higher frequency tier. Members are pre-aggregated by
    tier, so the window partition of a very large set holds only one row per tier.
    """
    tiered = sets.filter("popularity > 1").withColumn("tier", expr(_TIER))
    suffix_size = F.sum("count").over(Window.partitionBy("owner").orderBy(desc("tier")))
    prefix_tiers, count = materialize_counted(
        tiered.groupBy("owner", "size", "tier")
        .count()
        .withColumn("rest", suffix_size)
        .filter(_meets_jaccard_threshold(col("rest"), threshold, sizes="size + rest"))
        .select("owner", "tier", "rest")
    )
    size = table_bytes(prefix_tiers, count)
    shards = owner_profile.shards(["owner"])
    return salted_join(
        tiered,
        prefix_tiers,
        ["owner", "tier"],
        size=size,
        shards=shards,
        spread=["member"],
    )


def _count_shared_members(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each pair's exact number of ``shared`` members.

    Chunk counts are powers of two, so each chunk of the larger set joins to exactly one chunk of the smaller.
    """

    def chunk_count(set_size: Column | str) -> Column:
        return F.pow(
            lit(2), ceil(log2(greatest(set_size, lit(CHUNK_MEMBERS)) / CHUNK_MEMBERS))
        ).cast("long")

    chunks, size = materialize_sized(
        sets.filter("popularity > 1")
        .groupBy(
            "owner",
            deterministic_randint(chunk_count("size"), _CHUNK_SEED, "member").alias(
                "chunk"
            ),
        )
        .agg(collect_list("member").alias("members"))
    )
    pairs = pairs.withColumn(
        "chunk",
        explode(sequence(lit(0), chunk_count(greatest("u_size", "v_size")) - 1)),
    )
    for side in "uv":
        join_key = [side, f"{side}_chunk"]
        pairs = pairs.withColumn(
            join_key[1], col("chunk") % chunk_count(f"{side}_size")
        )
        pairs = skew_aware_join(
            pairs,
            chunks.toDF(*join_key, f"{side}_members"),
            join_key,
            size=size,
            spread=["u", "v"],
        )
    overlap = F.sum(F.size(array_intersect("u_members", "v_members")))
    return pairs.groupBy("u", "v", "u_size", "v_size").agg(overlap.alias("shared"))
