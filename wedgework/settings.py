"""Accessors for Spark session settings. The library never modifies the configuration of a running session."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
CHUNK_ROWS = "spark.wedgework.chunkRows"
HOT_KEY_ROWS = "spark.wedgework.hotKeyRows"
PART_ROWS = "spark.wedgework.partRows"
TILE_ROWS = "spark.wedgework.tileRows"

_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def chunk_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a task holds in NumPy arrays at a time."""
    return int(spark.conf.get(CHUNK_ROWS, "2000000"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the hot key threshold. Keys with at most this many rows are never split, regardless of skew."""
    return int(spark.conf.get(HOT_KEY_ROWS, "50000"))


def part_rows(spark: SparkSession) -> int:
    """Return the approximate row limit for a stored table partition, the smallest unit a lookup reads."""
    return int(spark.conf.get(PART_ROWS, "500000"))


def tile_side_length(spark: SparkSession, num_axes: int = 2) -> int:
    """Return the side length of a tile of pairs (two axes) or triples (three), based on its output row limit."""
    return max(1, round(int(spark.conf.get(TILE_ROWS, "262144")) ** (1 / num_axes)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return Spark's broadcast join threshold in bytes; negative if automatic broadcasts are disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * _BYTE_UNITS[unit]
