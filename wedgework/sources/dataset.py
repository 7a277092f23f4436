"""Input tables for the built-in queries, each stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "follow_edges": "user_id long, follower_id long, followed_at timestamp",
    "friend_edges": "user_id long, friend_id long, befriended_at timestamp, messages long",
    "follow_events": (
        "event_id long, user_id long, follower_id long, kind string, event_time timestamp, arrived_at timestamp"
    ),
    "accounts": "account_id long, home_area string, created_at timestamp, closed_at timestamp, spam_label boolean",
    "upload_lines": "upload_id long, line_no long, line_text string",
    "lineitem": "l_orderkey long, l_partkey long",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
