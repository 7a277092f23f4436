"""Triangle counts over event-time windows of follow events.

A follow is included if it arrives within ``max_delay`` of its event time. This is checked per row because
a watermark would depend on batch boundaries, silently drop late rows, and delay the most recent windows.
Each batch recomputes only the affected windows, so a window is final once the delay has passed. Its edges
can then be expired, which limits the state to a few days of follows.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)

from wedgework.functions.utc import micros_between
from wedgework.operators.events import FOLLOW, PAIR_KEY, is_valid_pair
from wedgework.operators.graph import Graph, ordered_ends
from wedgework.operators.triangles import count_triangles, vertex_triangles
from wedgework.plans.checkpoints import Checkpoint
from wedgework.plans.totals import sum_columns
from wedgework.sources.dataset import SCHEMAS
from wedgework.sources.tables import AppendTable, KeyedTable
from wedgework.streaming.base import StreamJob

MAX_DELAY = timedelta(hours=48)


def _micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


class _WindowedGraphs(StreamJob):
    """Stores edges per window, quarantines follows outside the allowed delay, and upserts per-window metrics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        results: KeyedTable,
        length: timedelta,
        slide: timedelta,
        max_delay: timedelta,
        **settings: int,
    ):
        durations = {"length": length, "slide": slide, "max_delay": max_delay}
        super().__init__(
            spark,
            path,
            **{f"{name}_micros": _micros(td) for name, td in durations.items()},
            **settings,
        )
        self.results = results
        self.edges = AppendTable(
            spark, f"{path}/edges", "start_micros long, u long, v long"
        )
        self.set_aside = AppendTable(
            spark, f"{path}/set_aside", SCHEMAS["follow_events"]
        )
        self._lifetime = length + max_delay
        self._window = window(
            "event_time",
            f"{_micros(length)} microseconds",
            f"{_micros(slide)} microseconds",
        )
        self._is_timely = (
            micros_between("event_time", "arrived_at")
            .between(0, _micros(max_delay))
            .eqNullSafe(True)
        )

    @abstractmethod
    def measure(self, window_graphs: Graph) -> DataFrame:
        """Compute the result rows for each window, given one graph per ``start_micros``."""

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.filter((col("kind") == FOLLOW) & is_valid_pair())

    def apply(self, batch: DataFrame, version: int) -> None:
        self.set_aside.append(version, batch.filter(~self._is_timely))
        on_time_edges = batch.filter(self._is_timely).select(
            self._window, *ordered_ends(*PAIR_KEY)
        )
        # The collected window starts are bounded by the time range. Filtering on them skips older Parquet files.
        batch_edges = Checkpoint(
            on_time_edges.select(
                unix_micros("window.start").alias("start_micros"), "u", "v"
            ).distinct(),
            starts=collect_set("start_micros"),
        )
        self.edges.append(version, batch_edges.rows)
        window_edges = self.edges.read(version + 1).filter(
            col("start_micros").isin(*batch_edges.metrics["starts"])
        )
        self.results.upsert(
            version,
            self.measure(
                Graph.from_pairs(window_edges, "u", "v", scope=["start_micros"])
            ),
        )

    def read(self) -> DataFrame:
        return self.results.read()

    def expired_folders(self, processed_through: datetime) -> list[str]:
        """List the edge directories a retention job can delete once all arrivals up to this time are processed."""
        is_open = timestamp_micros("start_micros") > lit(
            processed_through - self._lifetime
        )
        return self.edges.folders_without(is_open)


class WindowTriangles(_WindowedGraphs):
    """Maintains the ``edges`` and ``triangles`` counts for each sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: timedelta = timedelta(hours=24),
        slide: timedelta = timedelta(hours=6),
        max_delay: timedelta = MAX_DELAY,
    ):
        schema = "window_start timestamp, edges long, triangles long"
        results = KeyedTable(spark, f"{path}/windows", schema, ["window_start"])
        super().__init__(spark, path, results, length, slide, max_delay)

    def measure(self, window_graphs: Graph) -> DataFrame:
        edges = window_graphs.edges.selectExpr("start_micros", "1 AS edges")
        totals = sum_columns(window_graphs.scope, edges, count_triangles(window_graphs))
        return totals.withColumn("window_start", timestamp_micros("start_micros"))


class BurstAlerts(_WindowedGraphs):
    """Maintains one alert per vertex and hourly UTC tumbling window with at least ``min_triangles`` triangles."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_triangles: int = 3,
        max_delay: timedelta = MAX_DELAY,
    ):
        schema = "hour_start timestamp, vertex long, triangles long, degree long"
        results = KeyedTable(spark, f"{path}/alerts", schema, ["hour_start", "vertex"])
        hour = timedelta(hours=1)
        super().__init__(
            spark, path, results, hour, hour, max_delay, min_triangles=min_triangles
        )
        self.min_triangles = min_triangles

    def measure(self, window_graphs: Graph) -> DataFrame:
        # A window's edges are append-only, so an alert may be updated but is never retracted.
        bursts = vertex_triangles(window_graphs).filter(
            col("triangles") >= self.min_triangles
        )
        return bursts.withColumn("hour_start", timestamp_micros("start_micros"))
