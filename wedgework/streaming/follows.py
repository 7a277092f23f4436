"""Streaming jobs that process follow events against a stored follower graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wedgework.jobs.upkeep import SNAPSHOT, EdgeSupportTable
from wedgework.operators.changes import common_neighbors
from wedgework.operators.events import FOLLOW, PAIR_KEY, is_valid_pair
from wedgework.operators.graph import canonical_edges, ordered_ends
from wedgework.plans.checkpoints import materialize_counted
from wedgework.plans.sizes import table_bytes
from wedgework.plans.skew import skew_aware_join
from wedgework.sources.tables import ENDPOINT_LAYOUTS, AppendTable
from wedgework.streaming.base import StreamJob


class EdgeSupportUpdater(StreamJob):
    """Maintains each edge's ``support`` from follow and unfollow events, including arbitrarily late ones.

    ``snapshot`` holds the initial follows, before any event. It is loaded once, when ``path`` is new.
    """

    def __init__(self, spark: SparkSession, path: str, snapshot: DataFrame):
        super().__init__(spark, path)
        self.tables = EdgeSupportTable(spark, path)
        self.tables.load_snapshot(snapshot)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.tables.apply(batch, version)

    def read(self) -> DataFrame:
        return self.tables.supports.read()


class FollowTagger(StreamJob):
    """Appends deduplicated follow events, enriched with ``common_neighbors`` from the static ``snapshot`` graph.

    The snapshot is loaded once, when ``path`` is new.
    """

    def __init__(self, spark: SparkSession, path: str, snapshot: DataFrame):
        super().__init__(spark, path)
        self.edges = AppendTable(
            spark, f"{path}/edges", "u long, v long", ENDPOINT_LAYOUTS
        )
        self.edges.append(SNAPSHOT, canonical_edges(snapshot, *PAIR_KEY))
        schema = "event_id long, user_id long, follower_id long, common_neighbors long, already_linked boolean"
        self.tagged = AppendTable(
            spark, f"{path}/tagged", schema, [["event_id", *PAIR_KEY]]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.filter((col("kind") == FOLLOW) & is_valid_pair()).select(
            "event_id", *PAIR_KEY
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        new_events = self.tagged.absent(batch.distinct(), batch.columns, version)
        follows, row_count = materialize_counted(
            new_events.select("*", *ordered_ends(*PAIR_KEY))
        )
        tags = common_neighbors(self.edges.around(follows), follows)
        size_bytes = table_bytes(tags, row_count)
        self.tagged.append(
            version,
            skew_aware_join(
                follows, tags, ["u", "v"], size=size_bytes, spread=["event_id"]
            ),
        )

    def read(self) -> DataFrame:
        return self.tagged.read()
