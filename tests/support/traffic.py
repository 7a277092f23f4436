"""Collect shuffle and output metrics for a block of Spark code using a dedicated event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of Spark metrics that is populated when the block exits.

    ``shuffled`` and ``written`` are row counts, and ``tasks`` is the maximum number of tasks in any stage.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["written"] += metrics["Output Metrics"]["Records Written"]
            totals["tasks"] = max(totals["tasks"], event["Task Info"]["Index"] + 1)
