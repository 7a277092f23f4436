"""Registry of built-in queries by name, and the job that runs one and writes its result."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wedgework.queries import (
    cohesion,
    counting,
    estimates,
    groups,
    links,
    models,
    patterns,
    upkeep,
    uploads,
)
from wedgework.sources.files import require_absent
from wedgework.sources.tables import write_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        counting,
        uploads,
        cohesion,
        patterns,
        links,
        groups,
        estimates,
        upkeep,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and not name.startswith("_")
}


def write_query(
    spark: SparkSession, name: str, data_dir: str, output: str, **options: str | None
) -> None:
    """Run a query on the tables in ``data_dir`` and write the result as a new Parquet table."""
    require_absent(spark, output)
    write_table(QUERIES[name](spark, data_dir, **options), output)
