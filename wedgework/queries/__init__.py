"""Built-in queries over a directory of input tables, each a function of ``(spark, data_dir)``.

The *follower graph* links two accounts if either follows the other in ``follow_edges``. The *friendship graph*
does the same for ``friend_edges``. Unless a query says otherwise, rows with a null id, self-loops and duplicates
are ignored, and a graph contains only accounts with at least one edge.

Where a query can be expressed in SQL, an adjacent ``<QUERY>_SQL`` constant gives a simple reference implementation
in DuckDB's dialect. The tests compare each query against its SQL. Queries that write tables or models use a new
directory under ``spark.checkpoint.dir`` and log its path. Those with a model or report also take a ``folder``.
"""
