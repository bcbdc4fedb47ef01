"""rivulet: word counts and keyed sensor analytics on Spark, for tables and streams.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so it composes with ``df.transform`` and lets Catalyst prune columns,
push filters into the parquet scan and fuse projections into whole-stage codegen.
Order-dependent operators (running aggregates, count windows, watermarks) take an
explicit order column, because a distributed engine keeps no arrival order.
"""

__version__ = "0.1.0"
