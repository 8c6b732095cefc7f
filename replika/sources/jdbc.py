"""Relational sources and targets over JDBC.

Reads can be split across executors by a numeric or date column; writes go out in bounded
batches per partition. An overwrite truncates the target instead of dropping it, so the
table definition (types, indexes, grants) stays as the database owner made it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def jdbc_scan(
    spark: SparkSession,
    url: str,
    *,
    query: str | None = None,
    table: str | None = None,
    schema: T.StructType | None = None,
    partition_column: str | None = None,
    lower_bound: object | None = None,
    upper_bound: object | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every row of a query or table from a relational source.

    With ``partition_column`` and bounds, Spark issues ``num_partitions`` range queries in
    parallel. With a declared ``schema`` the result is cast to it and a column that the source
    does not return is an error. Duplicate column names must be aliased in ``query``.
    """
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if table is not None:
        reader = reader.option("dbtable", table)
        if partition_column is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions or 8))
            )
    else:
        if partition_column is not None:
            reader = (
                reader.option("dbtable", f"({query}) src")
                .option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions or 8))
            )
        else:
            reader = reader.option("query", query)
    df = reader.load()
    if schema is None:
        return df
    returned = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in returned]
    if missing:
        raise ValueError(f"source does not return declared columns {missing}")
    return df.select(
        *[df[returned[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def jdbc_bulk_write(
    df: DataFrame,
    url: str,
    table: str,
    *,
    mode: str = "overwrite",
    batch_size: int = 5_000,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` into a relational table in batches of ``batch_size`` rows.

    ``mode="overwrite"`` empties the existing table with TRUNCATE and keeps its definition;
    ``mode="append"`` adds rows. ``num_partitions`` bounds the number of parallel connections.
    Errors from the database propagate to the caller.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    out = df if num_partitions is None else df.coalesce(num_partitions)
    writer = (
        out.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
