"""Table sinks: Parquet or ORC tables and headed CSV exports, each read back so the
returned DataFrame reflects exactly what was written (and has no lineage
back to the inputs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                file_format: str = "parquet") -> DataFrame:
    """Write ``df`` as a table of ``file_format`` files (optionally partitioned)
    and return the table read back with the same columns."""
    writer = df.write.mode(mode).format(file_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    back = df.sparkSession.read.schema(df.schema).format(file_format).load(path)
    return back.select(*df.columns)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV; nulls as empty fields."""
    df.write.mode(mode).option("header", True).option("nullValue", "").csv(path)


def read_csv(spark, path: str, schema: T.StructType | str, header: bool = True) -> DataFrame:
    """Headed or headerless CSV with a declared schema; blank lines are skipped."""
    return (spark.read.schema(schema).option("header", header).option("mode", "FAILFAST")
            .option("nullValue", "").csv(path))
