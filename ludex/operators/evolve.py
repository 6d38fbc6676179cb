"""Additive schema evolution: read older snapshots as the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def evolve(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order; columns the snapshot lacks become typed NULLs.

    Columns are only ever added by later versions, so nothing present is dropped or cast
    to another type.
    """
    present = set(df.columns)
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in present
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_snapshots(spark, paths: list[str], schema: StructType) -> DataFrame:
    """Union of table snapshots written under different schema versions, in the current schema."""
    out = None
    for path in paths:
        df = evolve(spark.read.parquet(path), schema)
        out = df if out is None else out.unionByName(df)
    return out if out is not None else spark.createDataFrame([], schema)
