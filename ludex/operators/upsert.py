"""Table writes without a row-level table format: each is a pure function (target, batch) -> table.

The result is meant to be written as a new snapshot (see ``ludex.operators.snapshot``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str] | None,
           order: Sequence[str]) -> DataFrame:
    """Keyed upsert with an explicit update-column set.

    A new key is inserted with all columns; for an existing key only ``update_cols`` are
    overwritten (None = all non-key columns) and the others keep the target's value. Inside
    the batch, rows are applied in ``order``: update columns come from the last row of a key,
    insert-only columns from the first. Both picks are aggregates, so a hot key is combined
    map-side. ``order`` columns must exist in the batch; they are not written.
    """
    value_cols = [c for c in target.columns if c not in keys]
    updates = list(value_cols if update_cols is None else update_cols)
    kept = [c for c in value_cols if c not in updates]
    o = _order(order)
    agg = [F.max_by(F.struct(*updates), o).alias("_u")] if updates else []
    if kept:
        agg.append(F.min_by(F.struct(*kept), o).alias("_k"))
    last = batch.groupBy(*keys).agg(*agg)
    b_cols = [F.col(f"_u.{c}").alias(f"_b_{c}") for c in updates] + [F.col(f"_k.{c}").alias(f"_b_{c}") for c in kept]
    last = last.select(*keys, *b_cols, F.lit(True).alias("_in_batch"))
    t = target.withColumn("_in_target", F.lit(True))
    joined = t.join(last, list(keys), "full_outer")
    out = []
    for c in value_cols:
        if c in updates:
            out.append(F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("_in_target"), F.col(c)).otherwise(F.col(f"_b_{c}")).alias(c))
    return joined.select(*keys, *out).select(*target.columns)


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Insert batch rows whose key is absent from the target; the first row of a key in ``order`` wins."""
    o = _order(order)
    value_cols = [c for c in target.columns if c not in keys]
    first = (batch.groupBy(*keys).agg(F.min_by(F.struct(*value_cols), o).alias("_f"))
             .select(*keys, *[F.col(f"_f.{c}").alias(c) for c in value_cols]))
    new = first.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def fill_from(target: DataFrame, source: DataFrame, on: Sequence[str], column: str,
              source_column: str | None = None) -> DataFrame:
    """Fill NULLs of ``column`` from ``source`` (unique on ``on``); set values never change."""
    src = source.select(*on, F.col(source_column or column).alias("_fill"))
    return (target.join(src, list(on), "left")
            .withColumn(column, F.coalesce(F.col(column), F.col("_fill"))).drop("_fill")
            .select(*target.columns))


def delete_keys(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``keys_df``."""
    return target.join(keys_df.select(*keys).distinct(), list(keys), "left_anti")


def update_where(target: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``condition`` holds; other rows unchanged."""
    out = target
    for col, value in assignments.items():
        out = out.withColumn(col, F.when(condition, value).otherwise(F.col(col)))
    return out


def upsert_dimension(dimension: DataFrame, names: DataFrame, name_col: str = "name",
                     dim_name_col: str = "name", id_col: str = "id") -> DataFrame:
    """Get-or-create dimension rows for new names; ids are stable 64-bit hashes of the name."""
    new = (names.select(F.col(name_col).alias(dim_name_col)).where(F.col(dim_name_col).isNotNull()).distinct()
           .join(dimension.select(dim_name_col), dim_name_col, "left_anti")
           .select(F.xxhash64(dim_name_col).alias(id_col), dim_name_col))
    return dimension.unionByName(new.select(*dimension.columns))


def build_bridge(bridge: DataFrame, rows: DataFrame, dimension: DataFrame, owner_col: str, name_col: str,
                 dim_name_col: str = "name", dim_id_col: str = "id") -> DataFrame:
    """Add (owner, dimension id) pairs for (owner, name) rows, each pair once."""
    pairs = (rows.select(owner_col, name_col).distinct()
             .join(dimension.select(F.col(dim_name_col).alias(name_col), F.col(dim_id_col)), name_col)
             .select(owner_col, dim_id_col))
    return bridge.unionByName(pairs.join(bridge, [owner_col, dim_id_col], "left_anti"))
