"""Pointer closure: follow parent pointers to their root by pointer jumping.

Each round joins every unresolved row with the row its pointer names, doubling how far it
reaches, so a chain of length L resolves in about log2(L) rounds. Rows that stop making
progress sit on, or lead into, a cycle and get a NULL root. Every round's state is
checkpointed to the session's checkpoint folder so lineage stays short and a lost executor
only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_roots(nodes: DataFrame, id_col: str, parent_col: str, max_rounds: int = 64) -> DataFrame:
    """(id, root_id, depth) for every node.

    A pointer to a missing node ends the chain at the last existing node. Nodes on a cycle,
    or leading into one, get root_id and depth NULL.
    """
    ids = nodes.select(F.col(id_col).alias("id")).distinct()
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("p")).distinct()
    edges = edges.join(ids.select(F.col("id").alias("p")), "p", "left_semi")
    # state: a resolved row has root set; a pending row has anc set.
    state = (ids.join(edges, "id", "left")
             .select("id", F.col("p").alias("anc"),
                     F.when(F.col("p").isNull(), F.col("id")).alias("root"),
                     F.when(F.col("p").isNotNull(), 1).otherwise(0).alias("depth"))
             .checkpoint())
    remaining = state.where(F.col("root").isNull()).count()
    rounds = 0
    while remaining > 0 and rounds < max_rounds:
        rounds += 1
        target = state.select(F.col("id").alias("anc"), F.col("anc").alias("t_anc"),
                              F.col("root").alias("t_root"), F.col("depth").alias("t_depth"))
        pending = state.where(F.col("root").isNull()).join(target, "anc", "left")
        step = pending.select(
            "id",
            F.when(F.col("t_root").isNull(), F.col("t_anc")).alias("anc"),
            F.col("t_root").alias("root"),
            (F.col("depth") + F.col("t_depth")).alias("depth"))
        state = state.where(F.col("root").isNotNull()).unionByName(step).checkpoint()
        now = state.where(F.col("root").isNull()).count()
        if now == remaining:
            break
        remaining = now
    return state.select(
        F.col("id").alias(id_col),
        F.col("root").cast("bigint").alias("root_id"),
        F.when(F.col("root").isNotNull(), F.col("depth")).cast("int").alias("depth"))
