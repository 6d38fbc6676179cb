"""State that streaming micro-batches add to.

Each attempt at a micro-batch writes what it brings, one row per key, into a folder of its own,
``<root>/batch=<id>.<attempt>``. It never reads or rewrites what earlier batches wrote. Readers merge
the rows of all batches; merging depends neither on order nor on repetition, so a batch that was
written twice after a failure counts once. A folder counts once its write committed (the ``_SUCCESS``
marker exists), so a batch becomes visible all at once.

``compact`` merges what there is into ``<root>/upto=<id>.<attempt>``; readers then start from there.
Run it now and then, so that they have few folders to merge. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ludex.session import ensure_checkpoint_dir

Merge = Callable[[DataFrame], DataFrame]


def _committed(spark: SparkSession, root: str) -> list[tuple[str, int, str]]:
    """(kind, batch id, path) of every committed folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    base = path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(base) if fs.exists(base) else []:
        kind, _, number = status.getPath().getName().partition("=")
        if kind in ("batch", "upto") and fs.exists(path(status.getPath(), "_SUCCESS")):
            out.append((kind, int(number.split(".")[0]), f"{root}/{status.getPath().getName()}"))
    return out


def _live(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(batch id, path) of the last compacted state, if any, and of the batches after it."""
    folders = _committed(spark, root)
    compacted = max(((number, path) for kind, number, path in folders if kind == "upto"), default=None)
    later = sorted((number, path) for kind, number, path in folders
                   if kind == "batch" and (compacted is None or number > compacted[0]))
    return ([compacted] if compacted else []) + later


def read_state(spark: SparkSession, root: str, schema: str, merge: Merge) -> DataFrame:
    """One row per key, merged from all batches so far."""
    paths = [path for _, path in _live(spark, root)]
    return merge(spark.read.schema(schema).parquet(*paths)) if paths else spark.createDataFrame([], schema)


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    rows.write.mode("errorifexists").parquet(f"{root}/batch={batch_id}.{uuid.uuid4().hex}")


def compact(spark: SparkSession, root: str, schema: str, merge: Merge) -> None:
    """Merge all batches so far into one folder, while no stream writes to the state."""
    live = _live(spark, root)
    if len(live) > 1:
        read_state(spark, root, schema, merge).write.mode("errorifexists").parquet(f"{root}/upto={live[-1][0]}.{uuid.uuid4().hex}")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
