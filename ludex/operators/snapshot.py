"""All-or-nothing publication of a set of tables.

A run writes every table into a new version folder ``<root>/v=<n>/<table>``; only after all
writes succeeded does it create the marker ``<root>/_COMMITTED/<n>`` (written under a
temporary name, then renamed, which is atomic). Readers take the highest committed version,
so they see either the previous version or the complete new one. A run that fails before the
marker leaves the previous version live; a restarted run writes a fresh version, so partial
output is never read and rows never double. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _numbers(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    fs, jvm = _fs(spark, folder)
    base = jvm.org.apache.hadoop.fs.Path(folder)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            out.append(int(name[len(prefix):]))
    return out


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version, or None before the first commit."""
    done = _numbers(spark, f"{root}/{MARKERS}")
    return max(done) if done else None


def by_account(df: DataFrame) -> DataFrame:
    """Rows of an account in few files, so that a lookup skips the others by their smallest and largest
    account_id. A large account is cut further by the next column."""
    if "account_id" not in df.columns:
        return df
    columns = ["account_id", *[c for c in df.columns if c != "account_id"][:1]]
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def commit_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> int:
    """Write every table into a new version and publish it atomically; returns the version.

    Tables are written side by side. If one fails, nothing is published.
    """
    version = max(_numbers(spark, root, "v=") + [0]) + 1

    def write(name: str) -> None:
        by_account(tables[name]).write.mode("errorifexists").parquet(f"{root}/v={version}/{name}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(write, tables))
    fs, jvm = _fs(spark, root)
    path = jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(path(f"{root}/{MARKERS}"))
    tmp = path(f"{root}/{MARKERS}/.{version}.{uuid.uuid4().hex}.tmp")
    fs.create(tmp, False).close()
    if not fs.rename(tmp, path(f"{root}/{MARKERS}/{version}")):
        raise RuntimeError(f"could not publish version {version} under {root}")
    return version


def read_snapshot(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame:
    """A table of the given version, or of the one published last."""
    version = version or current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return spark.read.parquet(f"{root}/v={version}/{table}")
