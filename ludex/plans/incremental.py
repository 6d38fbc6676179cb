"""Keep a published library up to date with only the payloads that landed since the last run.

Next to the library tables a publication holds the folded rows of all fetches so far (see
``ludex.plans.staging``). An update reads new payloads only, folds their rows into these, makes the
tables of the accounts that they concern anew and keeps the rows of all others. Folding goes by
fetch order, so payloads may land late, twice, or in any number of updates.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.fold import fold
from ludex.operators.snapshot import commit_snapshot, current_version, read_snapshot
from ludex.plans.model import Model
from ludex.plans.staging import ROWS, staging_tables
from ludex.session import ensure_checkpoint_dir
from ludex.sources.tables import Inputs

LINK_KEY = ["account_id", "platform", "external_id"]


def checkpointed(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table written to the checkpoint folder; independent ones side by side."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        return dict(zip(tables, pool.map(lambda df: df.checkpoint(), tables.values())))


def library_tables(model: Model) -> dict[str, DataFrame]:
    """What an update publishes, by table name; every table holds account_id."""
    staging = {name: getattr(model, name) for name in model.LINK_STAGING + ("stg_steam_achievements", "stg_steam_wishlist")}
    return staging | {
        "links": model.links.drop("order"),
        "entities": model.matched_entities.drop("first_order"),
        "library": model.library,
        "achievements": model.achievements,
        "entity_genres": model.genres,
        "wishlist": model.wishlist,
    }


def apply_payloads(payloads: DataFrame, inputs: Inputs, out_root: str) -> int:
    """Add payloads to the library published under out_root and publish the result as its next version.

    Only ``payloads`` are read, not those of ``inputs``. All tables become visible together. The first
    call publishes a new library.
    """
    spark = payloads.sparkSession
    ensure_checkpoint_dir(spark)
    version = current_version(spark, out_root)
    new = checkpointed({name: fold(rows(payloads)) for name, rows in ROWS.items()})
    touched = reduce(DataFrame.union, [df.select("account_id") for df in new.values()]).distinct().checkpoint()
    folded = new if version is None else checkpointed({
        name: fold(read_snapshot(spark, out_root, name, version).unionByName(df)) for name, df in new.items()})
    concerned = {name: df.join(touched, "account_id", "left_semi") for name, df in folded.items()}
    tables = library_tables(Model(inputs.with_payloads(payloads), staging=checkpointed(staging_tables(concerned))))
    if version is not None:
        tables = {name: read_snapshot(spark, out_root, name, version).join(touched, "account_id", "left_anti").unionByName(df)
                  for name, df in tables.items()}
    landed = payloads.agg(F.max("landed_at").alias("landed_at"))
    if version is not None:
        landed = landed.union(read_snapshot(spark, out_root, "applied", version)).agg(F.max("landed_at").alias("landed_at"))
    return commit_snapshot(spark, out_root, folded | tables | {"applied": landed})


def sync_landed(inputs: Inputs, out_root: str, before: dt.datetime | None = None) -> int:
    """Apply the payloads that landed after those applied last, up to a time if one is given.

    A time must have passed, with all that landed until then in the table, before it is used here.
    """
    spark, new = inputs.payloads.sparkSession, inputs.payloads
    if current_version(spark, out_root) is not None:
        last = read_snapshot(spark, out_root, "applied").first().landed_at
        if last is not None:
            new = new.where(F.col("landed_at") > F.lit(last))
    if before is not None:
        new = new.where(F.col("landed_at") < F.lit(before))
    return apply_payloads(new, inputs, out_root)


def _facts(spark: SparkSession, out_root: str, version: int) -> DataFrame:
    """Per link its minutes, and everything that is published of it as one value."""
    def whole(name: str) -> DataFrame:
        df = read_snapshot(spark, out_root, name, version)
        return df.select(*LINK_KEY, F.struct(*[c for c in sorted(df.columns) if c not in LINK_KEY]).alias(name))

    links = read_snapshot(spark, out_root, "links", version).select(*LINK_KEY, "entity_title", "catalog_id")
    return (links.join(whole("library"), LINK_KEY, "left").join(whole("achievements"), LINK_KEY, "left")
            .select(*LINK_KEY, F.col("library.playtime_mins").alias("playtime_mins"),
                    F.struct("entity_title", "catalog_id", "library", "achievements").alias("facts")))


def link_changes(spark: SparkSession, out_root: str, before: int, after: int) -> DataFrame:
    """Per link of one published version whether it is new, changed or the same since another."""
    old = _facts(spark, out_root, before).withColumnsRenamed({"playtime_mins": "playtime_mins_before", "facts": "old_facts"})
    change = (F.when(F.col("old_facts").isNull(), "new").when(F.col("old_facts").eqNullSafe(F.col("facts")), "same")
              .otherwise("changed"))
    return (_facts(spark, out_root, after).join(old, LINK_KEY, "left")
            .select(*LINK_KEY, change.alias("change"), "playtime_mins_before", "playtime_mins"))
