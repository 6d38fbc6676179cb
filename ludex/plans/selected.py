"""Runs that name their sources: what each store's tables hold after all requests ran in order.

A step replaces its store's rows by those of the payloads fetched up to the request, so the last
request that ran a step decides. Instead of replaying requests, the rows of all fetches are
folded at these few moments of each account (see ``ludex.operators.fold``); documents never meet
requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.fold import fold_at
from ludex.plans.incremental import checkpointed
from ludex.plans.model import Model
from ludex.plans.platforms import RUN_ORDER
from ludex.plans.staging import ROWS, staging_tables
from ludex.plans.sync import refresh_runs, runs_with_steps
from ludex.sources.tables import Inputs

# Steps that replace a table's rows of a store, besides the store's own one.
PARTIAL_STEPS = {("library", "steam"): "steam:library", ("achievements", "steam"): "steam:achievements",
                 ("wishlist", "steam"): "steam:wishlist"}
TABLE_STORES = {"library": RUN_ORDER, "achievements": ["steam", "psn", "xbox"], "wishlist": ["steam"]}
LINK_KEY = ["account_id", "platform", "external_id"]


def table_runs(inputs: Inputs) -> DataFrame:
    """(account_id, platform, table, run) for every request and table that it replaces; run is (requested_at, run_id)."""
    def replaces(table: str, platform: str):
        steps = [platform, PARTIAL_STEPS.get((table, platform), platform)]
        return F.when(F.arrays_overlap("steps", F.array(*map(F.lit, steps))),
                      F.struct(F.lit(platform).alias("platform"), F.lit(table).alias("table")))

    pairs = F.array(*[replaces(t, p) for t, stores in TABLE_STORES.items() for p in stores])
    return (runs_with_steps(inputs).select("account_id", F.struct("requested_at", "run_id").alias("run"),
                                           F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("pair"))
            .select("account_id", "pair.*", "run"))


def deciding_runs(inputs: Inputs) -> DataFrame:
    """(account_id, platform, table, run, listed): the last run of each table, and the last library run up to
    it, whose links its rows may refer to."""
    runs = table_runs(inputs)
    last = runs.groupBy("account_id", "platform", "table").agg(F.max("run").alias("run"))
    library = runs.where(F.col("table") == "library").select("account_id", "platform", F.col("run").alias("listed"))
    return (last.join(library, ["account_id", "platform"]).where(F.col("listed") <= F.col("run"))
            .groupBy("account_id", "platform", "table", "run").agg(F.max("listed").alias("listed")))


def models_at(inputs: Inputs, moments: DataFrame) -> Model:
    """One model of what was known at many moments, each of which takes the place of an account.

    moments: (platform, account_id, moment, at); each sees only the documents of its store.
    """
    moments = moments.checkpoint()
    folded = {name: fold_at(rows(inputs.payloads), moments.where(F.col("platform") == name.split("_")[0])
                            .select("account_id", "moment", "at")).withColumnRenamed("moment", "account_id")
              for name, rows in ROWS.items()}
    return Model(inputs, staging=checkpointed(staging_tables(folded)))


def selected_tables(inputs: Inputs) -> dict[str, DataFrame]:
    """Library, achievements and wishlist after all requests; a library row names the request that wrote it."""
    deciding = deciding_runs(inputs).checkpoint()
    whole = deciding.select("account_id", "platform", "table", F.explode(F.array("run", "listed")).alias("run"))
    moment = F.struct("account_id", F.col("run.run_id").alias("run_id")).alias("moment")
    model = models_at(inputs, whole.select("platform", "account_id", moment, F.col("run.requested_at").alias("at")).distinct())

    def written(table: str, rows: DataFrame, run: str) -> DataFrame:
        """Rows as the deciding run of a table saw them."""
        runs = deciding.where(F.col("table") == table).select(
            "platform", F.struct("account_id", F.col(f"{run}.run_id").alias("run_id")).alias("account_id"))
        return (rows.join(runs, ["platform", "account_id"], "left_semi")
                .withColumn("run_id", F.col("account_id.run_id")).withColumn("account_id", F.col("account_id.account_id")))

    library = written("library", model.library, "run")
    wishlist = model.stg_steam_wishlist.select(
        "account_id", F.lit("steam").alias("platform"), F.col("app_id").cast("string").alias("external_id"), "added_at")
    tables = {"library": library}
    for table, rows in (("achievements", model.achievements), ("wishlist", wishlist)):
        listed = written(table, model.library, "listed").select(*LINK_KEY)
        tables[table] = written(table, rows, "run").drop("run_id").join(listed, LINK_KEY, "left_semi")
    return tables


def library_after(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per link in the library, with the achievement counts of its store."""
    counts = tables["achievements"].select(*LINK_KEY, "unlocked_count", "total_count")
    return tables["library"].join(counts, LINK_KEY, "left").select(
        *LINK_KEY, "run_id", "playtime_mins", "last_played_at", "never_launched", "unlocked_count", "total_count")


def source_refresh(inputs: Inputs) -> DataFrame:
    """Links and achievement rows of each store that a full-refresh request names, rebuilt from what was
    fetched up to the request."""
    targets = refresh_runs(inputs)
    model = models_at(inputs, targets.select("platform", "account_id", F.col("run_id").alias("moment"),
                                             F.col("requested_at").alias("at")))

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col("account_id").alias("run_id"), "platform").agg(F.count(F.lit(1)).alias(name))

    return (targets.select("run_id", "platform")
            .join(count(model.library, "n_links"), ["run_id", "platform"], "left")
            .join(count(model.achievements, "n_achievements"), ["run_id", "platform"], "left")
            .na.fill(0, ["n_links", "n_achievements"]))


def replace_platform_rows(current: DataFrame, rebuilt: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows of the targeted (account_id, platform) pairs replaced by rebuilt ones; all others untouched.

    ``targets`` lists the (account_id, platform) pairs being refreshed; both tables carry those
    two columns. Rows are removed with an anti join and the rebuilt rows of the same pairs are
    added with a semi join, so a refresh never touches another store's or account's rows.
    """
    pairs = targets.select("account_id", "platform").distinct()
    kept = current.join(pairs, ["account_id", "platform"], "left_anti")
    fresh = rebuilt.join(pairs, ["account_id", "platform"], "left_semi")
    return kept.unionByName(fresh.select(*current.columns))


def refresh_links(inputs: Inputs, current_links: DataFrame, targets: DataFrame) -> DataFrame:
    """Links after rebuilding the targeted (account, platform) pairs from payloads up to each cutoff.

    ``targets``: (account_id, platform, requested_at), one row per pair. Payloads of a targeted pair fetched
    at or before its cutoff are staged and promoted again; the other links stay as they are.
    """
    model = models_at(inputs, targets.select("platform", "account_id", F.col("account_id").alias("moment"),
                                             F.col("requested_at").alias("at")))
    return replace_platform_rows(current_links, model.promoted_links.select(*current_links.columns), targets)
