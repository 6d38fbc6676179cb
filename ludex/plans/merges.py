"""Users' merge and unmerge requests applied to the entity model in time order.

A request names two entries by a link each. A merge folds the topmost entry above one of them
into that above the other: the survivor has more links of its own (ties: the earlier created
one); its title is the trimmed preferred title when given, else its own; cover and catalogue
id are its own, else the other's. Genres, availability and preferences move to the survivor,
whose own rows win; the other entry keeps its links and points at the survivor (merged_into).
An unmerge, naming the two sides in either order, undoes the merge that brought them together;
what had moved stays with the survivor. Requests that name an unknown link, that merge an
entry with itself or that unmerge entries which aren't merged are rejected with a reason.

Only requests that touch the same entries depend on each other. They form the connected
components of the graph with a link per request; each component is worked off by itself, so
an account with very many requests is spread over many tasks. Requests are few bytes but much
work, so they are dealt to as many tasks as any shuffle has, however small they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.components import connected_components
from ludex.plans.model import Model
from ludex.plans.views import grid_view

_FACTS = ("title", "cover_url", "catalog_id", "n_links", "rank", "ext")
_RESULT = ("request_id long, reason string, survivor_id long, other_id long, entity_id long, title string, "
           "cover_url string, catalog_id long, merged_into long, top_id long, holder_id long, place int")
_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


@dataclass
class MergeState:
    entities: DataFrame      # account_id, entity_id, entry, title, cover_url, catalog_id, merged_into, top_id
    links: DataFrame         # account_id, platform, external_id, catalog_id, entity_id, top_id
    genres: DataFrame        # account_id, entity_id, genre
    availability: DataFrame  # account_id, entity_id, target_platform, available, external_id, checked_at
    prefs: DataFrame         # account_id, entity_id, rating, hidden, updated_at
    outcomes: DataFrame      # request_id, account_id, action, status, reason, survivor_id, other_id


def _work_off(requests: pa.Table) -> pa.Table:
    """Apply requests that depend on each other: one row per request, then one per entry named."""
    rows = sorted(requests.to_pylist(), key=lambda r: (r["requested_at"], r["request_id"]))
    entries = {r[f"{side}_id"]: {c: r[f"{side}_{c}"] for c in _FACTS} for r in rows for side in "ab"}
    parent: dict[int, tuple[int, int]] = {}  # entry -> (survivor, number of the merge)
    held = {e: [e] for e in entries}  # whose genres, availability and preferences an entry has; the first win
    out = []

    def upwards(entry: int) -> list[int]:
        line = [entry]
        while line[-1] in parent:
            line.append(parent[line[-1]][0])
        return line

    for number, r in enumerate(rows):
        a, b = upwards(r["a_id"]), upwards(r["b_id"])
        reason = survivor = other = None
        if r["action"] == "merge" and a[-1] == b[-1]:
            reason = "same_entity"
        elif r["action"] == "merge":
            survivor, other = sorted((a[-1], b[-1]), key=lambda e: (
                -entries[e]["n_links"], entries[e]["rank"], entries[e]["ext"]))
            kept, gone = entries[survivor], entries[other]
            kept["title"] = (r["preferred_title"] or "").strip() or kept["title"]
            for c in ("cover_url", "catalog_id"):
                kept[c] = next((v for v in (kept[c], gone[c]) if v not in (None, "")), None)
            held[survivor] += held[other]
            held[other] = []
            parent[other] = survivor, number
        elif r["action"] == "unmerge":
            above_b = set(b)
            shared = next((e for e in a if e in above_b), None)
            below = [line[line.index(shared) - 1] for line in (a, b) if shared is not None and line[0] != shared]
            if below:
                other = max(below, key=lambda e: parent[e][1])
                survivor = parent.pop(other)[0]
            else:
                reason = "not_merged"
        else:
            reason = "unknown_action"
        out.append({"request_id": r["request_id"], "reason": reason, "survivor_id": survivor, "other_id": other})
    for holder, owners in held.items():
        for place, e in enumerate(owners):
            facts = {c: entries[e][c] for c in ("title", "cover_url", "catalog_id")}
            out.append({"entity_id": e, **facts, "merged_into": parent.get(e, (None,))[0], "top_id": upwards(e)[-1],
                        "holder_id": holder, "place": place})
    columns = [c.split() for c in _RESULT.split(", ")]
    return pa.Table.from_pylist(out, pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in columns]))


def apply_merge_requests(model: Model, requests: DataFrame | None = None) -> MergeState:
    """The entity model after all requests (default: the model's own), taken in (requested_at, request_id) order."""
    requests = (model.inputs.merge_requests if requests is None else requests).dropDuplicates(["request_id"])
    by_title = F.xxhash64("account_id", "entity_title").alias("entity_id")
    links = model.links.select("account_id", "platform", "external_id", "catalog_id", "order", by_title)
    named = links.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_links"), F.min_by(F.concat_ws(":", "platform", "external_id"), "order").alias("entry"))
    entities = model.entities.select(
        "account_id", F.xxhash64("account_id", "title").alias("entity_id"), "title", "cover_url", "catalog_id",
        F.col("first_order.rank").alias("rank"), F.col("first_order.ext").alias("ext")).join(named, "entity_id")

    def side(s: str) -> DataFrame:
        return links.select("account_id", F.col("platform").alias(f"{s}_platform"),
                            F.col("external_id").alias(f"{s}_external_id"), F.col("entity_id").alias(f"{s}_id"))

    def facts(s: str) -> DataFrame:
        return entities.select(F.col("entity_id").alias(f"{s}_id"), *[F.col(c).alias(f"{s}_{c}") for c in _FACTS])

    asked = (requests.join(side("a"), ["account_id", "a_platform", "a_external_id"], "left")
             .join(side("b"), ["account_id", "b_platform", "b_external_id"], "left")
             .select("request_id", "account_id", "action", "preferred_title", "requested_at", "a_id", "b_id").checkpoint())
    known = asked.where(F.col("a_id").isNotNull() & F.col("b_id").isNotNull())
    groups = connected_components(known.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    done = (known.join(groups, F.col("a_id") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "a_id")).drop("node")
            .join(facts("a"), "a_id").join(facts("b"), "b_id")
            .repartition(tasks, "component").groupBy("component").applyInArrow(_work_off, _RESULT).checkpoint())

    decided = done.where(F.col("request_id").isNotNull()).select("request_id", "reason", "survivor_id", "other_id")
    reason = F.when(F.col("a_id").isNull() | F.col("b_id").isNull(), F.lit("unknown_link")).otherwise(F.col("reason"))
    outcomes = (asked.join(decided, "request_id", "left").withColumn("reason", reason)
                .select("request_id", "account_id", "action",
                        F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
                        "reason", "survivor_id", "other_id"))

    touched = done.where(F.col("entity_id").isNotNull())
    changed = touched.select("entity_id", "merged_into", "top_id", F.struct(
        "title", "cover_url", "catalog_id").alias("new"))
    entities = entities.join(changed, "entity_id", "left").select(
        "account_id", "entity_id", "entry",
        *[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
          for c in ("title", "cover_url", "catalog_id")],
        "merged_into", F.coalesce("top_id", "entity_id").alias("top_id"))
    links = links.drop("order").join(touched.select("entity_id", "top_id"), "entity_id", "left").withColumn(
        "top_id", F.coalesce("top_id", "entity_id"))

    def moved(table: DataFrame) -> DataFrame:
        """Rows under the entry that holds them now; place tells which win."""
        return (table.withColumn("entity_id", by_title).drop("entity_title")
                .join(touched.select("entity_id", "holder_id", "place"), "entity_id", "left")
                .withColumn("entity_id", F.coalesce("holder_id", "entity_id"))
                .withColumn("place", F.coalesce("place", F.lit(0))).drop("holder_id"))

    def first_of(table: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
        return (moved(table).groupBy("account_id", "entity_id", *keys)
                .agg(F.min_by(F.struct(*columns), "place").alias("row")).select("account_id", "entity_id", *keys, "row.*"))

    return MergeState(
        entities=entities, links=links,
        genres=moved(model.genres).select("account_id", "entity_id", "genre").distinct(),
        availability=first_of(model.availability, ["target_platform"], ["available", "external_id", "checked_at"]),
        prefs=first_of(model.prefs, [], ["rating", "hidden", "updated_at"]), outcomes=outcomes)


def merge_outcomes(state: MergeState) -> DataFrame:
    """One row per request: applied or rejected with reason, and the survivor's resulting title."""
    titles = state.entities.select(F.col("entity_id").alias("survivor_id"), F.col("title").alias("survivor_title"))
    return (state.outcomes.join(titles, "survivor_id", "left")
            .select("request_id", "account_id", "action", "status", "reason", "survivor_title"))


def merged_entries(state: MergeState) -> DataFrame:
    """Per free entity, all entries below it, merged directly or not, with their platforms."""
    tops = state.entities.select(F.col("entity_id").alias("top_id"), F.col("title").alias("entity_title"))
    platforms = state.links.groupBy("entity_id").agg(F.array_sort(F.collect_set("platform")).alias("child_platforms"))
    return (state.entities.where(F.col("merged_into").isNotNull())
            .join(platforms, "entity_id").join(tops, "top_id")
            .select("account_id", "entity_title", F.col("title").alias("child_title"), "child_platforms"))


def entity_header(state: MergeState) -> DataFrame:
    """Header of each free entity's detail page, with the links of all entries below it."""
    names = F.array_sort(F.collect_set(F.concat_ws(":", "platform", "external_id"))).alias("links")
    links = state.links.groupBy(F.col("top_id").alias("entity_id")).agg(names)
    return (state.entities.where(F.col("merged_into").isNull()).join(links, "entity_id")
            .select("account_id", "entry", "title", "cover_url", "catalog_id", "links"))


def merged_grid(model: Model, state: MergeState) -> DataFrame:
    """The grid view after users' merges: every link counts for the topmost entry above its own.

    entry names an entity by its first link, as titles may repeat after merges.
    """
    def keyed(table: DataFrame, key: str = "entity_id", name: str = "entity_title") -> DataFrame:
        """The view joins on titles; here ids stand in for them."""
        return table.withColumn(name, F.col(key).cast("string"))

    merged = SimpleNamespace(
        links=keyed(state.links, "top_id"), library=model.library, achievements=model.achievements,
        wishlist=model.wishlist, stg_psn_library=model.stg_psn_library, genres=keyed(state.genres),
        availability=keyed(state.availability), prefs=keyed(state.prefs), entities=keyed(state.entities, name="title"))
    grid = grid_view(merged).withColumnRenamed("title", "_id")
    names = state.entities.select(F.col("entity_id").cast("string").alias("_id"), "entry", "title")
    columns = [c for c in grid.columns if c not in ("account_id", "_id")]
    return (grid.join(names, "_id").select("account_id", "entry", "title", *columns)
            .orderBy(F.col("playtime_mins").desc_nulls_last(), "account_id", "entry"))
