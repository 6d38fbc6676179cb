"""Store one (steam): owned games (JSON and XML), app details, achievements, wishlist.

Each function takes the landed payload table and returns staging rows; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.casts import tcast
from ludex.functions.epoch import epoch_ts
from ludex.operators.fold import fold
from ludex.sources.payloads import (
    documents,
    in_doc,
    json_doc,
    latest_fetch,
    latest_usable,
    parse_games_xml,
    usable_payloads,
    vget,
)

LIBRARY_COLS = ["payload_id", "account_id", "ordinal", "app_id", "name",
                "playtime_forever_mins", "playtime_2weeks_mins", "last_played_at"]


def flatten_owned_games(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per listed game of every usable owned_games fetch (ordinal = 1-based position).

    Landed copies of a fetch are removed on the flattened rows (not on the bodies) when
    ``dedupe``; order-based upserts over these rows do not need it.
    """
    games = (usable_payloads(payloads, ("owned_games",), dedupe=False)
             .select("payload_id", "account_id", "fetched_at",
                     F.posexplode(vget(json_doc(F.col("body")), "$.response.games", "array<variant>"))
                     .alias("pos", "g")))
    rows = (games
            .select("payload_id", "account_id", "fetched_at",
                    (F.col("pos") + 1).cast("int").alias("ordinal"),
                    vget("g", "$.appid", "int").alias("app_id"),
                    F.coalesce(vget("g", "$.name", "string"), F.lit("")).alias("name"),
                    F.coalesce(vget("g", "$.playtime_forever", "int"), F.lit(0)).alias("playtime_forever_mins"),
                    vget("g", "$.playtime_2weeks", "int").alias("playtime_2weeks_mins"),
                    epoch_ts(vget("g", "$.rtime_last_played", "bigint")).alias("last_played_at"))
            .where(F.col("app_id").isNotNull()))
    return rows.dropDuplicates(["payload_id", "ordinal"]) if dedupe else rows


def _hours_to_minutes(text):
    hours = tcast(F.regexp_replace(text, ",", ""), "double")
    return F.coalesce(tcast(hours * F.lit(60.0), "int"), F.lit(0))


def flatten_games_xml(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per <game> of every usable games_xml fetch; hours text becomes whole minutes."""
    games = (usable_payloads(payloads, ("games_xml",), dedupe=False)
             .select("payload_id", "account_id", "fetched_at",
                     F.posexplode(parse_games_xml(F.col("body")).getField("games").getField("game"))
                     .alias("pos", "g")))
    app_text = F.trim(F.col("g.appID"))
    two_weeks = _hours_to_minutes(F.col("g.hoursLast2Weeks"))
    rows = (games
            .where((F.coalesce(app_text, F.lit("")) != "") & (F.coalesce(F.trim(F.col("g.name")), F.lit("")) != ""))
            .select("payload_id", "account_id", "fetched_at",
                    (F.col("pos") + 1).cast("int").alias("ordinal"),
                    tcast(app_text, "int").alias("app_id"),
                    F.col("g.name").alias("name"),
                    _hours_to_minutes(F.col("g.hoursOnRecord")).alias("playtime_forever_mins"),
                    F.when(two_weeks != 0, two_weeks).alias("playtime_2weeks_mins"),
                    F.lit(None).cast("timestamp").alias("last_played_at"))
            .where(F.col("app_id").isNotNull()))
    return rows.dropDuplicates(["payload_id", "ordinal"]) if dedupe else rows


def game_rows(payloads: DataFrame) -> DataFrame:
    """Listed games of every usable fetch, JSON and XML, to be folded per (account, endpoint, app)."""
    rows = (flatten_owned_games(payloads, dedupe=False).withColumn("endpoint", F.lit("owned_games"))
            .unionByName(flatten_games_xml(payloads, dedupe=False).withColumn("endpoint", F.lit("games_xml"))))
    order = F.struct("fetched_at", "payload_id", "ordinal").alias("order")
    return rows.select("account_id", "endpoint", "app_id", F.struct(order, "name").alias("first"),
                       F.struct(order, "playtime_forever_mins", "playtime_2weeks_mins", "last_played_at").alias("last"))


def used_games(games: DataFrame) -> DataFrame:
    """Folded games of the list that counts: the JSON one where it ever lists games, else the XML one.

    After folding an account has one row per game, so that no account is large here, however often it was fetched.
    """
    listed = games.where(F.col("endpoint") == "owned_games")
    accounts = listed.select("account_id").distinct()
    return listed.unionByName(games.where(F.col("endpoint") == "games_xml").join(accounts, "account_id", "left_anti"))


def owned_games_fallback(payloads: DataFrame) -> DataFrame:
    """Per account with a usable game-list fetch: which list is used and how many apps it names."""
    accounts = (usable_payloads(payloads, ("owned_games", "games_xml"), dedupe=False)
                .select("account_id").distinct())
    used = used_games(fold(game_rows(payloads))).groupBy("account_id").agg(
        F.first("endpoint").alias("used_endpoint"), F.count(F.lit(1)).alias("n_apps"))
    return (accounts.join(used, "account_id", "left")
            .select("account_id",
                    F.coalesce("used_endpoint", F.lit("games_xml")).alias("used_endpoint"),
                    F.coalesce("n_apps", F.lit(0)).cast("bigint").alias("n_apps")))


def stage_games(games: DataFrame) -> DataFrame:
    """One row per (account, app) from folded games: the name of the first fetch, the play columns of the last."""
    return used_games(games).select("account_id", "app_id", "first.name", "last.playtime_forever_mins",
                                    "last.playtime_2weeks_mins", "last.last_played_at")


def stage_steam_library(payloads: DataFrame) -> DataFrame:
    """Upsert every fetch into one row per (account, app) in fetch order.

    name is insert-only (first fetch holding the key, first position in it); the play
    columns follow the last fetch holding the key (last position), NULLs included.
    """
    return stage_games(fold(game_rows(payloads)))


def detail_rows(payloads: DataFrame) -> DataFrame:
    """App details of every usable fetch, to be folded per (account, request key). A fetch without success has none."""
    def texts(entry: Column, path: str) -> Column:
        items = F.try_variant_get(entry["value"], path, "array<struct<description: string>>")["description"]
        return F.coalesce(F.filter(items, lambda x: x.isNotNull()), F.array().cast("array<string>"))

    def details(entry: Column) -> Column:
        usable = ((F.try_variant_get(entry["value"], "$.success", "boolean") == F.lit(True))
                  & F.try_variant_get(entry["value"], "$.data", "map<string,variant>").isNotNull())
        return F.struct(F.when(usable, tcast(entry["key"], "int")).alias("app_id"),
                        F.try_variant_get(entry["value"], "$.data.name", "string").alias("name"),
                        texts(entry, "$.data.genres").alias("genres"),
                        texts(entry, "$.data.categories").alias("categories"),
                        F.coalesce(F.try_variant_get(entry["value"], "$.data.content_descriptors.ids", "array<string>"),
                                   F.array().cast("array<string>")).alias("content_descriptors"),
                        F.array().cast("array<string>").alias("tags"),
                        F.try_variant_get(entry["value"], "$.data.header_image", "string").alias("header_image"),
                        F.try_variant_get(entry["value"], "$.data.release_date.date", "string").alias("release_date"))

    apps = F.transform(F.map_entries(in_doc("$", "map<string,variant>")), details)
    return documents(payloads, "app_details").select(
        "account_id", "request_key", F.struct("order", F.filter(apps, lambda a: a["app_id"].isNotNull()).alias("apps")).alias("last"))


def stage_details(details: DataFrame) -> DataFrame:
    """Staged app details from folded ones: per (account, app) those of the last fetch."""
    rows = details.select("account_id", "last.order.*", F.explode("last.apps").alias("app")).select(
        "account_id", "payload_id", "fetched_at", "app.*")
    cols = ["name", "genres", "categories", "content_descriptors", "tags", "header_image",
            "release_date", "payload_id", "fetched_at"]
    return latest_fetch(rows, ["account_id", "app_id"], cols)


def flatten_app_details(payloads: DataFrame) -> DataFrame:
    """Staged app details from the latest usable app_details fetch per (account, request key)."""
    return stage_details(fold(detail_rows(payloads)))


def achievement_rows(payloads: DataFrame) -> DataFrame:
    """Achievement counts of every usable player list, to be folded per (account, request key); NULL without success."""
    items = in_doc("$.playerstats.achievements", "array<struct<achieved: boolean>>")
    unlocked = F.size(F.filter(items["achieved"], lambda x: F.coalesce(x, F.lit(False))))
    listed = (in_doc("$.playerstats.success", "boolean") == F.lit(True)) & (F.size(items) > 0)
    return documents(payloads, "player_achievements").select("account_id", "request_key", F.struct(
        "order", F.when(listed, unlocked).cast("int").alias("unlocked_count"),
        F.when(listed, F.size(items)).cast("int").alias("total_count")).alias("last"))


def stage_achievements(counts: DataFrame) -> DataFrame:
    """Unlocked/total/percentage per (account, app) from folded counts."""
    return (counts.select("account_id", tcast("request_key", "int").alias("app_id"), "last.unlocked_count", "last.total_count")
            .where(F.col("app_id").isNotNull() & F.col("total_count").isNotNull())
            .withColumn("completion_pct", F.round(F.col("unlocked_count") / F.col("total_count") * 100.0, 2)))


def summarise_achievements(payloads: DataFrame) -> DataFrame:
    """Unlocked/total/percentage per (account, app) from the latest usable player list."""
    return stage_achievements(fold(achievement_rows(payloads)))


def achievement_details(payloads: DataFrame) -> DataFrame:
    """Per-achievement rows: the player's states joined to the game's schema texts."""
    players = usable_payloads(payloads, ("player_achievements",), dedupe=False).withColumn(
        "doc", json_doc(F.col("body")))
    players = players.where(vget("doc", "$.playerstats.success", "boolean") == F.lit(True))
    latest_players = latest_fetch(players, ["account_id", "request_key"], ["payload_id", "fetched_at", "doc"])
    states = (latest_players
              .select("account_id", "request_key",
                      F.posexplode(vget("doc", "$.playerstats.achievements", "array<variant>")).alias("pos", "a"))
              .select("account_id", "request_key", "pos",
                      vget("a", "$.apiname", "string").alias("api_name"),
                      (vget("a", "$.achieved", "double") == 1.0).alias("achieved"),
                      epoch_ts(vget("a", "$.unlocktime", "bigint")).alias("unlock_time"))
              .where(F.col("api_name").isNotNull())
              .groupBy("account_id", "request_key", "api_name")
              .agg(F.max_by(F.struct("achieved", "unlock_time"), "pos").alias("s")))
    schema_entries = (latest_usable(payloads, "achievement_schema")
                      .select("account_id", "request_key",
                              F.posexplode(vget(json_doc(F.col("body")), "$.game.availableGameStats.achievements",
                                                "array<variant>")).alias("pos", "e"))
                      .select("account_id", "request_key", "pos",
                              vget("e", "$.name", "string").alias("api_name"),
                              vget("e", "$.displayName", "string").alias("display_name"),
                              vget("e", "$.description", "string").alias("description"),
                              vget("e", "$.icon", "string").alias("icon_url"),
                              vget("e", "$.icongray", "string").alias("icon_gray_url"))
                      .where(F.col("api_name").isNotNull()))
    texts = (schema_entries.groupBy("account_id", "request_key", "api_name")
             .agg(F.max_by(F.struct("display_name", "description", "icon_url", "icon_gray_url"), "pos").alias("t")))
    games_with_schema = schema_entries.select("account_id", "request_key").distinct()
    keys = ["account_id", "request_key", "api_name"]
    return (states.join(games_with_schema, ["account_id", "request_key"], "left_semi")
            .join(texts, keys, "left")
            .select("account_id",
                    tcast("request_key", "int").alias("app_id"),
                    "api_name",
                    *[F.coalesce(F.col(f"t.{c}"), F.lit("")).alias(c)
                      for c in ("display_name", "description", "icon_url", "icon_gray_url")],
                    F.col("s.achieved").alias("achieved"),
                    F.col("s.unlock_time").alias("unlock_time"))
            .where(F.col("app_id").isNotNull()))


def wishlist_rows(payloads: DataFrame) -> DataFrame:
    """Wishlist of every usable fetch, to be folded per account; only all-digit keys count."""
    games = F.transform(F.map_entries(in_doc("$", "map<string,variant>")), lambda e: F.struct(
        F.when(e["key"].rlike("^[0-9]+$"), tcast(e["key"], "int")).alias("app_id"),
        epoch_ts(F.try_variant_get(e["value"], "$.added", "bigint")).alias("added_at")))
    return documents(payloads, "wishlist").select(
        "account_id", F.struct("order", F.filter(games, lambda g: g["app_id"].isNotNull()).alias("games")).alias("last"))


def stage_wishlist(wishlists: DataFrame) -> DataFrame:
    return wishlists.select("account_id", F.explode("last.games").alias("game")).select("account_id", "game.*")


def flatten_wishlist(payloads: DataFrame) -> DataFrame:
    """Rows per (account, app) of the latest usable wishlist map."""
    return stage_wishlist(fold(wishlist_rows(payloads)))


# Independent DuckDB statements of the JSON flatteners above, used to check them. A usable JSON
# payload: status 200, a body that is not blank and parses as JSON; the latest by (fetched_at, payload_id).
_USABLE_LATEST_SQL = r"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, request_key
                                 ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM payloads
    WHERE endpoint = '{endpoint}' AND status = 200 AND body IS NOT NULL
      AND NOT regexp_full_match(body, '\s*') AND json_valid(body))
  WHERE rn = 1
"""

FLATTEN_WISHLIST_SQL = r"""
WITH l AS (""" + _USABLE_LATEST_SQL.format(endpoint="wishlist") + r"""),
k AS (SELECT account_id, body, unnest(json_keys(body)) AS key FROM l),
v AS (SELECT account_id, key,
             TRY_CAST(json_extract(body, '$."' || key || '".added') AS BIGINT) AS added FROM k
      WHERE regexp_full_match(key, '[0-9]+'))
SELECT account_id, TRY_CAST(key AS INTEGER) AS app_id,
       CASE WHEN added <> 0 THEN make_timestamp(added * 1000000) END AS added_at
FROM v WHERE TRY_CAST(key AS INTEGER) IS NOT NULL
"""

SUMMARISE_ACHIEVEMENTS_SQL = r"""
WITH l AS (""" + _USABLE_LATEST_SQL.format(endpoint="player_achievements") + r"""),
a AS (SELECT account_id, request_key, json_extract(body, '$.playerstats.achievements') AS items
      FROM l WHERE json_extract_string(body, '$.playerstats.success') = 'true'),
e AS (SELECT account_id, request_key, json_array_length(items) AS total,
             unnest(json_extract(items, '$[*]')) AS item
      FROM a WHERE json_type(items) = 'ARRAY' AND json_array_length(items) > 0),
f AS (SELECT account_id, request_key, total,
             coalesce(TRY_CAST(json_extract_string(item, '$.achieved') AS DOUBLE) <> 0,
                      json_extract_string(item, '$.achieved') = 'true', false) AS got
      FROM e)
SELECT account_id, TRY_CAST(request_key AS INTEGER) AS app_id,
       count(*) FILTER (WHERE got)::INTEGER AS unlocked_count, any_value(total)::INTEGER AS total_count,
       round(count(*) FILTER (WHERE got) / any_value(total) * 100.0, 2) AS completion_pct
FROM f GROUP BY account_id, request_key
HAVING TRY_CAST(request_key AS INTEGER) IS NOT NULL
"""

FLATTEN_OWNED_GAMES_SQL = r"""
WITH u AS (
  SELECT DISTINCT ON (payload_id) * FROM payloads
  WHERE endpoint = 'owned_games' AND status = 200 AND body IS NOT NULL
    AND NOT regexp_full_match(body, '\s*') AND json_valid(body)
), g AS (
  SELECT payload_id, account_id, json_extract(body, '$.response.games[*]') AS games FROM u
), e AS (
  SELECT payload_id, account_id, games, unnest(range(1, len(games) + 1)) AS i FROM g
), f AS (
  SELECT payload_id, account_id, i, games[i] AS x FROM e
)
SELECT payload_id, account_id, i::INTEGER AS ordinal,
       TRY_CAST(json_extract(x, '$.appid') AS INTEGER) AS app_id,
       coalesce(json_extract_string(x, '$.name'), '') AS name,
       coalesce(TRY_CAST(json_extract(x, '$.playtime_forever') AS INTEGER), 0) AS playtime_forever_mins,
       TRY_CAST(json_extract(x, '$.playtime_2weeks') AS INTEGER) AS playtime_2weeks_mins,
       CASE WHEN TRY_CAST(json_extract(x, '$.rtime_last_played') AS BIGINT) <> 0
            THEN make_timestamp(TRY_CAST(json_extract(x, '$.rtime_last_played') AS BIGINT) * 1000000)
       END AS last_played_at
FROM f
WHERE TRY_CAST(json_extract(x, '$.appid') AS INTEGER) IS NOT NULL
"""

FLATTEN_APP_DETAILS_SQL = r"""
WITH l AS (""" + _USABLE_LATEST_SQL.format(endpoint="app_details") + r"""),
k AS (SELECT account_id, fetched_at, payload_id, body, unnest(json_keys(body)) AS key FROM l
      WHERE json_type(body) = 'OBJECT'),
e AS (SELECT account_id, fetched_at, payload_id, key, json_extract(body, '$."' || key || '"') AS entry FROM k),
d AS (SELECT account_id, fetched_at, payload_id, TRY_CAST(key AS INTEGER) AS app_id,
             json_extract(entry, '$.data') AS data FROM e
      WHERE json_extract_string(entry, '$.success') = 'true' AND json_type(entry, '$.data') = 'OBJECT'),
r AS (SELECT account_id, app_id, fetched_at, payload_id,
             json_extract_string(data, '$.name') AS name,
             coalesce(list_filter(list_transform(json_extract(data, '$.genres[*]'),
                                                 lambda g: json_extract_string(g, '$.description')),
                                  lambda x: x IS NOT NULL), []::VARCHAR[]) AS genres,
             coalesce(list_filter(list_transform(json_extract(data, '$.categories[*]'),
                                                 lambda g: json_extract_string(g, '$.description')),
                                  lambda x: x IS NOT NULL), []::VARCHAR[]) AS categories,
             coalesce(json_extract_string(data, '$.content_descriptors.ids[*]'), []::VARCHAR[])
               AS content_descriptors,
             []::VARCHAR[] AS tags,
             json_extract_string(data, '$.header_image') AS header_image,
             json_extract_string(data, '$.release_date.date') AS release_date,
             row_number() OVER (PARTITION BY account_id, app_id ORDER BY fetched_at DESC, payload_id DESC) AS w
      FROM d WHERE app_id IS NOT NULL)
SELECT account_id, app_id, name, genres, categories, content_descriptors, tags, header_image, release_date
FROM r WHERE w = 1
"""
