"""Identity work beyond exact matching: normalised titles, scored candidates, series-aware pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.epoch import epoch_date
from ludex.functions.titles import main_title, norm_title
from ludex.operators.closure import resolve_roots
from ludex.plans.model import Model

LINK_KEY = ["account_id", "platform", "external_id"]


def catalog_version_roots(catalog_games: DataFrame) -> DataFrame:
    """Base game of every catalogue entry by closing version-parent chains."""
    return resolve_roots(catalog_games.select("catalog_id", "version_parent"), "catalog_id", "version_parent")


def _base_catalog_keys(model: Model) -> DataFrame:
    base = model.inputs.catalog_games.where(F.col("version_parent").isNull()).select("catalog_id", "name")
    return base.select("catalog_id", norm_title(F.col("name")).alias("norm"),
                       main_title(F.col("name")).alias("main"))


def normalised_title_match(model: Model) -> DataFrame:
    """Links left unmatched by exact lookup, matched on normalised titles, then on main titles."""
    keys = _base_catalog_keys(model)
    by_norm = keys.groupBy("norm").agg(F.min("catalog_id").alias("norm_id"))
    by_main = keys.groupBy("main").agg(F.min("catalog_id").alias("main_id"))
    links = (model.resolved.where(F.col("catalog_id").isNull())
             .select(*LINK_KEY, "title", norm_title(F.col("title")).alias("norm"),
                     main_title(F.col("title")).alias("main")))
    out = links.join(by_norm, "norm", "left").join(by_main, "main", "left")
    return out.select(
        *LINK_KEY, "title",
        F.coalesce("norm_id", "main_id").alias("catalog_id"),
        F.when(F.col("norm_id").isNotNull(), F.lit("normalised"))
        .when(F.col("main_id").isNotNull(), F.lit("main_title")).alias("matched_by"))


def scored_match(model: Model, accept: float = 0.8, review: float = 0.6) -> DataFrame:
    """Score catalogue candidates of links left unmatched by exact and normalised lookups."""
    unmatched = normalised_title_match(model).where(F.col("catalog_id").isNull()).select(*LINK_KEY, "title")
    return score_links(model, unmatched, accept, review)


def similar_titles(links: DataFrame, entries: DataFrame, least: float) -> DataFrame:
    """(norm, cnorm, similarity) of all distinct titles whose word sets overlap (Jaccard) by least or more.

    Two such sets share a word among the rarest of each: all but least of its words, and one more. So
    only titles that share one of these words are compared, and frequent words bring nobody together.
    """
    def words_of(df: DataFrame, title: str) -> DataFrame:
        return df.where(F.col(title) != "").select(title).distinct().withColumn(
            "words", F.array_distinct(F.split(title, " ")))

    sides = [(words_of(links, "norm"), "norm"), (words_of(entries, "cnorm"), "cnorm")]
    counts = sides[0][0].select("words").union(sides[1][0].select("words")).select(
        F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def rare(df: DataFrame, title: str) -> DataFrame:
        n_rare = F.size("words") - F.ceil(F.size("words") * least) + 1
        ordered = (df.select(title, F.explode("words").alias("word")).join(counts, "word").groupBy(title)
                   .agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("all")))
        return ordered.join(df, title).select(
            title, F.col("words").alias(f"{title}_words"),
            F.explode(F.slice("all", F.lit(1), n_rare.cast("int"))).alias("x")).select(title, f"{title}_words", "x.word")

    met = rare(*sides[0]).join(rare(*sides[1]), "word").drop("word").distinct()
    shared = F.size(F.array_intersect("norm_words", "cnorm_words"))
    similarity = shared / (F.size("norm_words") + F.size("cnorm_words") - shared)
    return met.select("norm", "cnorm", similarity.alias("similarity")).where(F.col("similarity") >= least)


def score_links(model: Model, links: DataFrame, accept: float = 0.8, review: float = 0.6) -> DataFrame:
    """Score catalogue candidates of the given links (account, platform, external id, title).

    score = 0.8 x overlap of the titles' words + 0.1 if the release years agree + 0.1 if a publisher's name
    appears in the link's store title. The best base catalogue entry decides; two best with equal score
    are a conflict. Every link gets a row; without a candidate that could reach the review threshold
    the catalogue id and the score are NULL and the link is rejected.
    """
    gog_years = model.stg_gog_library.select(
        "account_id", F.lit("gog").alias("platform"), F.col("product_id").alias("external_id"),
        F.year("release_date").alias("link_year"))
    links = links.join(gog_years, LINK_KEY, "left").withColumn("norm", norm_title(F.col("title")))
    names = F.transform(F.filter(F.coalesce("involved_companies", F.array()), lambda c: c["publisher"]),
                        lambda c: F.lower(F.trim(c["company"]["name"])))
    entries = model.inputs.catalog_games.where(F.col("version_parent").isNull()).select(
        "catalog_id", norm_title(F.col("name")).alias("cnorm"),
        F.year(epoch_date(F.col("first_release_date"), zero_is_null=False)).alias("cat_year"),
        F.filter(names, lambda name: F.length(name) > 0).alias("publishers"))
    near = similar_titles(links, entries, (review - 0.2) / 0.8)
    year_ok = F.coalesce(F.col("link_year") == F.col("cat_year"), F.lit(False)).cast("double")
    pub_ok = F.coalesce(F.exists("publishers", lambda p: F.contains(F.lower("title"), p)), F.lit(False)).cast("double")
    scored = (links.join(near, "norm").join(entries, "cnorm")
              .select(*LINK_KEY, "catalog_id", (0.8 * F.col("similarity") + 0.1 * year_ok + 0.1 * pub_ok).alias("score")))
    top = scored.groupBy(*LINK_KEY, "score").agg(F.min("catalog_id").alias("catalog_id"), F.count(F.lit(1)).alias("n"))
    best = top.groupBy(*LINK_KEY).agg(F.max(F.struct("score", "catalog_id", "n")).alias("b"))
    decision = (F.when(F.col("b").isNull() | (F.col("b.score") < review), F.lit("rejected"))
                .when(F.col("b.n") > 1, F.lit("conflict"))
                .when(F.col("b.score") >= accept, F.lit("accepted"))
                .otherwise(F.lit("review")))
    return links.join(best, LINK_KEY, "left").select(
        *LINK_KEY, "title", "b.catalog_id", F.round("b.score", 4).alias("score"), decision.alias("decision"))


def low_signal_entities(model: Model) -> DataFrame:
    """Entities with only gog links, or a psn link at 0 trophy progress, or a never-launched steam link."""
    psn_zero = model.stg_psn_library.select(
        "account_id", F.lit("psn").alias("platform"), F.col("np_communication_id").alias("external_id"),
        (F.col("trophy_progress") == 0).alias("psn_zero"))
    steam_never = model.library.where(F.col("platform") == "steam").select(
        *LINK_KEY, F.col("never_launched").alias("steam_never"))
    facts = (model.links.select(*LINK_KEY, "entity_title")
             .join(psn_zero, LINK_KEY, "left").join(steam_never, LINK_KEY, "left"))
    per = facts.groupBy("account_id", "entity_title").agg(
        F.bool_and(F.col("platform") == "gog").alias("only_gog"),
        F.bool_or(F.coalesce("psn_zero", F.lit(False))).alias("psn_zero"),
        F.bool_or(F.coalesce("steam_never", F.lit(False))).alias("steam_never"))
    return per.where(F.col("only_gog") | F.col("psn_zero") | F.col("steam_never")).select(
        "account_id", "entity_title")


def quiz_pairs(model: Model, n_pairs: int = 5) -> DataFrame:
    """min(n_pairs, all admissible pairs) pairs of low-signal entities per account, never two of one series."""
    roots = catalog_version_roots(model.inputs.catalog_games).select("catalog_id", "root_id")
    entities = (low_signal_entities(model).where(F.col("entity_title").isNotNull())
                .join(model.entities.select("account_id", F.col("title").alias("entity_title"), "catalog_id"),
                      ["account_id", "entity_title"], "left")
                .join(roots, "catalog_id", "left")
                .select("account_id", "entity_title", main_title(F.col("entity_title")).alias("series"), "root_id"))
    return choose_pairs(entities, n_pairs)


def choose_pairs(entities: DataFrame, n_pairs: int) -> DataFrame:
    """Pairs of (account_id, entity_title, series, root_id) that share neither series nor root.

    Every entity's partners are counted first: all but those of its series or root. Then the first
    2 x n_pairs entities with a partner are joined with the account's others. As a pair holds two
    entities, these give n_pairs pairs at least, or they are all there are.
    """
    def rows_with(*keys: str) -> Column:
        return F.count(F.lit(1)).over(Window.partitionBy("account_id", *keys))

    same_root = F.when(F.col("root_id").isNull(), 0).otherwise(rows_with("root_id") - rows_with("series", "root_id"))
    partners = rows_with() - rows_with("series") - same_root
    first = Window.partitionBy("account_id").orderBy("entity_title")
    some = (entities.withColumn("partners", partners).where(F.col("partners") > 0)
            .withColumn("n", F.row_number().over(first)).where(F.col("n") <= 2 * n_pairs)
            .select("account_id", F.col("entity_title").alias("one"), F.col("series").alias("s"), F.col("root_id").alias("r")))
    pairs = (some.join(entities, "account_id")
             .where((F.col("series") != F.col("s")) & ~F.coalesce(F.col("root_id") == F.col("r"), F.lit(False)))
             .select("account_id", F.least("one", "entity_title").alias("entity_a"),
                     F.greatest("one", "entity_title").alias("entity_b")).distinct())
    place = F.row_number().over(Window.partitionBy("account_id").orderBy("entity_a", "entity_b"))
    return pairs.withColumn("pair_no", place).where(F.col("pair_no") <= n_pairs).select(
        "account_id", "pair_no", "entity_a", "entity_b")


def duplicate_title_merge(model: Model) -> DataFrame:
    """Merge suggestions: entities of one account with equal normalised titles that lie on several stores.

    The survivor is the entity with most links, then the one whose first link comes first.
    """
    per_title = (model.links.where(F.col("entity_title").isNotNull()).groupBy("account_id", "entity_title")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("order").alias("first"), F.collect_set("platform").alias("stores"))
                 .withColumn("match_key", norm_title(F.col("entity_title"))).where(F.col("match_key") != ""))
    stores = F.array_sort(F.array_distinct(F.flatten(F.collect_list("stores"))))
    return (per_title.groupBy("account_id", "match_key")
            .agg(F.array_sort(F.collect_list("entity_title")).alias("titles"), stores.alias("platforms"),
                 F.min_by("entity_title", F.struct(-F.col("n"), F.col("first"))).alias("survivor"))
            .where((F.size("titles") > 1) & (F.size("platforms") > 1)))


# Independent DuckDB statement of catalog_version_roots (a recursive walk), used to check it.
CATALOG_VERSION_ROOTS_SQL = r"""
WITH RECURSIVE e AS (
  SELECT g.catalog_id AS id, p.catalog_id AS parent
  FROM catalog_games g LEFT JOIN catalog_games p ON p.catalog_id = g.version_parent
), walk(start, cur, depth, path) AS (
  SELECT id, id, 0, [id] FROM e
  UNION ALL
  SELECT w.start, e.parent, w.depth + 1, list_append(w.path, e.parent)
  FROM walk w JOIN e ON e.id = w.cur
  WHERE e.parent IS NOT NULL AND NOT list_contains(w.path, e.parent)
), last AS (
  SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start
)
SELECT l.start AS catalog_id,
       CASE WHEN e.parent IS NULL THEN l.cur END AS root_id,
       CASE WHEN e.parent IS NULL THEN l.depth END::INTEGER AS depth
FROM last l JOIN e ON e.id = l.cur
"""
