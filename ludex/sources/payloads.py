"""Landed payloads: copies, quarantine, fetch order and latest usable fetch.

Every staging step starts here. A payload is usable when the call succeeded (status 200) and
its body is one well-formed document (XML for the games_xml endpoint, JSON otherwise). Usable
payloads are ordered by fetch time, then payload id; landing time never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

XML_ENDPOINTS = ("games_xml",)

# The elements of one games_xml document that staging reads.
GAMES_XML_SCHEMA = (
    "steamID64 string, games struct<game: array<struct<appID: string, name: string, "
    "hoursOnRecord: string, hoursLast2Weeks: string>>>, _corrupt_record string"
)
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}


def fetch_order() -> Column:
    """Sort key of fetches: fetched_at, then payload_id."""
    return F.struct(F.col("fetched_at"), F.col("payload_id"))


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Rows landed twice share a payload_id and all values; keep one."""
    return payloads.dropDuplicates(["payload_id"])


def parse_games_xml(body: Column) -> Column:
    return F.from_xml(body, GAMES_XML_SCHEMA, XML_OPTIONS)


def _is_blank(body: Column) -> Column:
    return body.isNull() | body.rlike(r"^\s*$")


def _is_malformed(endpoint: Column, body: Column) -> Column:
    """Whether the body is anything but one whole document. The parsers stop at the end of a first
    document, so it is put inside another one, where anything beside it shows."""
    bare = F.regexp_replace(body, r"^\s*<\?xml[^>]*\?>", "")
    outer = F.from_xml(F.concat(F.lit("<d>"), bare, F.lit("</d>")),
                       "gamesList array<struct<steamID64: string>>, _VALUE string, _corrupt_record string", XML_OPTIONS)
    xml_bad = (outer.getField("_corrupt_record").isNotNull() | (F.coalesce(F.size(outer.getField("gamesList")), F.lit(0)) != 1)
               | (F.length(F.trim(F.coalesce(outer.getField("_VALUE"), F.lit("")))) > 0))
    return F.when(endpoint.isin(*XML_ENDPOINTS), xml_bad).otherwise(~_is_whole(_enclosed(body), body))


def _enclosed(body: Column) -> Column:
    """The JSON body as the first item of a list, before a number that no body holds: its own hash."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]")))


def _is_whole(enclosed: Column, body: Column) -> Column:
    """Whether the body is one document: then, and only then, its hash comes second."""
    return F.coalesce(F.try_variant_get(enclosed, "$[1]", "bigint") == F.xxhash64(body), F.lit(False))


def reject_reason(status: Column, endpoint: Column, body: Column) -> Column:
    """First matching reason a payload cannot be staged, NULL when it is usable."""
    return (F.when(status != 200, F.lit("http_status"))
            .when(_is_blank(body), F.lit("empty_body"))
            .when(_is_malformed(endpoint, body), F.lit("malformed")))


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct rejected payload with its first reason.

    Copies are equal, so they get equal reasons: they are removed after the rows are narrowed
    to four columns, and only rejected rows are shuffled, never the bodies.
    """
    return (payloads
            .select("payload_id", "account_id", "endpoint",
                    reject_reason(F.col("status"), F.col("endpoint"), F.col("body")).alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["payload_id"]))


def usable_payloads(payloads: DataFrame, endpoints: tuple[str, ...] | None = None,
                    dedupe: bool = True) -> DataFrame:
    """Payloads staging may read, optionally limited to some endpoints.

    Filters on endpoint, status and body go first so that they reach the parquet scan; of a table
    that is partitioned by endpoint only the wanted partitions are read. The well-formedness check
    parses only what is left.
    """
    df = payloads
    if endpoints is not None:
        df = df.where(F.col("endpoint").isin(*endpoints))
    df = df.where((F.col("status") == 200) & F.col("body").isNotNull())
    df = df.where(reject_reason(F.col("status"), F.col("endpoint"), F.col("body")).isNull())
    return distinct_payloads(df) if dedupe else df


def latest_fetch(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key, the columns of the last row in fetch order.

    ``max_by`` is a plain aggregate, so the winner per key is pre-selected map-side before
    the shuffle; a hot key never lands in one task as a full group.
    """
    order = fetch_order()
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])


def latest_usable(payloads: DataFrame, endpoint: str, keys: tuple[str, ...] = ("account_id", "request_key"),
                  cols: tuple[str, ...] = ("payload_id", "fetched_at", "body")) -> DataFrame:
    """Latest usable fetch of one endpoint per key (copies need no removal: they are equal)."""
    usable = usable_payloads(payloads, (endpoint,), dedupe=False)
    return latest_fetch(usable, list(keys), list(dict.fromkeys(["payload_id", "fetched_at", *cols])))


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Latest usable fetch per (account_id, endpoint, request_key); a NULL key is one value."""
    usable = usable_payloads(payloads, dedupe=False)
    keys = ["account_id", "endpoint", "request_key"]
    return latest_fetch(usable, keys, ["payload_id", "fetched_at", "source"]).select(
        "account_id", "endpoint", "request_key", "payload_id", "fetched_at", "source")


def documents(payloads: DataFrame, endpoint: str) -> DataFrame:
    """(account_id, request_key, order, doc) of every usable JSON fetch of one endpoint; copies are equal.

    Read fields of ``doc`` with ``in_doc``. Bodies are parsed once, for the check and for their fields: a filter
    on a parsed column would parse them again.
    """
    body = F.col("body")
    fetched = payloads.where((F.col("endpoint") == endpoint) & (F.col("status") == 200) & body.isNotNull())
    whole = F.filter(F.array(_enclosed(body)), lambda enclosed: _is_whole(enclosed, body))
    return fetched.select("account_id", "request_key", fetch_order().alias("order"), F.explode(whole).alias("doc"))


def in_doc(path: str, type_: str) -> Column:
    """Typed field of a row's ``doc``, NULL when absent or of another shape."""
    return vget("doc", path.replace("$", "$[0]", 1), type_)


def json_doc(body: Column) -> Column:
    """Body parsed once into a variant; later fields are read with typed ``try_variant_get``."""
    return F.try_parse_json(body)


def vget(doc: Column | str, path: str, type_: str) -> Column:
    """Typed field of a variant, NULL when absent or of another shape."""
    doc_col = F.col(doc) if isinstance(doc, str) else doc
    return F.try_variant_get(doc_col, path, type_)
