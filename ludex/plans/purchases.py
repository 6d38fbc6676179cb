"""How and when accounts came by their games, from the stores' purchase records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_KEY = ["account_id", "platform", "external_id"]
#: Acquisition types, the strongest first. Any other value counts as the last.
TYPES = ("purchased", "subscription", "unknown")


def purchase_facts(library: DataFrame, records: DataFrame) -> DataFrame:
    """Purchase source, purchase date and first-played time of every library row.

    The strongest type among a link's records is its source; the date is the earliest of that type. Links
    without records keep the library's values.
    """
    kind = F.when(F.col("acquisition_type").isin(*TYPES), F.col("acquisition_type")).otherwise(TYPES[-1])
    strength = F.array_position(F.array(*map(F.lit, TYPES)), kind)
    dated = records.groupBy(*LINK_KEY, strength.alias("strength")).agg(
        F.min("purchased_at").alias("at"), F.min("first_played_at").alias("played"))
    found = dated.groupBy(*LINK_KEY).agg(F.min_by(F.struct("strength", "at"), "strength").alias("best"),
                                         F.min("played").alias("played"))
    recorded = F.col("best").isNotNull()
    return library.join(found, LINK_KEY, "left").select(
        *LINK_KEY,
        F.when(recorded, F.element_at(F.array(*map(F.lit, TYPES)), F.col("best.strength").cast("int")))
        .otherwise(F.col("purchase_source")).alias("purchase_source"),
        F.when(recorded, F.col("best.at")).otherwise(F.col("purchased_at")).alias("purchased_at"),
        F.when(recorded, F.col("played")).otherwise(F.col("first_played_at")).alias("first_played_at"))
