"""From fetched documents to staging tables, in two steps.

``ROWS`` reads typed rows from payloads, per kind of document. Folded (see ``ludex.operators.fold``)
they are all that staging needs to know of past fetches, so that new payloads can be added to them
without reading old ones. ``staging_tables`` makes the staging tables of folded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludex.sources import gog, psn, steam, switch, xbox

ROWS = {
    "steam_games": steam.game_rows,
    "steam_details": steam.detail_rows,
    "steam_achievements": steam.achievement_rows,
    "steam_wishlists": steam.wishlist_rows,
    "gog_products": gog.product_rows,
    "gog_owned": gog.owned_rows,
    "psn_pages": psn.page_rows,
    "switch_devices": switch.device_rows,
    "switch_play": switch.play_rows,
    "xbox_titles": xbox.history_rows,
}


def staging_tables(folded: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The staging tables of all stores by name, each lazily from the folded rows that it needs."""
    return {
        "stg_steam_library": steam.stage_games(folded["steam_games"]),
        "stg_steam_app_details": steam.stage_details(folded["steam_details"]),
        "stg_steam_achievements": steam.stage_achievements(folded["steam_achievements"]),
        "stg_steam_wishlist": steam.stage_wishlist(folded["steam_wishlists"]),
        "stg_gog_library": gog.stage_library(folded["gog_products"], folded["gog_owned"]),
        "stg_psn_library": psn.stage_titles(folded["psn_pages"]),
        "stg_switch_library": switch.stage_play(folded["switch_devices"], folded["switch_play"]),
        "stg_xbox_library": xbox.stage_history(folded["xbox_titles"]),
    }
