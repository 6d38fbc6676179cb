"""Text helpers: literal substring search, title keys, summary previews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_literal(text: Column, q: str) -> Column:
    """Case-insensitive literal substring test; '%' and '_' are ordinary characters."""
    if q == "":
        return F.lit(True)
    return F.contains(F.lower(text), F.lower(F.lit(q)))


def match_key(title: Column) -> Column:
    """Title lower-cased, trimmed, inner white-space runs collapsed to one space."""
    return F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))


def summary_preview(summary: Column, limit: int = 300) -> tuple[Column, Column]:
    """Preview of at most ``limit`` code points cut at the last space, with an ellipsis.

    Returns (preview, truncated).
    """
    truncated = F.char_length(summary) > limit
    head = F.substring(summary, 1, limit)
    cut = F.when(F.instr(head, " ") > 0, F.regexp_replace(head, r" [^ ]*\z", "")).otherwise(head)
    return F.when(truncated, F.concat(cut, F.lit("…"))).otherwise(summary), truncated


# Independent DuckDB statement of the summary preview job, used to check it.
SUMMARY_PREVIEW_SQL = r"""
SELECT catalog_id,
       CASE WHEN length(summary) <= 300 THEN summary
            WHEN strpos(substr(summary, 1, 300), ' ') > 0
                 THEN regexp_replace(substr(summary, 1, 300), ' [^ ]*$', '') || '…'
            ELSE substr(summary, 1, 300) || '…' END AS preview,
       length(summary) > 300 AS truncated
FROM catalog_games
WHERE summary IS NOT NULL AND summary <> ''
"""
