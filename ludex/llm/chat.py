"""Chat conversations as training text with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control strings of the template. They all start with "<|", which escaped text never holds.
TURN, AFTER_ROLE, NEXT, END = "<|turn|>", "<|says|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """One more backslash between "<" and "|", so that no control string stays; other text is untouched."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conv_id: segments, the formatted text in pieces that say whether they carry loss.

    turns needs conv_id, turn, role and text. Turns stand by turn number; those of equal number (null
    first) by role and text, repeated rows included. Neighbouring turns of one role merge into a block
    that names the role once: ``<|turn|>role<|says|>text<|next|>text<|end|>``. Only the texts of
    learn_role carry loss. Null roles and texts count as empty, a null conv_id is a conversation of its
    own, other columns are ignored, and an empty table gives an empty result.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def pieces(turn: Column, earlier: Column) -> Column:
        """Segments of a turn, given the role of the turn before (null: none)."""
        opening = F.concat(F.lit(TURN), escape(turn.role), F.lit(AFTER_ROLE))
        lead = (F.when(earlier.isNull(), opening).when(earlier == turn.role, F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), opening)))
        return F.array(F.struct(lead.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn.text).alias("text"), (turn.role == learn_role).alias("loss")))

    earlier_roles = F.concat(F.array(F.lit(None).cast("string")), F.transform("turns", lambda t: t.role))
    paired = F.slice(F.arrays_zip(F.col("turns"), earlier_roles.alias("earlier")), 1, F.size("turns"))
    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform(paired, lambda x: pieces(x.turns, x.earlier))), closing)
    return ordered.select("conv_id", segments.alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    def block(piece: Column) -> Column:
        role = F.substring_index(piece, AFTER_ROLE, 1)
        said = F.substr(piece, F.length(role) + len(AFTER_ROLE) + 1)
        return F.transform(F.split(said, NEXT.replace("|", r"\|")),
                           lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, TURN.replace("|", r"\|"))
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks) - 1),
                                 lambda piece: block(F.left(piece, F.length(piece) - len(END)))))


def conversation_report(turns: DataFrame) -> DataFrame:
    """Counts and checksums of every conversation, read back from its formatted text and loss mask."""
    out = format_conversations(turns).withColumn("formatted", formatted_text(F.col("segments")))
    back = out.withColumn("read", read_turns(F.col("formatted"))).withColumn(
        "learnt", unescape_each(F.filter("segments", lambda s: s.loss)))
    lines = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def unescape_each(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: unescape(s.text)), "")
