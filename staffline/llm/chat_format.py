"""Chat formatting: conversations as training windows with a loss mask.

Prefix sums of turn tokens cut a conversation into spans of whole turns.  Each
window holds the system turn, a limited stretch of the turns before its span,
and the span itself.  Only assistant turns of the span are trained on, so every
one of them is a target exactly once.  Control strings inside texts are escaped
and come back unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.frames import pick, store

BEGIN, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that tokenizers of common chat models read as control tokens.
CONTROL = (BEGIN, BETWEEN, END, "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

BUDGET = 1024
HISTORY = 192
#: Turn numbers whose turns one task puts in order; sums run on from one stretch to the next.
STRETCH = 1000

_TAILS = {first: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) for first in "<["}
_INSIDE = "|".join(rf"(?<=\{first})(?=\\*(?:{tails}))" for first, tails in _TAILS.items())
_ESCAPED = "|".join(rf"(?<=\{first})\\(?=\\*(?:{tails}))" for first, tails in _TAILS.items())


def escape(text: Column) -> Column:
    """A backslash after the first character breaks up each control string, escaped ones too."""
    return F.regexp_replace(text, _INSIDE, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "")


def tokens_of(text: Column) -> Column:
    """About how many tokens a turn takes: one for four bytes, so more for scripts with fewer letters to a word, and its marks."""
    return F.ceil(F.octet_length(text) / 4).cast("long") + 4


def _turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(BEGIN), role, F.lit(BETWEEN), text, F.lit(END))


def windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``(conv_id, span, text, repeated, loss)``: the windows of all conversations.

    ``repeated`` counts the turns at the start of ``text`` that an earlier
    window has as its own; ``loss`` lists start and end of the trained texts.
    ``turns`` has conv_id, turn, role and text; turns are ordered by number and
    then by role and text, repeated rows are turns, and a null role or text is
    empty.  A window stays within the budget unless one turn alone does not.
    """
    rows = turns.select("conv_id", "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
                        escape(F.coalesce("text", F.lit(""))).alias("text"))
    rows = (rows.withColumn("tokens", tokens_of(F.col("text")))
            .withColumn("stretch", F.floor(F.coalesce("turn", F.lit(-2**53)) / STRETCH)))
    order = Window.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opens = (F.col("place") == 1) & (F.col("role") == "system")
    placed = (rows.withColumn("place", F.row_number().over(order))
              .withColumn("until", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("following", F.lead("tokens").over(order)))

    # What the stretches of a long conversation need to know of each other.
    long = rows.groupBy("conv_id").agg(F.min("stretch").alias("first"), F.max("stretch").alias("last")).where("first < last")
    long = long.withColumnRenamed("conv_id", "long")
    parts = (placed.join(long, F.col("conv_id").eqNullSafe(F.col("long"))).groupBy("conv_id", "stretch")
             .agg(F.sum("tokens").alias("tokens"), F.max(F.when(F.col("place") == 1, F.col("tokens"))).alias("head"),
                  F.max(F.when(opens & (F.col("stretch") == F.col("first")), F.col("text"))).alias("system")))
    along = Window.partitionBy("conv_id").orderBy("stretch")
    parts = store(parts.select(
        F.col("conv_id").alias("long"), F.col("stretch").alias("part"), F.lead("head").over(along).alias("next_head"),
        F.sum("tokens").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("system").over(along.rowsBetween(Window.unboundedPreceding, 0)).alias("known")), "chat_stretches")
    placed = placed.join(parts, F.col("conv_id").eqNullSafe(F.col("long")) & (F.col("stretch") == F.col("part")), "left")
    first = F.col("before").isNull()
    own = F.first(F.when(opens, F.col("text")), ignorenulls=True).over(whole)
    placed = (placed.withColumn("system", F.when(first, own).otherwise(F.col("known"))).withColumn("is_system", opens & first)
              .withColumn("leads", first & (F.col("place") == F.when(F.col("system").isNull(), 1).otherwise(2)))
              .withColumn("until", F.col("until") + F.coalesce("before", F.lit(0)))
              .withColumn("following", F.coalesce("following", "next_head")))

    # A span is the turns that start in one stride of the prefix sum, so two strides always hold it;
    # a turn longer than a stride is a span of its own.
    room = F.lit(budget - history) - F.coalesce(tokens_of(F.col("system")), F.lit(0))
    stride = F.greatest(F.floor(room / 2), F.lit(1))
    start = F.col("until") - F.col("tokens")

    def span_at(begin: Column, tokens: Column) -> Column:
        return 2 * F.floor(begin / stride) + (tokens > stride).cast("long")

    within = Window.partitionBy("conv_id", "span")
    placed = (placed.withColumn("span", F.when(F.col("is_system"), F.lit(-1)).otherwise(span_at(start, F.col("tokens"))))
              .withColumn("next", span_at(F.col("until"), F.col("following")))
              .withColumn("end", F.max("until").over(within)).withColumn("next", F.max("next").over(within)))

    # Turns near the end of a span are repeated before the next one.
    again = (F.col("next") > F.col("span")) & (F.col("end") - start <= history) & ~F.col("is_system")
    copies = F.when(again, F.array(F.struct(F.col("span").alias("span"), F.lit(False).alias("old")),
                                   F.struct(F.col("next").alias("span"), F.lit(True).alias("old")))).otherwise(
        F.array(F.struct(F.col("span").alias("span"), F.lit(False).alias("old"))))
    alone = F.col("is_system") & F.col("next").isNull()
    shown = (placed.where(~F.col("is_system") | alone)
             .select("conv_id", "system", "leads", "is_system", "stretch", "place", "role", "text", F.explode(copies).alias("copy"))
             .groupBy("conv_id", F.col("copy.span").alias("span"))
             .agg(F.first("system").alias("system"), F.max(F.col("leads") & ~F.col("copy.old")).alias("opening"),
                  F.first("is_system").alias("alone"),
                  F.array_sort(F.collect_list(F.struct("stretch", "place", "role", "text", F.col("copy.old").alias("old")))).alias("turns")))

    def add(state: Column, turn: Column) -> Column:
        whole = _turn(turn["role"], turn["text"])
        at = state["at"] + F.length(F.lit(BEGIN + BETWEEN)) + F.length(turn["role"])
        target = (turn["role"] == "assistant") & ~turn["old"]
        loss = F.when(target, F.array_append(state["loss"], F.struct(at.alias("start"), (at + F.length(turn["text"])).alias("end"))))
        return F.struct((state["at"] + F.length(whole)).alias("at"), F.coalesce(loss, state["loss"]).alias("loss"))

    head = F.when(F.col("system").isNull() | F.col("alone"), F.lit("")).otherwise(_turn(F.lit("system"), F.col("system")))
    begun = F.struct(F.length("head").alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("loss"))
    known = (F.col("head") != "") & ~F.col("opening")
    return (shown.withColumn("head", head)
            .select("conv_id", "span",
                    F.concat("head", F.array_join(F.transform("turns", lambda t: _turn(t["role"], t["text"])), "")).alias("text"),
                    (F.size(F.filter("turns", lambda t: t["old"])) + known.cast("int")).alias("repeated"),
                    F.aggregate("turns", begun, add)["loss"].alias("loss")))


def read_back(formatted: DataFrame) -> DataFrame:
    """``(conv_id, span, turns, trained)``: each window's own turns, and its trained texts, as they were."""
    parts = F.slice(F.split("text", re.escape(BEGIN), -1), F.col("repeated") + 2, F.length("text") + 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, BETWEEN, 1)
        text = F.substring_index(F.substring(part, F.length(role) + 1 + len(BETWEEN), F.length(part)), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    trained = F.transform("loss", lambda at: unescape(F.substring(F.col("text"), at["start"] + 1, at["end"] - at["start"])))
    return formatted.select("conv_id", "span", F.transform(parts, turn).alias("turns"), trained.alias("trained"),
                            F.length("text").cast("long").alias("chars"))


def format_report(turns: DataFrame) -> DataFrame:
    """Per conversation: what its windows hold, read back from them, as counts and digests."""
    rows = pick(turns, conv_id="conv_id", turn="turn", role="role", text="text")
    ordered = F.array_sort(F.collect_list(F.struct("span", "turns", "trained")))
    said = F.transform(F.flatten("all.turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join(F.flatten("all.trained"), "")
    return (read_back(windows(rows)).groupBy("conv_id").agg(ordered.alias("all"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.size(F.flatten("all.turns")).cast("long").alias("n_turns"),
                    F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                    "formatted_chars"))
