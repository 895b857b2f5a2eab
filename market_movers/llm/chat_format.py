"""Chat transcripts rendered once from the view of every participant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_movers.operators.joins import join_dimension
from market_movers.session import checkpoint

SYSTEM = "system"
# Turns per rendered part; longer conversations become several parts.
TURNS_PER_PART = 256
# Messages that a part repeats from the end of the one before.
OVERLAP = 16
# Place of the part without turn numbers, after all others.
LAST = (1 << 63) - 1


def _gather(messages: DataFrame) -> DataFrame:
    """The messages of every part in order, and who speaks in it."""
    return messages.groupBy("talk", "place").agg(
        F.array_sort(F.collect_list(F.struct("last", "turn", "speaker", "body"))).alias("messages"),
        F.collect_set(F.when(F.col("speaker") != SYSTEM, F.col("speaker"))).alias("speakers"))


def _carried(messages: DataFrame) -> DataFrame:
    """What parts of divided conversations take over: (talk, place, everyone, before).

    ``before`` has the different system messages of all earlier parts and the last messages
    of the part before.
    """
    divided = checkpoint(
        messages.groupBy("talk").agg(
            F.array_sort(F.collect_set("place")).alias("places"),
            F.collect_set(F.when(F.col("speaker") != SYSTEM, F.col("speaker"))).alias("everyone"))
        .where(F.size("places") > 1))
    long = join_dimension(messages, divided.select("talk"), "talk", "left_semi")
    rules = (long.where(F.col("speaker") == SYSTEM).groupBy("talk", "speaker", "body")
             .agg(F.min(F.struct("place", "last", "turn")).alias("first"))
             .groupBy("talk").agg(F.collect_list(F.struct("first", "speaker", "body")).alias("rules")))
    parts = divided.select("talk", "everyone", "places", F.posexplode("places").alias("n", "place"))
    parts = parts.select("talk", "everyone", "place",
                         F.get("places", F.col("n") - 1).alias("previous"))
    ends = _gather(long).select("talk", F.col("place").alias("previous"), F.slice(
        "messages", F.greatest(F.lit(1), F.size("messages") - OVERLAP + 1), OVERLAP).alias("end"))
    earlier = F.transform(F.filter("rules", lambda r: r.first.place < F.col("place")), lambda r: F.struct(
        r.first.last.alias("last"), r.first.turn.alias("turn"), r.speaker.alias("speaker"),
        r.body.alias("body")))
    return (parts.join(ends, ["talk", "previous"], "left").join(rules, "talk", "left")
            .select("talk", "place", "everyone", F.array_sort(F.array_union(
                F.coalesce(earlier, F.array()), F.coalesce("end", F.array()))).alias("before")))


def rotate_perspectives(messages: DataFrame, conversation_col: str = "conv_id",
                        turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One training dialogue per conversation part and speaker.

    In each, that speaker is the assistant and every other one a named user; system
    messages stay system messages and get no dialogue of their own.  Returns the
    conversation id, part, perspective (the speaker), n_messages, text, and trained: the
    half-open spans of ``text``, in characters, that the assistant wrote, each with its end
    marker.  A part covers ``turns_per_part`` turn numbers, so that no task gathers a whole
    long conversation; parts follow each other in order.  Each part has a dialogue for every
    speaker of the conversation and begins with the system messages of earlier parts and the
    last OVERLAP messages before it, which count in n_messages but are not trained again.

    Messages are in order of turn (null last), speaker and text.  Exact repeats count
    once.  A null text is empty, a null speaker is named "unknown", and a message without
    a conversation id is a conversation of its own.  A conversation in which only the
    system speaks gives no row.  Markers written inside a message are broken up, so a message
    cannot end itself.  Other columns are ignored.
    """
    plain = messages.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("speaker"),
        F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("<|"), F.lit("< |")).alias("body"))
    alone = F.when(F.col("conversation").isNull(), F.xxhash64("turn", "speaker", "body"))
    last = F.when(F.col("turn").isNull(), 1).otherwise(0)
    place = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(LAST))
    placed = plain.select(F.struct("conversation", alone.alias("alone")).alias("talk"),
                          place.alias("place"), last.alias("last"), "turn", "speaker", "body").distinct()
    carried = checkpoint(_carried(placed))
    parts = join_dimension(_gather(placed), carried, ["talk", "place"], "left")
    views = parts.select(
        F.col("talk.conversation").alias("conversation"),
        F.when(F.col("place") != LAST, F.col("place")).alias("part"),
        F.coalesce(F.size("before"), F.lit(0)).alias("n_before"),
        F.when(F.col("before").isNull(), F.col("messages"))
        .otherwise(F.concat("before", "messages")).alias("messages"),
        F.explode(F.coalesce("everyone", "speakers")).alias("perspective"))

    def head(m):
        return (F.when(m.speaker == F.col("perspective"), F.lit("<|assistant|>\n"))
                .when(m.speaker == SYSTEM, F.lit("<|system|>\n"))
                .otherwise(F.concat(F.lit("<|user "), F.replace(m.speaker, F.lit("|>"), F.lit("| >")),
                                    F.lit("|>\n"))))

    pieces = F.transform("messages", lambda m, i: F.struct(
        head(m).alias("head"), F.concat(m.body, F.lit("<|end|>\n")).alias("said"),
        ((m.speaker == F.col("perspective")) & (i >= F.col("n_before"))).alias("own")))
    span = "struct<start:int,end:int>"
    walked = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans")),
        lambda state, p: F.struct(
            (state.at + F.char_length(p.head) + F.char_length(p.said)).alias("at"),
            F.when(p.own, F.concat(state.spans, F.array(F.struct(
                (state.at + F.char_length(p.head)).alias("start"),
                (state.at + F.char_length(p.head) + F.char_length(p.said)).alias("end")))))
            .otherwise(state.spans).alias("spans")))
    return (views.withColumn("pieces", pieces)
            .select(F.col("conversation").alias(conversation_col), "part", "perspective",
                    F.size("messages").alias("n_messages"),
                    F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.said)), "")
                    .alias("text"), walked.spans.alias("trained")))
