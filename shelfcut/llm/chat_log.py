"""Chat transcripts rebuilt from an event log and rendered for training.

A log holds what happened to each turn of a conversation, in sequence: a message
opens, streamed deltas extend it, an edit replaces it, and a regeneration replaces it
and voids all that later turns had until then.  The final messages are rendered with
marks around each turn; control strings inside texts are escaped, so the transcript
can be read back exactly.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

OPEN, BODY, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of common chat templates: what comes before their last character, and that character.
_CONTROL = r"(<\|im_start\||<\|im_sep\||<\|im_end\||</?s|\[/?INST)"
_LAST = r"([>\]])"
MESSAGE, DELTA, EDIT, REGENERATION = "message", "delta", "edit", "regeneration"


def escape(text: Column) -> Column:
    """Put one more backslash before the last character of every control string."""
    return F.regexp_replace(text, _CONTROL + r"(\\*)" + _LAST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _CONTROL + r"\\(\\*)" + _LAST, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """The final (conversation, turn, role, text) of every turn of a log.

    ``events`` has conversation, seq, turn, kind, role and text.  Events are ordered by
    seq, ties by their other columns.  A null kind is a message, a null role or text is
    empty, and a turn whose events are all void is gone.  A repeated message or edit
    changes nothing; a repeated delta is text said twice.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit(MESSAGE)).alias("kind"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = events.groupBy("conversation", "turn").agg(
        F.array_sort(F.collect_list(event)).alias("events"), F.max(F.when(F.col("kind") == REGENERATION, F.col("seq"))).alias("regenerated")
    )
    earlier = Window.partitionBy("conversation").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    voided = F.max("regenerated").over(earlier)
    live = F.filter("events", lambda e: F.col("voided").isNull() | (e["seq"] > F.col("voided")))
    start = F.struct(F.lit("").alias("role"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, e: Column) -> Column:
        parts = F.when(e["kind"] == DELTA, F.concat(state["parts"], F.array(e["text"]))).otherwise(F.array(e["text"]))
        return F.struct(F.when(e["role"] == "", state["role"]).otherwise(e["role"]).alias("role"), parts.alias("parts"))

    folded = F.aggregate("events", start, step, lambda s: F.struct(s["role"].alias("role"), F.array_join(s["parts"], "").alias("text")))
    return (
        turns.withColumn("voided", voided).withColumn("events", live).where("size(events) > 0")
        .select("conversation", "turn", folded.alias("m")).select("conversation", "turn", "m.role", "m.text")
    )


def render(messages: DataFrame, trained: str = "assistant") -> DataFrame:
    """One transcript per conversation, with the spans of ``trained`` turns that bear loss.

    Returns conversation, ``formatted`` and ``loss``: an array of (at, length) in code
    points of ``formatted``, counted from 1.  Each turn is rendered before turns meet.
    """
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(BODY))
    turn = F.struct("turn", F.concat(head, escape(F.col("text")), F.lit(CLOSE)).alias("piece"), F.char_length(head).alias("head"), (F.col("role") == trained).alias("trained"))
    turns = messages.groupBy("conversation").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<at:int,length:int>>").alias("loss"))

    def step(state: Column, t: Column) -> Column:
        size = F.char_length(t["piece"])
        span = F.struct((state["at"] + t["head"]).alias("at"), (size - t["head"] - len(CLOSE)).alias("length"))
        return F.struct((state["at"] + size).alias("at"), F.when(t["trained"], F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"))

    return turns.select(
        "conversation",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.aggregate("turns", start, step)["loss"].alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a transcript, in order."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda piece: piece != "")

    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(F.substring(piece, len(OPEN) + 1, 2**31 - 1), BODY, 1)).alias("role"),
        unescape(F.substring_index(piece, BODY, -1)).alias("text"),
    ))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss, lambda span: unescape(F.substring(formatted, span["at"], span["length"])))
