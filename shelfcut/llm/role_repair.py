"""Cheapest repair of conversations whose roles don't follow the grammar of a chat.

A sound conversation is empty, or an optional system message followed by pairs of a user
and an assistant message.  Parsing forks wherever a message could be kept, given another
role or deleted, or a missing message inserted before it.  Forks that leave the same role
on top of the stack can only go on alike, so they merge into the one of least cost, ties
to the least audit.  The stacks thus form a graph with at most four tops, and a
conversation takes time in proportion to its length.

Messages are ordered and judged as Spark expressions; the parser sees one letter for each.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql import types as T

DELETE, REROLE, INSERT, CUT_SHORT = 3, 2, 2, 1
#: The role that comes next after each top of the stack; at the very start it may also be "s".
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Inserted messages that a conversation still needs at its end.
_MISSING = {"": "", "s": "II", "u": "I", "a": ""}
_ROLES = {"u": "user", "a": "assistant"}
#: Stands for a message that cannot stay.
GONE = "-"

_SPACE = " \t\n\x0b\f\r"


def _moves(top: str, message: str):
    """Ways past a message: the new top of the stack, what that costs, and its edits."""
    yield top, DELETE, "D"
    if message == GONE:
        return
    role, short = message.lower(), CUT_SHORT * message.isupper()
    if top == "" and role == "s":
        yield "s", short, "K"
    for inserted in (0, 1):
        top = _NEXT[top]
        keep = top == role
        yield top, short + INSERT * inserted + REROLE * (not keep), "I" * inserted + ("K" if keep else "R")


def cheapest_edits(messages: str) -> tuple[int, str]:
    """Least cost and the audit of the edits that repair a conversation.

    ``messages`` has a letter for each message: the initial of its role, upper-case if its
    text is cut short, or ``GONE``.  The audit has a letter for each edit: K keep, R rerole,
    D delete, I insert.  Stacks are compared by the rank of their audits so far, which
    all end with the same message, so none begins another.
    """
    tops, steps = {"": (0, 0)}, []
    for message in messages:
        best: dict[str, tuple] = {}
        for top, (cost, rank) in tops.items():
            for new, price, edits in _moves(top, message):
                found = (cost + price, rank, edits, top)
                best[new] = min(best.get(new, found), found)
        steps.append(best)
        ranked = sorted(best, key=lambda top: best[top][1:3])
        tops = {top: (best[top][0], rank) for rank, top in enumerate(ranked)}
    cost, _, top = min((cost + INSERT * len(_MISSING[top]), rank, top) for top, (cost, rank) in tops.items())
    audit = [_MISSING[top]]
    for best in reversed(steps):
        *_, edits, top = best[top]
        audit.append(edits)
    return cost, "".join(reversed(audit))


def repaired_roles(messages: str, audit: str) -> tuple[list[int], list[str | None]]:
    """For each message after the repair its place before it (0: inserted) and its new role, if any."""
    places, roles, at, top = [], [], 0, ""
    for edit in audit:
        at += edit != "I"
        if edit == "D":
            continue
        top = messages[at - 1].lower() if edit == "K" else _NEXT[top]
        places.append(0 if edit == "I" else at)
        roles.append(None if edit == "K" else _ROLES[top])
    return places, roles


@lru_cache(maxsize=20_000)
def _short_repair(messages: str) -> tuple:
    cost, audit = cheapest_edits(messages)
    return cost, audit, *repaired_roles(messages, audit)


def _repair(messages: str) -> tuple:
    """Short conversations are mostly alike and remembered."""
    return _short_repair(messages) if len(messages) <= 32 else _short_repair.__wrapped__(messages)


_REPAIR = (
    T.StructType().add("cost", T.LongType()).add("audit", T.StringType())
    .add("places", T.ArrayType(T.IntegerType())).add("roles", T.ArrayType(T.StringType()))
)


@F.pandas_udf(_REPAIR)
def _repairs(messages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(_repair, messages)), columns=["cost", "audit", "places", "roles"])


def judged_messages(messages: DataFrame) -> DataFrame:
    """Each message with its place in the conversation, its first fault and the letter the parser sees."""
    rows = messages.select("conversation", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conversation", "role", "text").orderBy("at")
    initial = F.substring("role", 1, 1)
    trimmed = F.rtrim("text", F.lit(_SPACE))
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated")
    )
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    before = F.lag(initial).over(in_order)
    return (
        rows.withColumns({
            "at": F.row_number().over(in_order),
            "illegal": before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au"),
            "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)),
        })
        .withColumn("fault", fault).withColumn("letter", letter)
    )


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Return what is wrong with each conversation, its cheapest repair, and the repaired messages.

    ``messages`` has conversation, turn, role and text.  They are taken by turn, nulls
    first, ties by role and text.  A message has one fault at most: ``blank`` (nothing but
    white space), ``duplicate`` (role and text occurred before) or ``truncated`` (doesn't
    end with a full stop, exclamation or question mark).  The first two must go.  Null
    roles and texts are empty, and a role of another initial than s, u and a cannot stay.

    Returns conversation, ``gaps`` (turn numbers missing between the first and the last),
    the counts ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (neighbours whose
    roles don't follow each other), ``cost``, ``audit`` and ``repaired``, an array of role
    and text.  The result holds a conversation in one value, so one task puts it together.
    """
    count = lambda condition: F.count_if(condition).cast("long")
    whole = judged_messages(messages).groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("at", "letter", "role", "text"))).alias("messages"),
    )
    letters = F.array_join(F.transform("messages", lambda m: m["letter"]), "")
    faults = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal"]

    def rebuilt(place, role):
        old = F.get("messages", place - 1)
        return F.struct(F.coalesce(role, old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return whole.withColumn("repair", _repairs(letters)).select(
        *faults, "repair.cost", "repair.audit", F.zip_with("repair.places", "repair.roles", rebuilt).alias("repaired")
    )
