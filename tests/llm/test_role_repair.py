"""Conversation repair against every possible sequence of edits."""

import itertools
import re

import pytest

from shelfcut.llm.role_repair import cheapest_edits, repair_conversations, repaired_roles


def every_repair(messages):
    """Cost and audit of all ways to edit made-up messages, with up to two inserts in a row."""
    def ways(at, roles):
        for inserted in itertools.chain.from_iterable(itertools.product("ua", repeat=n) for n in range(3)):
            cost, audit, so_far = 2 * len(inserted), "I" * len(inserted), roles + "".join(inserted)
            if not re.fullmatch("s?(ua)*u?", so_far):
                continue
            if at == len(messages):
                if re.fullmatch("(s?(ua)+)?", so_far):
                    yield cost, audit
                continue
            m = messages[at]
            edits = [(3, "D", "")]
            if m != "-":
                edits += [(m.isupper(), "K", m.lower())] + [(2 + m.isupper(), "R", role) for role in "ua"]
            for price, edit, role in edits:
                if re.fullmatch("s?(ua)*u?", so_far + role):
                    for rest, after in ways(at + 1, so_far + role):
                        yield cost + price + rest, audit + edit + after
    return min(ways(0, ""))


@pytest.mark.parametrize("length", range(4))
def test_cheapest_edits(length):
    for letters in itertools.product("suaxUA-", repeat=length):
        messages = "".join(letters)
        assert cheapest_edits(messages) == every_repair(messages), messages


def test_long_conversations():
    cost, audit = cheapest_edits("ua" * 50_000 + "u")
    assert (cost, audit) == (2, "K" * 100_001 + "I")
    places, roles = repaired_roles("ua" * 50_000 + "u", audit)
    assert places[-2:] == [100_001, 0] and roles[-2:] == [None, "assistant"]


def test_repaired_messages(spark):
    # Made-up conversations with every kind of fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "user", "Who?"), (1, 5, "assistant", "I am"),
        (2, None, None, None), (2, None, "user", " \n"),
        (3, 7, "tool", "Done.\n"), (3, None, "assistant", "Yes."),
        (None, 2, "user", "a."), (None, 1, "user", "b."),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conversation long, turn long, role string, text string, at string")
    got = {r[0]: (*r[1:8], [tuple(m) for m in r.repaired]) for r in repair_conversations(frame).collect()}
    assert got == {
        1: (2, 0, 1, 1, 2, 6, "KKDIKK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", ""), ("user", "Who?"), ("assistant", "I am")]),
        2: (0, 2, 0, 0, 1, 6, "DD", []),
        3: (0, 0, 0, 0, 1, 4, "RR", [("user", "Yes."), ("assistant", "Done.\n")]),
        None: (0, 0, 0, 0, 1, 2, "KR", [("user", "b."), ("assistant", "a.")]),
    }


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conversation long, turn long, role string, text string")).count() == 0
