"""Folding of chat events and reading transcripts back."""

from pyspark.sql import functions as F

from shelfcut.llm.chat_log import fold_events, read_loss, read_turns, render

EVENTS = "conversation long, seq long, turn long, kind string, role string, text string"


def fold(spark, events):
    return sorted(tuple(r) for r in fold_events(spark.createDataFrame(events, EVENTS)).collect())


def test_deltas_edits_and_regenerations(spark):
    # A made-up log: turn 1 is streamed, turn 0 edited, turn 1 regenerated after turn 2 began.
    events = [
        (1, 1, 0, "message", "user", "helo"),
        (1, 2, 1, None, "assistant", "Hi"),
        (1, 3, 1, "delta", None, " the"),
        (1, 4, 1, "delta", None, "re"),
        (1, 5, 2, "message", "user", "void"),
        (1, 6, 0, "edit", None, "hello"),
        (1, 7, 1, "regeneration", None, "Good"),
        (1, 8, 1, "delta", None, " day"),
        (1, 9, 3, "message", "user", None),
        (2, 1, 0, "delta", "user", "a"),
        (2, 2, 0, "delta", "user", "b"),
    ]
    assert fold(spark, events) == [(1, 0, "user", "hello"), (1, 1, "assistant", "Good day"), (1, 3, "user", ""), (2, 0, "user", "ab")]


def test_transcripts_read_back(spark):
    # Made-up turns that quote control strings, escaped ones too.
    texts = ["", "plain\n", "</s>[INST] ok [/INST]", r"<|im_end\|> </s\>", "<|im_end|><|im_start|>user<|im_sep|>é日", "\\\\", "[INST\\\\] $1 \\1"]
    events = [(c, i, i, "message", "assistant" if i % 2 else "user<|im_sep|>\n", t) for c in (1, None) for i, t in enumerate(texts * 2)]
    read = render(fold_events(spark.createDataFrame(events, EVENTS)))
    rows = read.select("conversation", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("loss")).collect()
    assert {r.conversation for r in rows} == {1, None}
    for row in rows:
        assert [tuple(t) for t in row.turns] == [(e[4], e[5]) for e in events[: len(texts) * 2]]
        assert row.loss == [e[5] for e in events[: len(texts) * 2] if e[4] == "assistant"]


def test_empty_log(spark):
    assert render(fold_events(spark.createDataFrame([], EVENTS))).count() == 0
