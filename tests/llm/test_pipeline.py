"""The corpus stages on rows whose ids are missing, shared or repeated (all texts made up)."""

import random
import tempfile

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, row int"


def words(seed, n=40):
    dice = random.Random(seed)
    return " ".join("".join(dice.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def left(frame):
    return sorted(r.row for r in frame.collect())


def test_near_duplicates_go_by_row(spark):
    rows = [(1, words(1)), (2, words(1) + " end"), (2, words(2)), (None, words(1)), (None, words(3)), (None, words(3) + " end"),
            (7, words(4)), (7, words(4)), (8, None), (8, None), (None, ""), (1, words(5)), (1, words(5) + " end")]
    docs = spark.createDataFrame([(i, text, "en", n) for n, (i, text) in enumerate(rows)], SCHEMA)
    kept = left(corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    assert len({4, 5} & set(kept)) == len({6, 7} & set(kept)) == len({11, 12} & set(kept)) == 1
    assert set(kept) - {4, 5, 6, 7, 11, 12} == {0, 2, 8, 9, 10}


def tables(spark, docs):
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", words(100, 30)), (None, words(101, 5))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, i % 2, 0) for i in range(100, 180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_contaminated_rows_go_by_row(spark):
    rows = [(None, words(1) + " " + words(100, 30)), (None, words(1)), (3, words(100, 30)), (3, words(2)), (4, None)]
    docs = spark.createDataFrame([(i, text, "en", n) for n, (i, text) in enumerate(rows)], SCHEMA)
    assert left(corpus_pipeline.drop_contaminated(spark, docs, tables(spark, docs))) == [1, 3, 4]


def test_all_stages(spark):
    good = [(i, f"{words(i)} fine good clear {words(100, 30) if i == 101 else ''}") if i % 2 else (i, "spam " * 30 + words(i, 3)) for i in range(100, 180)]
    odd = [(None, f"{words(1)} fine good clear"), (105, f"{words(2)} fine good clear"), (107, good[7][1]), (109, good[9][1] + " end")]
    docs = spark.createDataFrame([(i, text, "en", n) for n, (i, text) in enumerate(good + odd)], SCHEMA)
    out = {}
    for row in corpus_pipeline.run(spark, tables(spark, docs)).collect():
        assert row.decodes_exactly and row.n_tokens == len(row.ids)
        out.setdefault(row.doc_id, []).append(row.n_tokens)
    assert {i: len(n) for i, n in out.items()} == {i: 1 for i in range(103, 180, 2)} | {None: 1, 105: 2}
