"""Block-Max MaxScore against scores of every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcut.llm import lexical_search
from shelfcut.llm.lexical_search import _ARRAYS, _GAPS, _NO_ID, ShardSearch, _shard, build_index, search, term_weight
from shelfcut.llm.words import split_words


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def every_score(documents, queries, k):
    held = [(i, Counter(terms(text))) for i, text in documents]
    held = [(i, counts) for i, counts in held if counts]
    n_all, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, counts in held:
            m = 100 - 50 + (50 * sum(counts.values()) * n_all) // length
            score = sum(
                math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in set(terms(text)) if counts[t]
            )
            scores += [(-score, math.inf if i is None else i)] * (score > 0)
        out += [(item, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def made_up_tables(seed):
    """Made-up words, common and rare, in short documents and a very long one; and queries of such words."""
    dice = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 3 else f"W{i}" for i in range(300)]
    sentence = lambda n: dice.choice([" ", ", ", "_"]).join(vocabulary[int(dice.paretovariate(0.6)) % 300] for _ in range(n))
    documents = [(i, sentence(dice.randint(1, 60))) for i in range(700)] + [(i, "W3 w4é") for i in range(700, 760)]
    documents += [(800, None), (801, ""), (802, "--"), (None, "W3"), (3, "w1é again"), (900, "w5é " * 9_000)]
    queries = [(i, sentence(dice.randint(1, 40))) for i in range(20)] + [(1, "w3"), (30, "unheard"), (31, None), (None, "W3 W6")]
    return documents, queries


@pytest.mark.parametrize("block", [1, 8, 64])
def test_blocks_of_any_size(monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "_NUMBER_BITS", block.bit_length() - 1)
    documents, queries = made_up_tables(block)
    halves = [pa.RecordBatch.from_pylist([{"id": i, "text": text} for i, text in documents[part::2]]) for part in (0, 1)]
    shards = [[array.astype(kind) for array, kind in zip(_shard(half).values(), _ARRAYS.values())] for half in halves]
    n_all, length = sum(len(s[0]) for s in shards), sum(s[1].sum() for s in shards)
    hashes = lambda text: np.unique(split_words(pa.array([text], pa.string()), lower=True, gaps=_GAPS).hashes())
    got = []
    for item, text in queries:
        wanted = hashes(text)
        holding = [sum((s[5][s[3][at + 1]] - s[5][s[3][at]]).sum() for s in shards for at in np.flatnonzero(s[2] == term)) for term in wanted]
        weights = np.array([term_weight(n_all, int(n)) for n in holding], dtype=np.int64)
        found = np.empty(0, np.int64), np.empty(0, np.int64)
        for shard in shards if len(wanted) else []:
            found = ShardSearch(shard, wanted, n_all, length).best(np.arange(len(wanted)), weights, 10, found)
        got += [(item, rank, None if i == _NO_ID else int(i), int(score)) for rank, (score, i) in enumerate(zip(*found), 1)]
    assert sorted(got, key=repr) == every_score(documents, queries, 10)


def test_best_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 3_000)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 100)
    documents, queries = made_up_tables(0)
    index = build_index(spark.createDataFrame(documents, "doc_id long, text string").repartition(3))
    got = search(index, spark.createDataFrame(queries, "item_id long, text string"), k=10)
    assert sorted(map(tuple, got.collect()), key=repr) == every_score(documents, queries, 10)


def test_shards_are_stored_apart(spark, monkeypatch):
    """However many shards a task writes, few of them are in memory at once when they are read."""
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 3_000)
    monkeypatch.setitem(lexical_search._STORED, "parquet.block.size", 3_000)
    documents, _ = made_up_tables(1)
    index = build_index(spark.createDataFrame(documents, "doc_id long, text string").coalesce(1))
    stored = [pq.ParquetFile(path.removeprefix("file:").replace("///", "/")).metadata for path in index.inputFiles()]
    groups = [data.row_group(i).num_rows for data in stored for i in range(data.num_row_groups)]
    assert sum(groups) > 10 and max(groups) <= 2


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert search(build_index(documents), items).count() == 0
    assert search(build_index(some), items.limit(0)).count() == 0
