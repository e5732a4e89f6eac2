"""Ranked search for terms, by Block-Max MaxScore over an inverted index in shards.

Every task turns its texts into shards that fit in memory.  A shard numbers its documents
by length and cuts each term's list into blocks of ``BLOCK`` document numbers.  A block
states the highest count in it; with the shortest document of those numbers that bounds
what the term can add to any score there.

A query visits blocks by falling bound.  The lists that together cannot lift a document
to the k-th score so far are not essential: documents found only there are never looked
at, and a document from the essential lists is dropped once its score and the block
bounds of the other lists stay below the k-th, before those blocks are unpacked.  A task
takes the k-th score along from shard to shard, and the best of all tasks are merged.

All scores are integers, so that they don't depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelfcut.llm.words import chunks, split_words
from shelfcut.session import run_path

BLOCK = 512
#: Text in one shard of the index.
SHARD_BYTES = 8 << 20
#: Shards are read together up to this size. Parquet looks at the size of a row group after
#: 100 rows unless told otherwise, and a row here is a whole shard.
_STORED = {"parquet.block.size": SHARD_BYTES, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
#: Distinct terms of the queries that are searched together.
QUERY_TERMS = 100_000

#: ASCII characters that separate terms: all but letters and digits.
_GAPS = bytes(c for c in range(128) if not chr(c).isalnum())
_NUMBER_BITS = BLOCK.bit_length() - 1
_NO_ID = np.iinfo(np.int64).max

#: Arrays of a shard, each kept as bytes of one type.
_ARRAYS = {
    "ids": np.int64, "lengths": np.int64, "terms": np.uint64, "spans": np.int32,
    "windows": np.int32, "starts": np.int32, "peaks": np.int64, "postings": np.uint64,
}


def term_impact(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a score, per unit of its weight; grows with its count, falls with the length norm."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * norm)


def length_norm(lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """Half of it is fixed, half the length relative to the mean, in hundredths."""
    return 50 + 50 * lengths * documents // max(terms, 1)


def term_weight(documents: int, holding: int) -> int:
    """Rare terms weigh more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _shard(part: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Lists of all terms of some texts, cut into blocks; documents without terms are left out."""
    words = split_words(part.column("text"), lower=True, gaps=_GAPS)
    ids = part.column("id").fill_null(_NO_ID).to_numpy()
    order = np.lexsort((ids, words.counts))[np.count_nonzero(words.counts == 0):]
    number = np.zeros(len(ids), dtype=np.int64)
    number[order] = np.arange(len(order))
    terms, which = np.unique(words.hashes(), return_inverse=True)
    cell, tf = np.unique(which * len(order) + number[words.owner()], return_counts=True)
    term, document = np.divmod(cell, max(len(order), 1))
    window = document // BLOCK
    starts = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(window, prepend=-1))
    return {
        "ids": ids[order], "lengths": words.counts[order], "terms": terms,
        "spans": np.searchsorted(term[starts], np.arange(len(terms) + 1)),
        "windows": window[starts], "starts": np.append(starts, len(cell)),
        "peaks": np.maximum.reduceat(tf, starts) if len(starts) else starts,
        "postings": (tf << _NUMBER_BITS) | (document % BLOCK),
    }


def build_index(frame: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Write the shards of an inverted index of all texts and return them.

    ``order`` names the integer column that identifies documents.  Null texts, and texts
    without a letter or digit, have no terms.
    """

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, limit=SHARD_BYTES):
            shard = _shard(part)
            size = {"documents": [len(shard["ids"])], "length": [int(shard["lengths"].sum())]}
            yield pa.RecordBatch.from_pydict(size | {name: [shard[name].astype(kind).tobytes()] for name, kind in _ARRAYS.items()})

    schema = "documents long, length long, " + ", ".join(f"{name} binary" for name in _ARRAYS)
    path = run_path(frame.sparkSession, "lexical_index")
    frame.select(frame[order].cast("long").alias("id"), frame[text].cast("string").alias("text")).mapInArrow(shards, schema).write.options(compression="zstd", **_STORED).parquet(path)
    return frame.sparkSession.read.parquet(path)


def _arrays(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[list[np.ndarray]]:
    """The named arrays of every shard."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield [np.frombuffer(batch.column(name)[i].as_buffer(), _ARRAYS[name]) for name in names]


def _find(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which wanted terms a shard has, and where."""
    at = np.searchsorted(terms, wanted)
    has = np.flatnonzero(np.append(terms, 0)[at] == wanted) if len(terms) else np.empty(0, np.int64)
    has = has[at[has] < len(terms)]
    return has, at[has]


def document_frequencies(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """Number of documents that hold each of the wanted terms."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), dtype=np.int64)
        for terms, spans, starts in _arrays(batches, "terms", "spans", "starts"):
            has, at = _find(terms, wanted)
            total[has] += starts[spans[at + 1]] - starts[spans[at]]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": held, "n": total[held]})

    out = np.zeros(len(wanted), dtype=np.int64)
    for term, n in index.select("terms", "spans", "starts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


class ShardSearch:
    """Searches one shard; blocks that were unpacked serve all queries."""

    def __init__(self, arrays: list[np.ndarray], wanted: np.ndarray, documents: int, length: int):
        self.ids, lengths, terms, spans, windows, self.starts, peaks, self.postings = arrays
        self.norms = length_norm(lengths, documents, length)
        has, at = _find(terms, wanted)
        sizes = spans[at + 1] - spans[at]
        blocks = np.arange(sizes.sum()) + np.repeat(spans[at] - np.cumsum(sizes) + sizes, sizes)
        place = np.repeat(has, sizes), windows[blocks]
        shape = len(wanted), -(-len(self.ids) // BLOCK)
        self.blocks = np.full(shape, -1)
        self.blocks[place] = blocks
        self.bounds = np.zeros(shape, dtype=np.int64)
        self.bounds[place] = term_impact(peaks[blocks], self.norms[place[1] * BLOCK])
        self.windows = windows
        self.unpacked: dict[int, tuple] = {}

    def block(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Document numbers of a block and what its term adds to each."""
        if block not in self.unpacked:
            postings = self.postings[self.starts[block] : self.starts[block + 1]].astype(np.int64)
            number = postings & (BLOCK - 1)
            norms = self.norms[self.windows[block] * BLOCK + number]
            self.unpacked[block] = number, term_impact(postings >> _NUMBER_BITS, norms)
        return self.unpacked[block]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the shard's best documents into the (scores, ids) ``found`` so far."""
        bounds = self.bounds[terms] * weights[:, None]
        lists = np.argsort(bounds.max(axis=1, initial=0), kind="stable")
        bounds, blocks, weights = bounds[lists], self.blocks[terms[lists]].tolist(), weights[lists].tolist()
        reach = np.cumsum(bounds.max(axis=1, initial=0))
        below = np.cumsum(bounds, axis=0)  # what the lists up to each one can add within a block
        for window in np.argsort(-below[-1], kind="stable").tolist():
            least = found[0][-1] if len(found[0]) == k else 1
            if below[-1, window] < least:
                break
            essential = int(np.searchsorted(reach, least))
            scores = np.zeros(BLOCK, dtype=np.int64)
            for i in range(essential, len(weights)):
                if blocks[i][window] >= 0:
                    number, impact = self.block(blocks[i][window])
                    scores[number] += weights[i] * impact
            seen = np.flatnonzero(scores)
            for i in range(essential - 1, -1, -1):
                seen = seen[scores[seen] + below[i, window] >= least]
                if not len(seen):
                    break
                if blocks[i][window] >= 0:
                    number, impact = self.block(blocks[i][window])
                    scores[number] += weights[i] * impact
            seen = seen[scores[seen] >= least]
            if len(seen):
                scores, ids = np.append(found[0], scores[seen]), np.append(found[1], self.ids[window * BLOCK + seen])
                top = np.lexsort((ids, -scores))[:k]
                found = scores[top], ids[top]
        return found


def _query_blocks(queries: DataFrame, text: str, item: str) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Items and their distinct terms, in blocks of about ``QUERY_TERMS`` terms."""

    def terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = split_words(part.column("text"), lower=True, gaps=_GAPS)
            own = np.split(words.hashes(), words.first[1:-1])
            yield pa.RecordBatch.from_pydict({"item": part.column("item"), "terms": [np.unique(x).tobytes() for x in own]})

    rows = queries.select(queries[item].cast("long").alias("item"), queries[text].cast("string").alias("text")).mapInArrow(terms, "item long, terms binary")
    block, size = [], 0
    for row in rows.toLocalIterator():
        own = np.frombuffer(row["terms"], np.uint64)
        if len(own):
            block.append((row["item"], own))
            size += len(own)
        if size >= QUERY_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(index: DataFrame, queries: DataFrame, k: int = 50, text: str = "text", item: str = "item_id") -> DataFrame:
    """Return item, rank, document and score of the k best documents for each row of ``queries``.

    A document's score adds up over the terms that it shares with the query, each
    counted once.  Documents that share none are no results; equal scores are ranked by
    document id, nulls last.  Rows of ``queries`` that share an item are ranked apart, and
    a null or empty text finds nothing.  Queries travel to the index in blocks of bounded
    size, and each block reads the index once.
    """
    spark = index.sparkSession
    documents, length = (n or 0 for n in index.agg(F.sum("documents"), F.sum("length")).first())
    schema, out, before = "query long, item long, document long, score long", None, 0
    for block in _query_blocks(queries, text, item):
        wanted = np.unique(np.concatenate([terms for _, terms in block]))
        weights = np.array([term_weight(documents, n) for n in document_frequencies(index, wanted).tolist()])
        shared = spark.sparkContext.broadcast((wanted, weights, [np.searchsorted(wanted, terms) for _, terms in block], [i for i, _ in block]))

        def run(batches: Iterable[pa.RecordBatch], shared=shared, before=before) -> Iterator[pa.RecordBatch]:
            wanted, weights, queries, items = shared.value
            found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
            for arrays in _arrays(batches, *_ARRAYS):
                shard = ShardSearch(arrays, wanted, documents, length)
                found = [shard.best(terms, weights[terms], k, best) for terms, best in zip(queries, found)]
            for number, (item, (scores, ids)) in enumerate(zip(items, found), before):
                yield pa.RecordBatch.from_pydict({
                    "query": np.full(len(ids), number), "item": pa.array([item] * len(ids), pa.int64()),
                    "document": pa.array(ids, mask=ids == _NO_ID), "score": scores,
                })

        best = index.select(*_ARRAYS).mapInArrow(run, schema)
        out = best if out is None else out.union(best)
        before += len(block)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("document")))
    out = spark.createDataFrame([], schema) if out is None else out
    return out.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "document", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str, k: int = 50) -> DataFrame:
    """The documents most like each benchmark item, by its terms."""
    documents, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = search(build_index(documents), benchmark, k)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("document").alias("doc_id"), "score")
