"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector.  A word's context vector is the sum of
those of its neighbours over the whole corpus, so words in like company get like
vectors; no matrix is ever factored.  Words fall into ``BUCKETS`` by a hash, which keeps
the vectors small however many words there are.  Marks around a word and its letter
case matter for quality, so each word also counts by its outline.  A text is the mean of
its word vectors; a network of two layers scores it, and a temperature fitted on texts
kept aside turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfcut.llm.rows import map_texts
from shelfcut.llm.samples import labelled_sample, remainder
from shelfcut.llm.words import chunks, mix, split_words

BUCKETS, WIDTH, NONZERO = 8_192, 32, 4
OUTLINES = 64
#: Labelled texts that the network is fitted on, at most.
SAMPLE = 12_000
HIDDEN = 24

#: Lower-case and non-ASCII letters look alike, as do capitals and digits; marks stay themselves.
_LOOK = np.arange(256, dtype=np.uint8)
_LOOK[ord("a") : ord("z") + 1] = _LOOK[128:] = ord("a")
_LOOK[ord("A") : ord("Z") + 1] = ord("A")
_LOOK[ord("0") : ord("9") + 1] = ord("0")

_DICE = np.random.default_rng(7)
#: Places and signs of the few entries of each bucket's random vector.
_PLACES = np.argsort(_DICE.random((BUCKETS, WIDTH)), axis=1)[:, :NONZERO]
_SIGNS = _DICE.choice([-1, 1], (BUCKETS, NONZERO))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and outline of each word, and the offsets of the texts."""
    words = split_words(texts)
    last = words.ends - 1
    outline = np.zeros(len(last), dtype=np.uint64)
    for at in (words.starts, np.minimum(words.starts + 1, last), np.maximum(last - 1, words.starts), last):
        outline = mix(outline + _LOOK[words.data[at]])
    return (words.hashes() % np.uint64(BUCKETS)).astype(np.int64), (outline % np.uint64(OUTLINES)).astype(np.int64), words.first


def context_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the neighbours' random vectors for each bucket, over all texts of a task."""
    sums = np.zeros(BUCKETS * WIDTH)
    for part in chunks(batches):
        bucket, _, first = tokens(part.column("text"))
        inner = np.ones(max(len(bucket) - 1, 0), dtype=bool)
        inner[first[(first > 0) & (first < len(bucket))] - 1] = False
        left, right = bucket[:-1][inner], bucket[1:][inner]
        for word, neighbour in ((left, right), (right, left)):
            for place, sign in zip(_PLACES.T, _SIGNS.T):
                sums += np.bincount(word * WIDTH + place[neighbour], sign[neighbour], BUCKETS * WIDTH)
    rows = sums.reshape(64, -1)
    yield pa.RecordBatch.from_pydict({"part": pa.array(range(64), pa.int32()), "sums": [row.tobytes() for row in rows]})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Context vectors of unit length for all buckets, gathered from every text.

    Each task sends its sums once, in 64 parts that are added up in parallel; the
    result has the same 2 MB for any corpus.
    """

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x) for x in table.column("sums").to_pylist())
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "sums": [total.tobytes()]})

    schema = "part int, sums binary"
    parts = texts.select("text").mapInArrow(context_sums, schema).groupBy("part").applyInArrow(add, schema).collect()
    vectors = np.zeros((64, BUCKETS * WIDTH // 64))
    for part in parts:
        vectors[part["part"]] = np.frombuffer(part["sums"])
    vectors = vectors.reshape(BUCKETS, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Features of each text: mean word vector, shares of outlines, and length."""
    bucket, outline, first = tokens(texts)
    n = np.diff(first)
    owner = np.repeat(np.arange(len(n)), n)
    out = np.zeros((len(n), WIDTH + OUTLINES + 1), dtype=np.float32)
    full = np.flatnonzero(n)
    if len(full):
        out[full, :WIDTH] = np.add.reduceat(vectors[bucket], first[:-1][full])
    out[:, WIDTH:-1] = np.bincount(owner * OUTLINES + outline, minlength=len(n) * OUTLINES).reshape(-1, OUTLINES)
    out /= np.maximum(n, 1)[:, None]
    out[:, -1] = np.log1p(n)
    return out


@dataclass
class Network:
    """Two layers over standardised features, and the temperature of the result."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh(_with_one((features - self.mean) / self.scale) @ self.first)
        return _with_one(hidden) @ self.second

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -40, 40)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)


def fit_network(features: np.ndarray, labels: np.ndarray, steps: int = 600) -> Network:
    """Fit by Adam on four fifths, then the temperature on the rest; without labels, all score one half."""
    dice = np.random.default_rng(1)
    width = features.shape[1]
    scale = features.std(axis=0) + 1e-3 if len(features) else np.ones(width)
    mean = features.mean(axis=0) if len(features) else np.zeros(width)
    net = Network(mean, scale, dice.normal(0, width**-0.5, (width + 1, HIDDEN)), np.zeros(HIDDEN + 1))
    if not len(features):
        return net
    aside = np.arange(len(features)) % 5 == 4
    x, y = _with_one((features - mean) / scale)[~aside], labels[~aside]
    weights = [net.first, net.second]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ net.first)
        error = (1 / (1 + np.exp(-_with_one(hidden) @ net.second)) - y) / len(x)
        back = np.outer(error, net.second[:-1]) * (1 - hidden**2)
        for w, gradient, moment in zip(weights, (x.T @ back, _with_one(hidden).T @ error), moments):
            gradient = gradient + 1e-4 * w
            moment[0] = 0.9 * moment[0] + 0.1 * gradient
            moment[1] = 0.999 * moment[1] + 0.001 * gradient**2
            w -= 0.02 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
    if aside.any():
        logits, truth = net.logits(features[aside]), labels[aside]
        losses = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in np.geomspace(0.5, 8, 30)}
        net.temperature = min(losses, key=losses.get)
    return net


def fit_quality(texts: DataFrame, sample: DataFrame) -> tuple[np.ndarray, Network]:
    """Word vectors from all ``texts``, and a network from a labelled ``sample`` (text, label) of bounded size."""
    vectors = word_vectors(texts)
    shared = texts.sparkSession.sparkContext.broadcast(vectors)
    rows = map_texts(sample, "text", ["label"], "features array<float>", lambda: lambda t: [list(pooled(t, shared.value))]).select("row.label", "features").toArrow()
    features = np.asarray(rows.column("features").combine_chunks().flatten(), dtype=np.float64).reshape(rows.num_rows, WIDTH + OUTLINES + 1)
    labels = rows.column("label").to_numpy().astype(np.float64)
    order = np.lexsort(features.T)  # the same sample gives the same network, in whatever order it comes
    order = np.random.default_rng(3).permutation(order)
    return vectors, fit_network(features[order], labels[order])


def score_quality(frame: DataFrame, model: tuple[np.ndarray, Network], text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return ``row`` (the carried columns) and ``score``: the probability that a text is good.

    Null texts score as empty ones do.  Only the text counts, so repeated rows score alike.
    """
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def prepare():
        vectors, network = shared.value
        return lambda texts: [network(pooled(texts, vectors).astype(np.float64))]

    return map_texts(frame, text, carry, "score double", prepare)


def fit_on_tables(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network]:
    """A quality model from labelled documents, but for the fifth of ids that is held out."""
    return fit_quality(documents, labelled_sample(documents, labels, "quality", remainder("doc_id", 5) != 0, SAMPLE))


def document_quality(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, and whether it reaches the threshold."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_quality(documents, fit_on_tables(documents, labels))
    return scored.select("row.doc_id", "score").select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
