"""Toxicity by multiple-instance learning: labels are of documents, scores of sentences.

A document is toxic if any of its sentences is, so sentence probabilities p combine by
noisy-or: 1 - product of (1 - p).  Fitting that to document labels teaches which
sentences offend, though no sentence was ever labelled.  Sentences are scored by their
words and by how these begin, which catches inflected forms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfcut.llm.rows import map_texts
from shelfcut.llm.samples import labelled_sample, remainder
from shelfcut.llm.words import Words, mix, split_words

FEATURES = 1 << 20
#: Labelled texts that the model is fitted on, at most.
SAMPLE = 8_000
#: A feature found in fewer sampled texts has no weight.
LEAST_TEXTS = 4
STEM_BYTES = 5

_ENDS = np.isin(np.arange(256), list(b".!?\n"))
_MARKS = bytes(b for b in range(0x21, 0x80) if not chr(b).isalnum())


@dataclass
class Sentences:
    """Features of each word (two per word), with the sentence they are in."""

    words: Words
    features: np.ndarray  # one row for whole words, one for their beginnings
    sentence: np.ndarray
    first: np.ndarray  # sentences of text i are first[i] .. first[i + 1]


def sentences(texts: pa.Array) -> Sentences:
    """Cut texts at full stops, exclamation and question marks and line ends."""
    words = split_words(texts, lower=True, gaps=_MARKS)
    raw = split_words(texts).data
    stops = np.append(0, np.cumsum(_ENDS[raw]))
    owner = words.owner()
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (stops[words.starts[1:]] != stops[words.starts[:-1]])
    sentence = np.cumsum(new) - 1
    stems = Words(words.data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES), words.first, words.offsets)
    features = np.stack([words.hashes(), mix(stems.hashes() + np.uint64(1))]) % np.uint64(FEATURES)
    return Sentences(words, features.astype(np.int32), sentence, np.append(0, np.cumsum(new))[words.first])


@dataclass
class NoisyOr:
    """Weight of each feature, and the log-odds of a sentence without any."""

    weights: np.ndarray
    bias: float

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        """Probability that each sentence is toxic."""
        total = self.weights[found.features].sum(axis=0)
        sums = np.bincount(found.sentence, total, minlength=found.first[-1])
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))

    def text_scores(self, found: Sentences) -> np.ndarray:
        """Noisy-or of each text's sentences; a text without words has none and scores 0."""
        clean = np.append(0, np.cumsum(np.log1p(-self.sentence_scores(found))))
        return -np.expm1(np.diff(clean[found.first]))


def fit(features: np.ndarray, sentence: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 120) -> NoisyOr:
    """Fit by Adam on the likelihood of document labels."""
    texts = np.repeat(np.arange(len(labels)), np.diff(first))  # of each sentence
    word_text = texts[sentence]
    pairs = np.unique(features.astype(np.int64) * len(labels) + word_text)
    feature, text = np.divmod(pairs, max(len(labels), 1))
    spread, toxic = np.bincount(feature, minlength=FEATURES), np.bincount(feature, labels[text], FEATURES)
    # Weights are never negative: only what is more common in toxic texts can matter.
    known = np.flatnonzero((spread >= LEAST_TEXTS) & (toxic > 1.5 * labels.mean() * spread))
    column = np.full(FEATURES, len(known))
    column[known] = np.arange(len(known))
    column = column[features]
    use = column < len(known)
    column, row = column[use], np.broadcast_to(sentence, features.shape)[use]
    weights, bias = np.zeros(len(known)), -6.0
    moment, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column], minlength=first[-1]) + bias, -30, 30)))
        clean = np.exp(np.bincount(texts, np.log1p(-p), minlength=len(labels)))
        # d(-log likelihood)/d(sentence logit): p for clean texts, -p * clean / (1 - clean) for toxic ones.
        slope = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0)[texts] * p
        gradient = np.append(np.bincount(column, slope[row], minlength=len(known)), slope.sum()) / max(len(labels), 1)
        gradient[:-1] += 1e-5 * np.sign(weights)
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        change = 0.15 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        weights, bias = np.maximum(weights - change[:-1], 0), bias - change[-1]
    full = np.zeros(FEATURES, dtype=np.float32)
    full[known] = weights
    return NoisyOr(full, float(bias))


def fit_toxicity(sample: DataFrame) -> NoisyOr:
    """Fit to a labelled sample (text, label) of bounded size."""

    def prepare():
        def work(texts: pa.Array) -> list:
            found = sentences(texts)
            out = []
            for a, b in zip(found.words.first[:-1], found.words.first[1:]):
                # A word repeated within a text's sentences adds nothing new to learn: keep one of each.
                local = found.sentence[a:b] - (found.sentence[a] if b > a else 0)
                out.append(np.unique(np.stack([local, *found.features[:, a:b]]), axis=1).astype(np.int32).tobytes())
            return [pa.array(out, pa.binary())]

        return work

    rows = map_texts(sample, "text", ["label"], "words binary", prepare).select("row.label", "words").orderBy("words").collect()
    texts = [np.frombuffer(r.words, np.int32).reshape(3, -1) for r in rows]
    counts = [int(t[0].max()) + 1 if t.size else 0 for t in texts]
    first = np.cumsum([0, *counts])
    if not texts:
        return NoisyOr(np.zeros(FEATURES, np.float32), -6.0)
    sentence = np.concatenate([t[0] + start for t, start in zip(texts, first)])
    return fit(np.concatenate([t[1:] for t in texts], axis=1), sentence, first, np.array([r.label for r in rows]))


def score_toxicity(frame: DataFrame, model: NoisyOr, text: str = "text", carry: tuple[str, ...] = ("doc_id",), least: float = 0.5) -> DataFrame:
    """Return ``row`` (the carried columns), ``score`` and ``offending`` for every text.

    ``offending`` lists the spans (first byte, last byte, score) of sentences that score
    ``least`` or more.  Null and empty texts score 0.  Only the text counts, so repeated rows score alike.
    """
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def prepare():
        def work(texts: pa.Array) -> list:
            found = sentences(texts)
            scores = shared.value.sentence_scores(found)
            bad = np.flatnonzero(scores >= least)
            starts = found.words.starts[np.searchsorted(found.sentence, bad)]
            stops = found.words.ends[np.searchsorted(found.sentence, bad, side="right") - 1]
            owner = np.searchsorted(found.first, bad, side="right") - 1
            base = found.words.offsets[owner]
            spans = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(stops - base - 1), pa.array(scores[bad])], ["first", "last", "score"])
            ends = np.searchsorted(bad, found.first).astype(np.int32)
            return [shared.value.text_scores(found), pa.ListArray.from_arrays(ends, spans)]

        return work

    return map_texts(frame, text, carry, "score double, offending array<struct<first:long,last:long,score:double>>", prepare)


def document_toxicity(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score of every document, and whether it reaches the threshold."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", remainder("doc_id", 3) != 1, SAMPLE))
    return score_toxicity(documents, model).select("row.doc_id", "score").select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
