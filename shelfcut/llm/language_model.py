"""Text likelihood under a unigram model of words whose rare words come from a subword lattice.

The pieces of an existing subword vocabulary weight every way to cut a word: a forward
recursion in log space adds up all segmentations, so a word's probability doesn't hang
on one of them.  The vocabulary's own order gives the first scores, and expected counts
over the corpus' words refine them.  Words counted in the corpus are longer pieces of
the same lattice: discounting leaves a share of their probability to the subwords.
Texts fall into groups (such as languages) with counts of their own, and a text's
likelihood is the mixture over groups, whichever it belongs to.

Counts grow with the corpus and stay in a table.  Scoring looks up the most frequent
words in memory (``HEAD_WORDS`` at most) and joins only the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shelfcut.llm.byte_level import load_byte_ranks, tokenizer_file
from shelfcut.llm.rows import carried
from shelfcut.llm.samples import remainder
from shelfcut.llm.words import Words, chunks, split_words
from shelfcut.session import run_path

#: Groups with counts of their own; smaller ones share the last.
GROUPS = 5
HEAD_WORDS = 1 << 17
DISCOUNT = 0.75
#: Of the probability that a group leaves to words it hasn't seen, the share spelt from subwords.
SPELT = 0.9
ROUNDS = 2
#: A longer piece is looked up only where this many of its first bytes stand.
STEM = 8
#: Bytes of words that the lattice handles at a time.
LATTICE_BYTES = 1 << 17

_COUNTS = [f"c{z}" for z in range(GROUPS)]


def _spans(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes from each start."""
    return Words(data, starts, starts + length, np.array([0]), np.array([0])).hashes()


def _places(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted table has, and their places in it."""
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    found = np.flatnonzero(table[at] == keys) if len(table) else np.empty(0, np.int64)
    return found, at[found]


@dataclass
class Edges:
    """Pieces found in words: which word, from and to which of its bytes, and which piece."""

    word: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    piece: np.ndarray


def _reach(start: np.ndarray, width: int, word: np.ndarray, begin: np.ndarray, end: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Log probability of getting from each word's start to each place (one row each), over all ways there."""
    order = np.argsort(begin, kind="stable")
    bounds = np.searchsorted(begin[order], np.arange(width + 1)).tolist()
    n = len(start)
    word, scores = word[order], scores[order]
    to = end[order] * n + word
    reach = np.full((width + 1, n), -np.inf)
    reach[start, np.arange(n)] = 0
    flat = reach.reshape(-1)
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        # Pieces with one beginning end in different places, so each sum is written once.
        flat[to[a:b]] = np.logaddexp(flat[to[a:b]], reach[i, word[a:b]] + scores[a:b])
    return reach


class Lattice:
    """Scores of subword pieces, and sums over all segmentations of words."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        keys = Words(data, ends - lengths, ends, np.array([0]), np.array([0])).hashes()
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], order
        self.lengths = np.unique(lengths)
        self.stems = np.unique(_spans(data, (ends - lengths)[lengths > STEM], STEM))
        self.scores = scores

    def edges(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Edges:
        """Every piece of the vocabulary that stands somewhere in the words."""
        begin, word = np.nonzero(np.arange(int(sizes.max()))[:, None] < sizes)
        parts, stemmed = [], False
        for length in self.lengths[self.lengths <= sizes.max()].tolist():
            fits = begin + length <= sizes[word]
            begin, word = begin[fits], word[fits]
            if length > STEM and not stemmed:
                kept, _ = _places(self.stems, _spans(data, starts[word] + begin, STEM))
                begin, word, stemmed = begin[kept], word[kept], True
            found, at = _places(self.keys, _spans(data, starts[word] + begin, length))
            parts.append((word[found], begin[found], begin[found] + length, self.ids[at]))
        return Edges(*map(np.concatenate, zip(*parts)))

    def batches(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, Edges]]:
        """Words of like length together: their indexes, sizes (with the space before a word) and edges."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(sizes, kind="stable")
        start = 0
        while start < len(order):
            stop = start + max(1, int(LATTICE_BYTES // sizes[order[start]]))
            part = order[start:stop]
            part = part[sizes[part] <= sizes[part[0]] + 2]
            data = np.frombuffer(b" " + b" ".join([words[i] for i in part]), np.uint8)
            ends = np.cumsum(sizes[part])
            yield part, sizes[part], self.edges(data, ends - sizes[part], sizes[part])
            start += len(part)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability over all its segmentations."""
        out = np.zeros(len(words))
        for part, sizes, e in self.batches(words):
            reach = _reach(np.zeros_like(sizes), int(sizes.max()), e.word, e.begin, e.end, self.scores[e.piece])
            out[part] = reach[sizes, np.arange(len(part))]
        return out

    def expected_counts(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the words, all segmentations weighed."""
        out = np.zeros(len(self.scores))
        for part, sizes, e in self.batches(words):
            width, scores = int(sizes.max()), self.scores[e.piece]
            ahead = _reach(np.zeros_like(sizes), width, e.word, e.begin, e.end, scores)
            back = _reach(width - sizes, width, e.word, width - e.end, width - e.begin, scores)[::-1]
            weight = np.exp(ahead[e.begin, e.word] + scores + back[e.end, e.word] - back[0, e.word])
            out += np.bincount(e.piece, weight, len(out))
        return out


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each chunk with their training count in every group."""
    for part in chunks(batches, limit=4 << 20):
        words = split_words(part.column("text"), lower=True)
        if not len(words.starts):
            continue
        group = part.column("z").to_numpy()[words.owner()]  # GROUPS for texts that are not learnt from
        keys, first, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        counts = np.bincount(inverse * (GROUPS + 1) + group, minlength=len(keys) * (GROUPS + 1)).reshape(len(keys), -1)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(words.take(first), pa.binary()), *map(pa.array, counts[:, :GROUPS].T)], ["h", "word", *_COUNTS])


def refine(words: DataFrame, pieces: list[bytes]) -> Lattice:
    """Piece scores from the vocabulary's order, then from expected counts over the learnt words."""
    scores = -np.log(np.arange(len(pieces)) + 10.0)
    lattice = Lattice(pieces, scores - np.logaddexp.reduce(scores))
    for _ in range(ROUNDS):
        shared = words.sparkSession.sparkContext.broadcast(lattice)

        def expect(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(pieces))
            for batch in batches:
                total += shared.value.expected_counts(batch.column("word").to_pylist())
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["piece", "n"])

        counts = np.full(len(pieces), 0.01)
        for row in words.select("word").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
            counts[row.piece] += row["n"]
        lattice = Lattice(pieces, np.log(counts / counts.sum()))
    return lattice


def text_likelihood(frame: DataFrame, learn: Column, rank_file: str, group: str, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every text by a model learnt from the rows for which ``learn`` holds.

    ``rank_file`` lists the subword vocabulary and is read by the session's driver;
    ``group`` names a column of like texts, used for learning only.  Tokens are the
    words, A-Z in lower case, and one end per text.  Returns ``row`` (the carried
    columns), ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (log10 under word counts plus one half) and ``score`` (the model's log10
    probability).  Null and empty texts are an end alone.  Repeated rows score alike.
    """
    spark = frame.sparkSession
    ranks = load_byte_ranks(rank_file)
    pieces = sorted(ranks, key=ranks.get)
    texts = frame.select(
        carried(frame, carry), frame[text].cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"), frame[group].cast("string").alias("g")
    )
    largest = [r.g for r in texts.where("learn").groupBy("g").count().orderBy(F.desc("count"), "g").limit(GROUPS - 1).collect()]
    z = F.lit(GROUPS - 1)
    for i, name in enumerate(largest):
        z = F.when(F.col("g").eqNullSafe(F.lit(name)), i).otherwise(z)
    texts = texts.withColumn("z", F.when(F.col("learn"), z).otherwise(GROUPS).cast("long")).drop("g", "learn")

    place = run_path(spark, "word_counts")
    counted = texts.select("text", "z").mapInArrow(_word_counts, f"h long, word binary, {', '.join(f'{c} long' for c in _COUNTS)}")
    counted.groupBy("h", "word").agg(*[F.sum(c).alias(c) for c in _COUNTS]).withColumn("c", sum(map(F.col, _COUNTS))).write.parquet(place)
    words = spark.read.parquet(place)

    ends = np.zeros(GROUPS)
    for row in texts.where(F.col("z") < GROUPS).groupBy("z").count().collect():
        ends[row.z] = row["count"]
    sums = words.agg(*[F.coalesce(f(c), F.lit(0)) for c in [*_COUNTS, "c"] for f in (F.sum, lambda c: F.count_if(F.col(c) > 0))]).first()
    totals, kinds = np.array(sums[0::2], float) + np.append(ends, ends.sum()), np.array(sums[1::2], float) + np.append(ends > 0, ends.sum() > 0)
    prior = np.log((totals[:-1] + 1) / (totals[:-1] + 1).sum())
    floor = totals[-1] + 0.5 * (kinds[-1] + 1)

    def log_chances(counts: np.ndarray, spelt: np.ndarray) -> np.ndarray:
        """Log probability in each group of tokens with these counts (one column per group) and subword log probabilities."""
        with np.errstate(divide="ignore"):  # what was never counted has a log of minus infinity
            overall = np.logaddexp(np.log(SPELT) + spelt, np.log((1 - SPELT) * counts.sum(axis=1) / max(totals[-1], 1)))
            known = np.log(np.maximum(counts - DISCOUNT, 0) / np.maximum(totals[:-1], 1))
        left = np.log(np.where(totals[:-1] > 0, DISCOUNT * kinds[:-1] / np.maximum(totals[:-1], 1), 1))
        return np.logaddexp(known, left + overall[:, None])

    shared = spark.sparkContext.broadcast(refine(words.where("c > 0"), pieces))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in _COUNTS], axis=1).astype(float)
            chances = log_chances(counts, shared.value.word_scores(batch.column("word").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("h"), batch.column("c"), *map(pa.array, chances.T.astype(np.float32))], ["h", "c", *_COUNTS])

    place = run_path(spark, "word_chances")
    words.mapInArrow(weigh, f"h long, c long, {', '.join(f'{c} float' for c in _COUNTS)}").write.parquet(place)
    chances = spark.read.parquet(place)

    # The head: all words of a count (to a power of two) that so few words reach.
    by_size = chances.where("c > 0").groupBy(F.floor(F.log2("c")).alias("size")).count().orderBy(F.desc("size")).collect()
    least, held = 1 << 62, 0
    for row in by_size:
        held += row["count"]
        if held > HEAD_WORDS:
            break
        least = 1 << row["size"]
    head = chances.where(F.col("c") >= least).orderBy("h").toArrow()
    head_keys = head.column("h").to_numpy()
    head_values = np.stack([head.column(c).to_numpy().astype(np.float64) for c in ["c", *_COUNTS]], axis=1)
    in_head = spark.sparkContext.broadcast((head_keys, head_values))

    keyed = texts.select("row", "text", F.xxhash64("row", "text").alias("key"))

    def look_up(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        words, (keys, _) = split_words(part.column("text"), lower=True), in_head.value
        hashes = words.hashes().view(np.int64)
        at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
        return words, hashes, at, keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)

    def sum_head(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words, _, at, known = look_up(part)
            owner, values = words.owner()[known], in_head.value[1][at[known]]
            n = part.num_rows
            sums = [np.bincount(owner, minlength=n), np.bincount(owner, np.log10((values[:, 0] + 0.5) / floor), n).astype(float)]
            sums += [np.bincount(owner, x, n).astype(float) for x in values[:, 1:].T]  # integers where no word is known
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("key"), *map(pa.array, [words.counts + 1, *sums])], ["row", "key", "n_tokens", "known", "base", *_COUNTS])

    def list_tail(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words, hashes, _, known = look_up(part)
            yield pa.RecordBatch.from_arrays([pa.array(part.column("key").to_numpy()[words.owner()[~known]]), pa.array(hashes[~known])], ["key", "h"])

    sums = f"known long, base double, {', '.join(f'{c} double' for c in _COUNTS)}"
    row_type = keyed.schema["row"].dataType.simpleString()
    from_head = keyed.mapInArrow(sum_head, f"row {row_type}, key long, n_tokens long, {sums}")
    from_tail = (
        keyed.select("key", "text").mapInArrow(list_tail, "key long, h long").join(chances.where(F.col("c") < least), "h").groupBy("key")
        .agg(F.count_if(F.col("c") > 0).alias("t_known"), F.sum(F.log10((F.col("c") + 0.5) / float(floor))).alias("t_base"), *[F.sum(c).alias(f"t_{c}") for c in _COUNTS])
    )
    # An end isn't spelt; where no text was learnt from, it has all that known words would have.
    end_chances = log_chances(ends[None, :], np.full(1, -np.inf))[0] if ends.any() else np.full(GROUPS, np.log(1 - SPELT))
    end_known, end_base = int(ends.sum() > 0), float(np.log10((ends.sum() + 0.5) / floor))
    copies = F.count("*").over(Window.partitionBy("key"))  # equal rows have listed their rare words together

    def whole(name: str) -> Column:
        return F.col(name) + F.coalesce(F.col(f"t_{name}") / F.col("copies"), F.lit(0))

    logs = [whole(c) + float(end + p) for c, end, p in zip(_COUNTS, end_chances, prior)]
    top = F.greatest(*logs)
    return from_head.withColumn("copies", copies).join(from_tail, "key", "left").select(
        "row",
        "n_tokens",
        (whole("known") + end_known).cast("long").alias("n_known"),
        F.lit(int(totals[-1])).cast("long").alias("train_tokens"),
        (whole("base") + end_base).alias("base_score"),
        ((top + F.log(sum(F.exp(x - top) for x in logs))) / float(np.log(10))).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 likelihood of every document, learnt from four fifths of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = remainder("doc_id", 5) == 1
    scored = text_likelihood(documents, ~held_out, tokenizer_file("byte_bpe_multi_50k.tiktoken"), "lang")
    return scored.select("row.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
