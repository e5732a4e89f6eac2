"""Language of a text, from Bloom filters that answer for all languages at once.

Each language is known by its most widespread sequences of ``GRAM`` bytes, but for those
far more at home in another language.  They go into one Bloom filter per language, stored
side by side: a slot has a bit for every language.
The slots of a sequence, combined by AND, thus name all languages that have it.  A text
belongs to the language that has most of its sequences, after subtracting those that a
filter as full as that would have by chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shelfcut.llm.rows import map_texts
from shelfcut.llm.samples import remainder
from shelfcut.llm.words import chunks, mix, text_bytes

GRAM = 4
#: Texts of each language that its sequences are taken from, about; all, if there are fewer.
SAMPLE = 2_000
#: Sequences kept of each language, and slots for them.
KEPT, SLOTS, PROBES = 16_384, 1 << 18, 2
#: Share of its highest rate in any language that a sequence needs in each language it stands for.
AT_HOME = 0.25
#: Languages that share a word of a slot.
WORD = 63
UNKNOWN = "und"

#: Letters in lower case; other ASCII characters only separate words.
_LETTERS = np.array([c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 0x20 for c in range(256)], np.uint8)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte sequences of all texts as numbers, and the offsets of each text's; a space stands before and after."""
    padded = pc.binary_join_element_wise(pa.scalar(""), texts.fill_null(""), pa.scalar(""), " ")
    data, offsets = text_bytes(padded)
    data = np.concatenate([_LETTERS[data], np.zeros(GRAM, np.uint8)])
    every = np.ndarray((len(data) - GRAM,), dtype="<u4", buffer=data, strides=(1,))
    sizes = np.maximum(np.diff(offsets) - GRAM + 1, 0)
    first = np.append(0, np.cumsum(sizes))
    return every[np.arange(first[-1]) + np.repeat(offsets[:-1] - first[:-1], sizes)], first


def probes(gram: np.ndarray) -> list[np.ndarray]:
    """The slots of each sequence."""
    h = mix(gram.astype(np.uint64) + np.uint64(1))
    return [((h >> np.uint64(24 * i)) % np.uint64(SLOTS)).astype(np.int64) for i in range(PROBES)]


@dataclass
class LanguageFilters:
    """Filters of all languages: ``slots`` has a row per slot and a column per ``WORD`` languages."""

    languages: list[str]
    slots: np.ndarray

    def __post_init__(self):
        full = [np.count_nonzero(self._bit(self.slots, i)) / SLOTS for i in range(len(self.languages))]
        self.by_chance = np.array(full) ** PROBES

    @staticmethod
    def _bit(words: np.ndarray, language: int) -> np.ndarray:
        return words[:, language // WORD] >> (language % WORD) & 1

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language the share of sequences that the language has."""
        gram, first = grams(texts)
        words = np.bitwise_and.reduce([self.slots[slot] for slot in probes(gram)])
        out = np.zeros((len(texts), len(self.languages)))
        some = np.flatnonzero(np.diff(first))
        if len(some):
            for i in range(len(self.languages)):
                out[some, i] = np.add.reduceat(self._bit(words, i), first[some])
        out /= np.maximum(np.diff(first), 1)[:, None]
        return np.maximum((out - self.by_chance) / (1 - self.by_chance), 0)

    def __call__(self, texts: pa.Array) -> list:
        """Language and score of each text: the best share, relative to the two best together."""
        known = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [[UNKNOWN] * len(texts), np.zeros(len(texts))]
        shares = self.shares(texts)
        best = shares.argmax(axis=1)
        top, second = np.partition(np.pad(shares, ((0, 0), (1, 0))), (-2, -1), axis=1)[:, :-3:-1].T
        score = np.where(known, top / np.maximum(top + second, 1e-12), 0)
        return [[self.languages[i] if k else UNKNOWN for i, k in zip(best, known)], score]


def _widespread(sample: DataFrame, languages: DataFrame) -> DataFrame:
    """The ``KEPT`` sequences at home in each language that most of its sampled texts have."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            gram, first = grams(part.column("text"))
            owner = np.repeat(np.arange(part.num_rows), np.diff(first)).astype(np.uint64)
            once = np.unique(owner << np.uint64(32) | gram)
            language = part.column("language").to_numpy()[(once >> np.uint64(32)).astype(np.int64)].astype(np.uint64)
            pairs, n = np.unique(language << np.uint64(32) | once & np.uint64(0xFFFFFFFF), return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "language": (pairs >> np.uint64(32)).astype(np.int32), "gram": (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), "n": n,
            })

    counted = sample.mapInArrow(count, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    rates = counted.join(F.broadcast(languages), "language").withColumn("rate", F.col("n") / F.col("texts"))
    home = rates.withColumn("highest", F.max("rate").over(Window.partitionBy("gram"))).where(F.col("rate") >= AT_HOME * F.col("highest"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    return home.withColumn("rank", rank).where(F.col("rank") <= KEPT).select("language", "gram")


def fit_languages(texts: DataFrame, usable: Column, text: str = "text", language: str = "lang") -> LanguageFilters:
    """Learn the filters from the ``usable`` texts that have a language.

    About ``SAMPLE`` texts of each language are drawn where they lie.  The filters have the
    same size for any number of texts; it grows with that of languages.
    """
    learn = texts.where(usable & F.col(language).isNotNull() & F.col(text).isNotNull()).select(F.col(language).cast("string").alias("name"), F.col(text).cast("string").alias("text"))
    counts = learn.groupBy("name").agg(F.count("*").alias("texts")).orderBy(F.desc("texts"), "name").collect()
    names = [row["name"] for row in counts]
    slots = np.zeros((SLOTS, len(names) // WORD + 1), dtype=np.int64)
    if names:
        numbered = texts.sparkSession.createDataFrame([(i, row["name"], min(row["texts"], SAMPLE)) for i, row in enumerate(counts)], "language int, name string, texts long")
        sample = learn.sampleBy("name", {row["name"]: min(1.0, SAMPLE / row["texts"]) for row in counts}, seed=5)
        sample = sample.join(F.broadcast(numbered), "name").select("language", "text")

        def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column("language").to_numpy().astype(np.int64)
                for slot in probes(batch.column("gram").to_numpy()):
                    yield pa.RecordBatch.from_pydict({"slot": slot, "word": own // WORD, "bits": np.int64(1) << own % WORD})

        placed = _widespread(sample, numbered).mapInArrow(place, "slot long, word long, bits long").groupBy("slot", "word").agg(F.bit_or("bits").alias("bits")).toArrow()
        slot, word, bits = (placed.column(name).to_numpy() for name in ("slot", "word", "bits"))
        slots[slot, word] = bits
    return LanguageFilters(names, slots)


def identify_languages(frame: DataFrame, filters: LanguageFilters, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return ``row`` (the carried columns), ``language`` and ``score`` (0 to 1) of every text.

    Null texts and those without a letter are ``und`` and score 0.  A text that no language
    knows gets the most frequent one and scores 0.  Only the text counts, so repeated rows
    get the same language.
    """
    shared = frame.sparkSession.sparkContext.broadcast(filters)
    return map_texts(frame, text, carry, "language string, score double", lambda: shared.value)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of ids is held out from learning."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(documents, fit_languages(documents, remainder("doc_id", 5) != 0))
    return found.select("row.doc_id", F.col("language").alias("lang_pred"), "score").select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"
    )
