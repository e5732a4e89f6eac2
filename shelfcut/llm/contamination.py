"""Benchmark passages inside training texts, found by winnowing.

Each side keeps the smallest of every 4 consecutive hashes of 8 words.  That takes 11
words, so texts that share 13 always share a fingerprint, and only a fraction of all
positions has to be joined.  Texts with a shared fingerprint are then
compared window by window, which marks every word inside a benchmark passage.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfcut.llm.rows import add_labels, carried, small_side
from shelfcut.session import storage_root

WINDOW = 13
#: What stands between words: ASCII other than digits and letters.
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for an expression that reads it many times."""
    return F.transform(F.array(value), use)[0]


def pieces_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case, and perhaps an empty string at either end."""
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.split(F.coalesce(lower, F.lit("")), _GAPS)


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; other letters stay as they are."""
    return F.filter(pieces_of(text), lambda word: word != "")


def count_words(text: Column) -> Column:
    """Number of words of a text, without looking at each."""

    def count(pieces: Column) -> Column:
        ends = (pieces[0] == "").cast("long") + ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("long")
        return F.size(pieces) - ends

    return let(F.split(F.coalesce(text, F.lit("")), _GAPS), count)


def windows_of(values: Column, length: int) -> Column:
    """Hash of every ``length`` consecutive values, as an array; empty if there are fewer."""
    starts = F.sequence(F.lit(1), F.size(values) - length + 1)
    return F.when(F.size(values) >= length, F.transform(starts, lambda i: F.xxhash64(F.slice(values, i, length)))).otherwise(
        F.array().cast("array<long>")
    )


def with_next(values: Column, distance: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each value with the one ``distance`` on; the last ones have none and go."""

    def pair(all_values: Column) -> Column:
        rest = F.greatest(F.size(all_values) - distance, F.lit(0))
        return F.zip_with(F.slice(all_values, 1, rest), F.slice(all_values, distance + 1, rest), combine)

    return let(values, pair)


def winnowed(words: Column) -> Column:
    """The smallest of every 4 consecutive hashes of 8 words, without repeats; both by doubling."""
    hashes = words
    for distance in (1, 2, 4):
        hashes = with_next(hashes, distance, lambda a, b: F.xxhash64(a, b))
    for distance in (1, 2):
        hashes = with_next(hashes, distance, lambda a, b: F.least(a, b))
    return F.array_distinct(hashes)


def covered(spans: Column) -> Column:
    """Number of positions inside any of the spans (at, length)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["end"], span["at"] + span["length"])
        return F.struct(end.alias("end"), (state["n"] + end - F.greatest(state["end"], span["at"])).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add)["n"]


def find_contamination(
    frame: DataFrame, benchmark: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",), item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Find the words of every text that stand in a passage of 13 words of a benchmark item.

    An item of fewer words is one passage.  Returns ``row`` (the carried columns),
    ``n_words``, ``n_hit`` and ``items``: the ids, as sorted strings, of items with a
    passage in the text.  Null and empty texts have no words; empty items have no
    passages; items without an id mark words but are not listed.  Repeated rows are
    judged alike.
    """
    storage_root(frame.sparkSession)  # sees to it that checkpoints have a folder
    texts = frame.select(carried(frame, carry), frame[text].cast("string").alias("text")).withColumn("key", F.xxhash64("text"))
    items = benchmark.select(benchmark[item].cast("string").alias("item"), words_of(benchmark[item_text]).alias("words")).where("size(words) > 0")
    lengths = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect())
    short = [n for n in lengths if n < WINDOW]

    def passages(words: Column, length: int) -> Column:
        return F.transform(windows_of(words, length), lambda h, i: F.struct((i + 0).alias("at"), F.lit(length).alias("length"), h.alias("hash")))

    def fingerprints(words: Column) -> Column:
        """Winnowed hashes, and the whole passages of items too short for them."""
        return F.concat(winnowed(words), *[windows_of(words, n) for n in short])

    own = F.flatten(F.array(*[F.when(F.least(F.size("words"), F.lit(WINDOW)) == n, passages(F.col("words"), n)).otherwise(F.array()) for n in lengths or [WINDOW]]))
    known = items.select("item", F.explode(own).alias("p")).select("item", "p.length", "p.hash").distinct()
    prints = items.select(F.explode(fingerprints(F.col("words"))).alias("hash")).distinct()

    # explode() would have Spark compute its argument once more, to drop empty arrays first.
    suspects = (
        texts.select("key", F.explode_outer(let(pieces_of(F.col("text")), fingerprints)).alias("hash"))
        .join(small_side(prints), "hash", "left_semi").select("key").distinct().checkpoint()
    )

    def every_passage(words: Column) -> Column:
        return F.flatten(F.array(*[passages(words, n) for n in lengths or [WINDOW]]))

    hits = (
        texts.join(small_side(suspects), "key", "left_semi").select("key", "text").dropDuplicates(["key"])
        .select("key", F.explode_outer(let(words_of(F.col("text")), every_passage)).alias("p")).select("key", "p.*")
        .join(small_side(known), ["length", "hash"])
        .groupBy("key").agg(F.collect_set(F.struct("at", "length")).alias("spans"), F.collect_set("item").alias("items"))
        .select("key", covered(F.col("spans")).cast("long").alias("n_hit"), F.array_sort("items").alias("items"))
    )
    return (
        add_labels(texts.select("row", "key", count_words(F.col("text")).alias("n_words")), "key", hits)
        .select("row", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up a twentieth of a text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark words and items in every document, and whether they are too many."""
    found = find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
