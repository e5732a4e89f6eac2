"""Near-duplicate groups by MinHash bands, odd sketches and exact confirmation.

Texts are compared as sets of shingles, runs of a few words: one changed word touches as
many shingles as they have words, so longer ones ask for closer copies.  A scan folds
each set into MinHash samples; bands of samples bring likely pairs together, and the
parity bitmap of all samples (an odd sketch) tells by the population count of an XOR how
similar a pair is.  Pairs that may reach the threshold are then confirmed on their full
sets.

Texts with equal sets form one class, so copies never meet as pairs.  Each class is
first compared with one hub, the member of its buckets that shares most with others:
that joins large groups of near copies in linear work.  Where a bucket still spans
several components, all members outside its largest one are compared with every other.
This happens inside tasks, on blocks of a bucket, and only links leave them.  So no pair
within a bucket goes untested unless its texts are in one component already.

With 48 bands of 7 samples, two texts of similarity 0.8 miss each other in every band
once in 80,000 pairs, more similar ones far less often.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from shelfcut.llm.components import stars
from shelfcut.llm.rows import add_labels, carried, small_side
from shelfcut.llm.words import chunks, mix, runs, split_words
from shelfcut.session import storage_root

BANDS, ROWS = 48, 7
SKETCH_BITS = 1024
#: Members of a bucket, at most about, that one task holds on either side of a comparison.
BLOCK = 512

_FACTORS = np.random.default_rng(20).integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``length`` words, and their offsets; a shorter text is a set of one."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    shingles = runs(hashes, length)
    sets = []
    for start, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if 0 < stop - start < length:
            sets.append(mix(runs(hashes[start:stop], stop - start)))
        else:
            sets.append(np.unique(shingles[start : max(start, stop - length + 1)]))
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def set_keys(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One key for each set, the same for equal sets; 0 for an empty one."""
    sums = np.append(np.uint64(0), np.cumsum(mix(sets + np.uint64(7))))[offsets]
    return np.where(np.diff(offsets) > 0, mix(np.diff(sums)), np.uint64(0)).view(np.int64)


def min_hashes(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash samples (one row each) of sets that are not empty."""
    low = (sets >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(_FACTORS), len(offsets) - 1), dtype=np.uint32)
    scaled = np.empty_like(low)
    for sample, factor in zip(out, _FACTORS):
        np.minimum.reduceat(np.multiply(low, factor, out=scaled), offsets[:-1], out=sample)
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A 64-bit key of each band of each set."""
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], samples.shape[1], axis=1)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0xBF58476D1CE4E5B9) + samples[row::ROWS])
    return keys.T.copy().view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity of the number of samples that fall on each bit of a bitmap."""
    place = np.arange(len(samples), dtype=np.uint64)[:, None] << np.uint64(32)
    bits = (mix(place | samples) % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(samples.shape[1]) * SKETCH_BITS
    parity = np.bincount(bits.ravel(), minlength=samples.shape[1] * SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1).view(np.int64)


def largest_difference(similarity: float) -> int:
    """XOR population count that a pair of this similarity stays below, all but once in a billion."""
    samples = len(_FACTORS)
    differing = samples * (1 - similarity) + 6 * np.sqrt(samples * similarity * (1 - similarity))
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))
    return int(expected + 6 * np.sqrt(SKETCH_BITS) / 4)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(pa.list_(pa.int64()))


def _signatures(documents: DataFrame, length: int) -> DataFrame:
    fields = "n_shingles long, class long, bands array<long>, sketch array<long>"
    schema = T.StructType([documents.schema["row"], documents.schema["id"], documents.schema["key"], *T.StructType.fromDDL(fields)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sets, offsets = shingle_sets(part.column("text"), length)
            full = np.flatnonzero(np.diff(offsets))
            bands = np.zeros((part.num_rows, BANDS), np.int64)
            sketches = np.zeros((part.num_rows, SKETCH_BITS // 64), np.int64)
            if len(full):
                samples = min_hashes(sets, np.append(offsets[full], len(sets)))
                bands[full], sketches[full] = band_keys(samples), odd_sketches(samples)
            columns = [np.diff(offsets), set_keys(sets, offsets), _lists(bands), _lists(sketches)]
            yield pa.RecordBatch.from_arrays([*map(part.column, ("row", "id", "key")), *map(pa.array, columns)], names=schema.names)

    return documents.mapInArrow(run, schema)


def _full_sets(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The set of each wanted class, read from one of its texts."""
    keys = small_side(wanted.select("key"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sets, offsets = shingle_sets(part.column("text"), length)
            lists = pa.ListArray.from_arrays(offsets.astype(np.int32), sets.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(set_keys(sets, offsets)), lists], names=["class", "members"])

    texts = documents.select("key", "text").join(keys, "key", "left_semi").dropDuplicates(["key"])
    return texts.select("text").mapInArrow(run, "class long, members array<long>").dropDuplicates(["class"])


def links_of_block(percent: int):
    """Function that compares the rows of a block that ask with those that don't.

    It returns pairs (a, b) of similar classes: for each asking row, one in every
    component other than its own.
    """
    most = largest_difference(percent / 100)

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("asks")
        asks, root, names = (block.column(c).to_numpy() for c in ("asks", "root", "class"))
        sketches = np.asarray(block.column("sketch").combine_chunks().flatten()).view(np.uint64).reshape(len(asks), -1)
        lists = block.column("members").combine_chunks()
        size = lists.value_lengths().to_numpy().astype(np.int64)
        first = np.cumsum(size) - size
        distinct, codes = np.unique(np.asarray(lists.flatten()), return_inverse=True)
        n = int((~asks).sum())
        found = [np.empty((0, 2), np.int64)]
        if n:
            of_others = codes[: first[n - 1] + size[n - 1]]
            for one in range(n, len(asks)):
                likely = (root[:n] != root[one]) & (np.bitwise_count(sketches[:n] ^ sketches[one]).sum(axis=1) <= most)
                if likely.any():
                    own = np.zeros(len(distinct), dtype=np.int64)
                    own[codes[first[one] : first[one] + size[one]]] = 1
                    both = np.add.reduceat(own[of_others], first[:n])
                    alike = np.flatnonzero(likely & (100 * both >= percent * (size[:n] + size[one] - both)))
                    alike = alike[np.unique(root[alike], return_index=True)[1]]
                    found.append(np.column_stack([np.full(len(alike), names[one]), names[alike]]))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def near_duplicates(frame: DataFrame, text: str = "text", order: str = "doc_id", carry: tuple[str, ...] = ("doc_id",), similarity: float = 0.8, length: int = 2) -> DataFrame:
    """Group texts whose sets of shingles (``length`` words each) have at least this Jaccard similarity, in chains too.

    Returns ``row`` (the carried columns), ``n_shingles``, ``component``: the smallest
    ``order`` value (an integer column) in the row's group, and ``group``, a number that
    no two groups share.  Null and texts without words are alone, with no ``group``.
    Repeated rows share a group; a null ``order`` never names one, unless all are null.
    """
    storage_root(frame.sparkSession)  # sees to it that checkpoints have a folder
    percent = round(100 * similarity)
    documents = frame.select(
        carried(frame, carry), frame[order].cast("long").alias("id"), frame[text].cast("string").alias("text")
    ).withColumn("key", F.xxhash64("text"))
    signatures = _signatures(documents, length).checkpoint()
    classes = signatures.where("class <> 0").groupBy("class").agg(
        F.min("id").alias("id"), F.min("key").alias("key"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    spread = classes.select(F.explode("bands").alias("bucket"), "class")
    shared = spread.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = spread.join(shared, "bucket").checkpoint()
    sketches = classes.select("class", "key", "sketch")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of classes that reach the similarity; very many may have the same b."""
        a, b = (sketches.select(F.col("class").alias(x), F.col("sketch").alias(f"{x}_sketch"), F.col("key").alias(f"{x}_key")) for x in "ab")
        differing = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
        likely = add_labels(pairs.join(a, "a"), "b", b, "inner").where(differing <= largest_difference(similarity)).select("a", "b", "a_key", "b_key").checkpoint()
        wanted = likely.select(F.explode(F.array("a_key", "b_key")).alias("key")).distinct()
        sets = _full_sets(documents, wanted, length)
        a, b = (sets.select(F.col("class").alias(x), F.col("members").alias(f"{x}_set")) for x in "ab")
        both, total = F.size(F.array_intersect("a_set", "b_set")), F.size("a_set") + F.size("b_set")
        return add_labels(likely.select("a", "b"), "b", b, "inner").join(a, "a").where(100 * both >= percent * (total - both)).select("a", "b")

    # Most near copies resemble the member that shares most buckets with others: link each class to one such.
    weights = members.groupBy("class").agg(F.sum("n").alias("weight"))
    hubs = members.join(weights, "class").groupBy("bucket").agg(F.max(F.struct("weight", "class")).alias("hub"))
    closest = members.join(hubs, "bucket").where("class <> hub.class").groupBy("class").agg(F.max("hub").alias("hub")).checkpoint()
    roots = stars(linked(closest.select(F.col("class").alias("a"), F.col("hub.class").alias("b"))))

    # Then compare what the buckets still hold of different components.
    labelled = members.join(roots.select(F.col("a").alias("class"), F.col("b").alias("root")), "class", "left").withColumn("root", F.coalesce("root", "class"))
    parts = labelled.groupBy("bucket", "root", "n").agg(F.count("*").alias("part"))
    split = parts.groupBy("bucket", "n").agg(F.max(F.struct("part", "root")).alias("largest")).where("largest.part < n")
    asks = F.col("root") != F.col("largest.root")
    sides = F.col("n") - F.col("largest.part"), F.col("n")
    counts = [F.ceil(side / BLOCK) for side in sides]
    own = [F.pmod(F.xxhash64("class"), count) for count in counts]
    every = [F.sequence(F.lit(0).cast("long"), count - 1) for count in counts]
    asking = F.transform(every[1], lambda j: F.struct(own[0].alias("i"), j.alias("j"), F.lit(True).alias("asks")))
    asked = F.transform(every[0], lambda i: F.struct(i.alias("i"), own[1].alias("j"), F.lit(False).alias("asks")))
    cells = labelled.join(split.drop("n"), "bucket").select(
        "bucket", "class", "root", F.explode(F.when(asks, F.concat(asking, asked)).otherwise(asked)).alias("cell")
    ).select("bucket", "cell.*", "class", "root").checkpoint()
    compared = sketches.join(cells.select("class").distinct(), "class", "left_semi")
    known = compared.join(_full_sets(documents, compared.select("key").distinct(), length), "class").select("class", "sketch", "members")
    links = cells.join(known, "class").groupBy("bucket", "i", "j").applyInArrow(links_of_block(percent), "a long, b long")
    roots = stars(roots.union(links.distinct()))

    roots = roots.select(F.col("a").alias("class"), F.col("b").alias("root"))
    own = classes.select("class", "id").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    labels = add_labels(own, "root", own.groupBy("root").agg(F.min("id").alias("component")), "inner").select("class", "component", F.col("root").alias("group"))
    return add_labels(signatures.select("row", "id", "n_shingles", "class"), "class", labels).select(
        "row", "n_shingles", F.coalesce("component", "id").alias("component"), "group"
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), length=2)
    return groups.select("row.doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("row.doc_id") == F.col("component")).alias("kept"))
