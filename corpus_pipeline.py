"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes the session, the documents its predecessor kept and the folder of the
other tables, and returns the documents it keeps; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfcut.llm.byte_bpe import encode_texts
from shelfcut.llm.byte_level import tokenizer_file
from shelfcut.llm.contamination import find_contamination, is_contaminated
from shelfcut.llm.near_duplicates import near_duplicates
from shelfcut.llm.quality import fit_on_tables, score_quality
from shelfcut.llm.repeated_spans import remove_repeats
from shelfcut.llm.rows import small_side
from shelfcut.session import run_path, storage_root

#: Documents below this probability of being good are rejected.
LEAST_QUALITY = 0.3
#: Words of a shingle: with five, a text with scattered changes is a text of its own.
SHINGLE_WORDS = 5


def _named(docs: DataFrame) -> DataFrame:
    """Texts with a ``name``, their id and text hash: ids may be missing or shared."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("name"), "doc_id", "text")


def _among(docs: DataFrame, names: DataFrame, how: str) -> DataFrame:
    """The documents whose name is (``left_semi``) or isn't (``left_anti``) in ``names``."""
    names = names.select(F.col("name.doc_id").alias("named_id"), F.col("name.text_hash").alias("named_text"))
    same = docs["doc_id"].eqNullSafe(names["named_id"]) & (F.xxhash64(docs["text"]) == names["named_text"])
    return docs.join(small_side(names), same, how)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier fitted on the labelled ones takes for good."""
    model = fit_on_tables(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, carry=tuple(docs.columns)).where(F.col("score") >= LEAST_QUALITY).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; of repeated rows, one."""
    storage_root(spark)  # sees to it that checkpoints have a folder
    members = near_duplicates(_named(docs), carry=("name",), length=SHINGLE_WORDS).where("group is not null").select("row.name", "group").checkpoint()
    first = F.struct(F.col("name.doc_id").isNull(), "name")
    kept = members.groupBy("group").agg(F.min_by("name", first).alias("name"))
    names = members.groupBy("name").agg(F.first("group").alias("group"), F.count("*").alias("n"))
    judged = names.join(kept.select("name", F.lit(True).alias("kept")), "name", "left").where("kept is null or n > 1").checkpoint()
    repeated = _among(docs, judged.where("kept"), "left_semi").dropDuplicates(["doc_id", "text"])
    return _among(docs, judged, "left_anti").unionByName(repeated)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already; the rest keeps its layout."""
    others = tuple(c for c in docs.columns if c != "text")
    cut = remove_repeats(docs, carry=others, keep_layout=True).select("row.*", F.col("kept").alias("text"))
    if "n_chars" in others:
        cut = cut.withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    found = find_contamination(_named(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), carry=("name",))
    return _among(docs, found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("row.name").distinct().checkpoint(), "left_anti")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), carry=("doc_id", "text"))
    exact = F.col("decoded") == F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    return encoded.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", exact.alias("decodes_exactly"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-span removal", cut_repeated_spans),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        place = run_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
