"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents that the stage before it kept, and the dataset folder.
Its result is stored as Parquet, and the next stage reads it from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import languages, packing, quality_rules, repeats, simhash
from logtally.llm.queries import tokenizer_file
from logtally.session import shared_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any rule of the current policy."""
    ledger = quality_rules.rule_ledger(docs)
    return ledger.where(quality_rules.passes(quality_rules.POLICIES["v1"])).select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that could as well be in a second language.

    A null `lang` drops no document: languages are learned from the others. If `lang` is null everywhere, none can be
    learned, and only documents without letters go.
    """
    codebook = languages.fit_codebook(docs)
    if not codebook.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify_language(docs, codebook)
    return found.where((F.col("lang_pred") != languages.UNKNOWN) & ~F.col("ambiguous")).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one row: the one with the smallest id, or without an id if none has one.

    Of rows that repeat this id, the first one stored stays. Rows are told apart by their place in the stored table, so
    `docs` must be read from Parquet.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", place.alias("place"))
    groups = simhash.near_duplicates(docs.select(rank.alias("rank"), "text"), "rank")
    kept = groups.where("rank.place = component_id.place").select(F.col("rank.place.file").alias("kept_file"), F.col("rank.place.index").alias("kept_index"))
    same = (F.col("_metadata.file_path") == F.col("kept_file")) & (F.col("_metadata.row_index") == F.col("kept_index"))
    return docs.join(kept, same, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    cut = repeats.without_repeats(docs)
    # A cut may go through a character: its remaining bytes go as well.
    valid = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, F.replace(valid, F.lit("\ufffd"), F.lit(""))).otherwise(valid)
    whole = cut.select("row", text.alias("text")).where(F.trim("text") != "")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return whole.select([changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` of a dataset folder. Results stay in a new folder under the shared one."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
