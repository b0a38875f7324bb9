"""The text operators as jobs over whole tables: each takes a session and a dataset folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import byte_pairs, languages, main_text, packing, quality_rules, quality_votes, repeats, resharding, simhash


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document once and say which ones the base rules and the current policy keep."""
    ledger = quality_rules.rule_ledger(documents(spark, data_dir))
    return ledger.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.POLICIES["base"])).alias("base_failed"),
        quality_rules.passes(quality_rules.POLICIES["v1"]).alias("kept"),
        "n_lines", "n_capitals", "failures",
    )


def _remainder(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = main_text.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, learning from labelled documents outside the held-out quarter."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(_remainder(4) != 2).select("doc_id", F.col("quality").alias("label"))
    scored = quality_votes.score_quality(docs.select("doc_id", "text"), quality_votes.fit_voters(docs, labels))
    return scored.select("row.doc_id", "score").select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from those outside the held-out fifth."""
    docs = documents(spark, data_dir)
    found = languages.identify_language(docs.select("doc_id", "text"), languages.fit_codebook(docs.where(_remainder(5) != 0)))
    return found.select("row.doc_id", "lang_pred", "score", "ambiguous").select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near duplicates it belongs to by its smallest id."""
    groups = simhash.near_duplicates(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document into training sequences of up to 1024 tokens."""
    packed = packing.pack_documents(documents(spark, data_dir), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "size", "step_id")


#: How the rank files of the public tokenizers cut a text: contractions, words, numbers and signs, with one space before them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_round_trip(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode every document by byte-pair ranks and decode the ids again."""
    ranks_file = ranks_file or tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(documents(spark, data_dir), ranks_file, SPLIT)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded(F.col("ids"), ranks_file), 256).alias("decoded_sha256"),
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 100 bytes or more that also occurs earlier, and say what is left of each document."""
    cut = repeats.without_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Deal all documents into shards of equal bytes, moving as few bytes as possible."""
    text = F.coalesce("text", F.lit(""))
    dealt = resharding.reshard(documents(spark, data_dir), shards, F.octet_length(text) + 1)
    text = F.coalesce("row.text", F.lit(""))
    return dealt.select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
