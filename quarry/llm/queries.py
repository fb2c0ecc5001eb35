"""Jobs over the corpus tables, each one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (contamination, curve_shards, exact_dedup, lm_scores, page_text, passages, piece_scan, quality, resampling,
                        simhash, token_files, toxicity)
from quarry.llm.labels import in_fold
from quarry.session import read_table, run_dir


def tokenizer_file(name: str) -> str:
    """A file of the public tokenizers, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each exact text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints lie within two bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", simhash.hex_fingerprint().alias("fingerprint"), "component_id")


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, written to seekable files and read back: place, length and checksum."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def metadata_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot along a Hilbert curve through language, source and size."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    dimensions = {"lang": F.col("lang"), "source": F.col("source"), "size": F.col("size")}
    placed = curve_shards.assign_shards(sized, dimensions, shards=16, carry=["text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity and toxic spans, learned from labels outside a held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = in_fold("doc_id", folds=4, fold=2)
    tagger = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, tagger)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned from labels outside a held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = in_fold("doc_id", folds=5, fold=0)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under a model of the corpus, with a fifth held out."""
    docs = read_table(spark, folder, "documents")
    return lm_scores.score_documents(docs, in_fold("doc_id", folds=5, fold=1), tokenizer_file("piece_bpe_32k.model"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to the same text."""
    encoded = piece_scan.encode_pieces(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "restored", "ids")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    return contamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract_pages(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of one document in twenty, of words like those of the benchmark."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 50 words or more that an earlier document holds."""
    left = passages.remove_repeats(read_table(spark, folder, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
