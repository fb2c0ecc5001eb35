"""Prepares a document corpus for training: quality filter, de-duplication, decontamination, token ids.

Each stage is written as Parquet and read again by the next one, so a failed run
loses one stage at most and no plan grows over the whole pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import contamination, exact_dedup, piece_scan, quality, simhash
from quarry.llm.labels import in_fold
from quarry.llm.queries import tokenizer_file
from quarry.session import read_table, run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, sf_dir, "labels").where(~in_fold("doc_id", folds=5, fold=0))
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def to_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of the documents that are left."""
    return piece_scan.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", to_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of ``sf_dir`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    path = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
