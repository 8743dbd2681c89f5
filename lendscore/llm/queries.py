"""Corpus jobs over a data folder with the tables ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore.llm import (
    alignment,
    embedding_dedup,
    exact_dedup,
    language_id,
    line_dedup,
    main_text,
    manifest,
    mixing,
    near_dedup,
    packing,
    token_counts,
    token_shards,
    toxicity,
)
from lendscore.llm.tokens import tokenizer_path
from lendscore.session import fresh_path

TEXT_TOKENIZER = "byte_bpe_50k.json"
COUNT_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_path(TEXT_TOKENIZER))
    columns = ["doc_tokens", "sequence_id", "offset", "context", "step_group"]
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *columns)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; the labels of every fourth document are held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return toxicity.toxicity_scores(docs, labels, fold(4) == 2)


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids as entropy-coded shards, read them back and check them by checksum."""
    path = fresh_path(spark, "corpus", "token_shards")
    token_shards.write_token_shards(read(spark, data_dir, "documents"), tokenizer_path(TEXT_TOKENIZER), path)
    ids = token_shards.read_token_shards(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word shingles are at least 85 percent alike."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents"), percent=85)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to their sources' target weights and report what each contributes."""
    return mixing.mix_report(read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors of equal label with a cosine of 0.98 or more."""
    return embedding_dedup.near_vectors(read(spark, data_dir, "embeddings"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line of the corpus, but for two edits at most."""
    return line_dedup.without_repeated_lines(read(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; every third document is held out from learning."""
    return language_id.identify_languages(read(spark, data_dir, "documents"), fold(3) == 1)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are equal but for white space."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens and mark those beyond a context of 2,048."""
    return token_counts.token_counts(read(spark, data_dir, "documents"), tokenizer_path(COUNT_TOKENIZER), 2048)


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the documents' Merkle manifest and check every row against it, half of them after deleting their line ends.

    The altered rows show that the manifest notices a change: ``verified`` is
    false for them unless their text has no line end.
    """
    altered = F.when(fold(2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    checked = {"checked_leaf": manifest.leaf_digest(text=altered)}
    rows = manifest.dataset_manifest(read(spark, data_dir, "documents"), checked)
    rows = rows.withColumn("folded_root", manifest.folded(F.col("path"), F.col("checked_leaf")))
    proof = manifest.path_digest(F.col("path")).alias("proof_sha256")
    return rows.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers over all documents and report how usual each document's pairs of ids are."""
    docs = read(spark, data_dir, "documents")
    return alignment.aligned_documents(docs, tokenizer_path(TEXT_TOKENIZER), tokenizer_path(PIECE_MODEL))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all web pages."""
    return main_text.main_texts(read(spark, data_dir, "pages"))
