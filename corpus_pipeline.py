"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a table, which is written to
the shared folder and read back as the next stage's documents.  All but the last
return the columns of their input.  Documents are told apart by doc_id and text,
so a doc_id may be missing, or shared by different texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore.llm import exact_dedup, language_id, mixing, near_dedup, packing
from lendscore.llm.queries import TEXT_TOKENIZER, read
from lendscore.llm.shared import stored
from lendscore.llm.tokens import tokenizer_path


def _own_ids(docs: DataFrame) -> DataFrame:
    """A doc_id for each text, with the whole given document as ``row``."""
    own_id = F.xxhash64("doc_id", "text").alias("doc_id")
    return docs.select(own_id, "text", "source", F.col("doc_id").alias("given_id"), F.struct("*").alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in a language, and name it where ``lang`` is missing: null texts and texts without a letter go."""
    return language_id.in_a_language(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_dedup.without_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id."""
    own = _own_ids(docs)
    groups = near_dedup.near_duplicates(own).select("doc_id", "component_id")
    order = F.struct(F.col("given_id").isNull(), "given_id", "doc_id")
    firsts = groups.join(own.select("doc_id", "given_id"), "doc_id").groupBy("component_id").agg(F.min_by("doc_id", order).alias("doc_id"))
    return own.join(firsts, "doc_id", "left_semi").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes to its target weight."""
    return mixing.mixed_documents(_own_ids(docs)).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences; one row per piece, with its ids."""
    return packing.pack_documents(docs, tokenizer_path(TEXT_TOKENIZER))


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
