"""The corpus jobs with their production settings: each takes a session and the
folder that holds the tables, and returns the whole result."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.decontamination import contained_items
from worklens.llm.fuzzy_lines import without_repeated_lines
from worklens.llm.host_trust import Rule, judged_urls
from worklens.llm.language import identified, learn
from worklens.llm.main_text import main_texts
from worklens.llm.near_copies import near_copies
from worklens.llm.nearest import top_products, whole_vectors
from worklens.llm.packing import pack
from worklens.llm.quality_rules import judged
from worklens.llm.repeated_passages import without_repeats
from worklens.llm.source_divergence import source_divergence
from worklens.llm.token_alignment import aligned_documents

URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every web page, for adding pages to a corpus."""
    return main_texts(_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return near_copies(_table(spark, tables, "documents"), n=3, percent=90)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector."""
    vectors = whole_vectors(_table(spark, tables, "embeddings"), "embedding", 1024).select(F.col("vec_id").alias("id"), "vector")
    return top_products(vectors, vectors.filter("id % 100 = 0"), 10).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from training."""
    documents = _table(spark, tables, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = learn(documents.filter("not held_out"))
    return identified(documents.select("doc_id", "held_out", "text"), model).drop("text")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to keep, by url rules and by what their hosts link to."""
    return judged_urls(_table(spark, tables, "pages"), URL_RULES)


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that an earlier one says nearly the same."""
    return without_repeated_lines(_table(spark, tables, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as training sequences of 2048 tokens.  The tokenizer's files
    are read from the folder that TOKENIZER_DIR names."""
    return pack(_table(spark, tables, "documents"), os.environ["TOKENIZER_DIR"])


def documents_without_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without runs of 35 words that occur elsewhere."""
    return without_repeats(_table(spark, tables, "documents"), 35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents to keep, by rules that reject few good documents of any language."""
    return judged(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def divergence_of_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How the vocabulary of each source differs from the others of its language."""
    return source_divergence(_table(spark, tables, "documents"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document.  Their files are read
    from the folder that TOKENIZER_DIR names."""
    return aligned_documents(_table(spark, tables, "documents"), os.environ["TOKENIZER_DIR"])
