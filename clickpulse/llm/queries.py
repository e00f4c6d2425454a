"""The operators with production parameters over a folder of tables, one Parquet file each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import (
    exact_copies, languages, lexical, near_copies, nearest, packing, passages, phrases, quality, secrets, source_mix, toxicity, url_rules,
)

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1 in turn and half as large again, takes of each document."""
    return source_mix.mix(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of secrets in each document, encoded layers included."""
    found = secrets.secret_spans(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned without the fifth of the ids that is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = _table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = toxicity.scores(docs, toxicity.fit(docs, known))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a crawl may use each page, by its URL."""
    return url_rules.judge(_table(spark, tables_dir, "pages"), URL_RULES)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each piece of all documents in sequences of 4096 tokens."""
    return packing.pack(packing.pieces(_table(spark, tables_dir, "documents"), tokenizer_file()))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of each document, and which one stays."""
    return exact_copies.exact_copies(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good text, and whether it is kept."""
    return quality.quality_scores(_table(spark, tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the words of 20-word windows that occur earlier in the corpus, as counts and a digest."""
    cut = passages.without_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth id."""
    return nearest.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of each document, at a similarity of 0.8 of its five-word shingles."""
    return near_copies.near_copies(_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language, of those that occur a hundred times."""
    found = phrases.collocations(_table(spark, tables_dir, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the terms of each benchmark item best."""
    return lexical.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned without the quarter of the ids that is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = languages.identify(docs, languages.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
