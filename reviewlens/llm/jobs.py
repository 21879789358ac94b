"""Runnable corpus jobs. Each takes (spark, tables_dir) and returns one row per document, page or query match.

The tables are Parquet: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding), ``benchmark`` (item_id, text) and ``pages`` (page_id, url). Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names, unless a job is given another one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import byte_bpe, collocations, decontamination, mixing, quality_classifier, quality_rules, ranked_search, sharding
from reviewlens.llm import simhash, token_counts, topk_search, toxicity, url_filter

#: Longest fitting rule decides: (verdict, host, start of the path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: The score from which a document counts as of high quality.
QUALITY_SCORE = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a doc_id belongs to; the folds used for learning never overlap the one held out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, of 24 with near equal bytes, and its slot there."""
    return sharding.shard_documents(table(spark, tables_dir, "documents"), 24)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether learned rules keep it."""
    judged = quality_rules.judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest inner products of every 50th embedding with all others."""
    vectors = topk_search.integer_vectors(table(spark, tables_dir, "embeddings"))
    return topk_search.search_top(vectors, "vec_id % 50 = 0", 5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every document; fold 1 of 3 is held out from learning."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(fold(3) != 1))
    scored = docs.select("doc_id", (fold(3) == 1).alias("held_out"), toxicity.toxicity_of(spark, model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.token_digests(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page, and by which rule."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), 1024)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document; fold 0 of 5 is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    model = quality_classifier.learn_quality(docs, table(spark, tables_dir, "labels").where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), quality_classifier.quality_of(spark, model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_SCORE).cast("int"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 5, 2, 1 over the sources takes."""
    return mixing.mix_sizes(table(spark, tables_dir, "documents"))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations.mine_phrases(table(spark, tables_dir, "documents"), least=100, longest=5, top=2000)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words or more shared with benchmark items, and with which."""
    found = decontamination.shared_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), span=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("item_ids") > 0).alias("contaminated"),
    )


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), top=50)
