"""From raw documents to token ids: filter, remove near duplicates, mix the sources, encode.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table in order. Each stage is
written before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import byte_bpe, mixing, quality_classifier, simhash, toxicity
from reviewlens.llm.jobs import QUALITY_SCORE, fold, table, tokenizer_file
from reviewlens.llm.staging import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier does not reject. Null and empty texts are judged like others."""
    model = quality_classifier.learn_quality(docs, table(spark, tables_dir, "labels").where(fold(5) != 0))
    return docs.where(quality_classifier.quality_of(spark, model, "text") >= QUALITY_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that score below the border of toxicity; null and empty texts always do.

    The model learns from the whole ``documents`` table: documents that an earlier stage dropped teach it too.
    """
    model = toxicity.learn_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels").where(fold(3) != 1))
    return docs.where(toxicity.toxicity_of(spark, model, "text") < toxicity.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id. Texts without words are one group."""
    return simhash.first_of_each_group(docs, shingle_words=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as a mix with weights 5, 2, 1 over the sources takes them; texts without words are not taken."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source and token ids (little-endian unsigned 32-bit integers) of every document of the mix.

    ``decoded_sha256`` is the digest of the bytes decoded from the ids: that of the text, if none were lost.
    """
    encoded = byte_bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    n_tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", "source", n_tokens, "token_ids", "decoded_sha256")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the filtered, de-duplicated and mixed ``documents`` of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
