import hashlib

import corpus_pipeline
import pytest

from reviewlens.llm import simhash

# Names that the stages could use for columns of their own.
CLASHING = {"row_number": "777", "position": "'here'", "encoded": "'as is'", "token_ids": "'old'", "decoded_sha256": "'old'", "copies": "5", "fingerprint": "6", "score": "7"}


def test_stages_filter_mix_and_encode(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs), tables_dir)
    assert kept.columns == docs.columns
    assert kept.select("text").distinct().count() <= docs.select("text").distinct().count()
    groups = simhash.near_duplicate_groups(docs).select("component_id").distinct()
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(row["component_id"] for row in groups.collect())
    encoded = corpus_pipeline.run(spark, tables_dir)
    assert encoded.columns == ["doc_id", "source", "n_tokens", "token_ids", "decoded_sha256"]
    rows = encoded.collect()
    assert 0 < len({row["doc_id"] for row in rows}) <= docs.count()
    assert all(len(row["token_ids"]) == 4 * row["n_tokens"] for row in rows)
    digests = {row["doc_id"]: row["digest"] for row in docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS digest").collect()}
    assert all(row["decoded_sha256"] == digests[row["doc_id"]] for row in rows)


@pytest.fixture
def odd_documents(spark, data_root, documents, odd_texts):
    plain = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang", "source").limit(40)
    odd = documents([*odd_texts, *odd_texts]).selectExpr("IF(doc_id % 5 = 0, NULL, doc_id) AS doc_id", "text", "IF(doc_id % 2 = 0, NULL, lang) AS lang", "source")
    return plain.union(odd).selectExpr("*", *[f"{value} AS {name}" for name, value in CLASHING.items()])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_takes_odd_rows_and_an_empty_table(spark, data_root, odd_documents, name, stage):
    tables_dir = f"{data_root}/sf0.001"
    empty = stage(spark, odd_documents.limit(0), tables_dir)
    assert empty.count() == 0
    result = stage(spark, odd_documents, tables_dir)
    assert result.columns == empty.columns
    rows = result.collect()
    assert rows
    if stage is corpus_pipeline.encode:
        texts = {hashlib.sha256((row["text"] or "").encode()).hexdigest() for row in odd_documents.collect()}
        assert len(rows) == odd_documents.count() and {row["decoded_sha256"] for row in rows} == texts
    else:
        assert result.columns == odd_documents.columns
        assert {tuple(row)[4:] for row in rows} == {(777, "here", "as is", "old", "old", 5, 6, 7)}


def test_near_duplicates_are_found_in_one_plan_without_a_broadcast(spark, documents):
    plan = simhash.first_of_each_group(documents(["a b c d e", "a b c d e", "x"]))._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
