"""The runnable corpus jobs on whole sample tables: columns, folds, borders and rules."""

import hashlib
from zlib import crc32

import pytest

from reviewlens.llm import jobs
from tests.llm.test_decontamination import by_brute_force as passages
from tests.llm.test_ranked_search import by_brute_force as ranking


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, tables_dir):
    return {row["doc_id"]: row["text"] for row in jobs.table(spark, tables_dir, "documents").collect()}


@pytest.fixture(scope="module")
def items(spark, tables_dir):
    return [tuple(row) for row in jobs.table(spark, tables_dir, "benchmark").select("item_id", "text").collect()]


def test_benchmark_passages(spark, tables_dir, texts, items):
    found = jobs.benchmark_passages(spark, tables_dir).collect()
    assert sorted(row["doc_id"] for row in found) == sorted(texts)
    for row in found:
        n_words, hit, names = passages(texts[row["doc_id"]], items, 10)
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        assert tuple(row)[1:] == (n_words, len(hit), len(names), digest, bool(hit))


def test_documents_for_benchmark(spark, tables_dir, texts, items):
    found = sorted((tuple(row) for row in jobs.documents_for_benchmark(spark, tables_dir).collect()), key=str)
    assert found == ranking(list(texts.items()), items, 50)


@pytest.mark.parametrize("job, parts, fold, border", [(jobs.document_toxicity, 3, 1, 0.7), (jobs.document_quality, 5, 0, 0.3)])
def test_scores_have_folds_and_borders(spark, tables_dir, texts, job, parts, fold, border):
    rows = job(spark, tables_dir).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for doc_id, held_out, score, predicted in map(tuple, rows):
        assert held_out == (crc32(str(doc_id).encode()) % parts == fold)
        assert 0 <= score <= 1 and predicted == (score >= border)


def test_url_rules(spark, tables_dir):
    rows = {row["page_id"]: row for row in jobs.judge_page_urls(spark, tables_dir).collect()}
    pages = jobs.table(spark, tables_dir, "pages").select("page_id", "url").collect()
    assert len(rows) == len({page["page_id"] for page in pages})
    for row in rows.values():
        fitting = [
            (len(host) + len(path), verdict, host + path) for verdict, host, path in jobs.URL_RULES
            if (row["host"] == host or row["host"].endswith("." + host)) and row["path"].startswith(path)
        ]
        if fitting:
            assert (row["verdict"], row["rule"]) == max(fitting)[1:]
        else:
            assert row["rule"] is None and row["verdict"] in ("allow", "block")
