import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewlens.llm import token_counts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def path():
    return os.path.join(FOLDER, "byte_bpe_50k.json")


def test_counts_equal_the_library(documents, odd_texts, path):
    library = Tokenizer.from_file(path)
    rows = {row["doc_id"]: row for row in token_counts.count_tokens(documents(odd_texts), path, limit=8).collect()}
    for i, text in enumerate(odd_texts):
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i]["n_bytes"], rows[i]["n_tokens"], rows[i]["over_limit"]) == (len((text or "").encode()), tokens, tokens > 8)
    assert token_counts.count_tokens(documents([]), path).count() == 0


def test_any_text_equals_the_library(path):
    library = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        counter = token_counts.TokenCounter(file.read())

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.characters(exclude_categories=["Cs"]) | st.sampled_from(["a", "e", "n", "t", " ", "\n", "<|endoftext|>"]), max_size=60))
    def check(parts):
        text = "".join(parts)
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)

    check()
