import base64
import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.llm import byte_bpe, splitting

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_path):
    with open(rank_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=splitting.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(documents, odd_texts, rank_path, library):
    docs = documents(odd_texts)
    digests = {row["doc_id"]: row for row in byte_bpe.token_digests(docs, rank_path).collect()}
    decoded = {row["doc_id"]: row for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, rank_path), rank_path).collect()}
    for i, text in enumerate(odd_texts):
        ids = np.array(library.encode_ordinary(text or ""), "<u4").tobytes()
        assert bytes(decoded[i]["token_ids"]) == ids
        assert bytes(decoded[i]["decoded"]) == (text or "").encode()
        assert digests[i]["n_tokens"] == len(ids) // 4
        assert digests[i]["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.token_digests(docs.limit(0), rank_path).count() == 0


def test_any_text_equals_the_library(rank_path, library):
    replay = byte_bpe.MergeReplay(byte_bpe.read_ranks(rank_path))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from("aeinst '\n"), max_size=40), max_size=4))
    def check(texts):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in replay.encode(texts)] == [library.encode_ordinary(t) for t in texts]

    check()
