import pytest

DOCUMENT = "doc_id long, text string, lang string, source string"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts: doc_ids from 0, sources in turn."""

    def build(texts, sources=("a", "b", None)):
        rows = [(i, text, "en", sources[i % len(sources)]) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)

    return build


@pytest.fixture
def odd_texts():
    """Null, empty, blank, repeated, non-ASCII and very long texts, made up for the tests."""
    return [
        None, "", " ", "\n\n\t", "one", "one", "One two three", "Ünïcödé “quotes” … 漢字かな 😀 \U0001d54f²½",
        "it's they'll I'D  we've   12345 67a\r\nb\x1c c　d", "a b " * 20_000, "x" * 30_000, "tail  \n ", "<|endoftext|> in <|endoftext|>text",
    ]
