import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """A table of documents from texts; ids count from 1."""

    def make(texts):
        rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts, 1)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, tied, repeated and very long texts, made up for the tests."""
    long = " ".join(f"word{i % 997}" for i in range(200_000))
    return [None, "", " \n\t ", "one", "one", "One two  three\n\nfour ", "é ü ß 5 km <|endoftext|> x", long, long, "a\nb\na\nb"]
