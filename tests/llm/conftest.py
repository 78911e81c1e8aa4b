import pytest

DOCUMENTS = "doc_id long, text string, score string, found string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts with nulls, repeated rows, ties and columns named like the operators' own."""
    words = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, "The quick brown fox jumps over the lazy dog near the river bank", "x", None),
        (2, "The quick brown fox jumps over the lazy dog near the river bank", None, "y"),
        (2, "The quick brown fox jumps over the lazy dog near the river bank", None, "y"),
        (3, " The quick brown fox jumps over the lazy dog near the river bank\n", None, None),
        (4, "", "x", "y"),
        (5, None, "x", "y"),
        (6, " \n\t", "x", "y"),
        (7, words + "\nshort line\n" + words.replace("word7 ", "other "), None, None),
        (8, "é▁ ß\x0b中文 \U0001f600  two  spaces ", None, None),
        (9, "again and " * 20_000, None, None),
        (None, "A text without an id and with some more words", None, None),
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
