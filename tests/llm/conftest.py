import pytest

# Invented rows with the oddities that real corpora have: nulls, blanks, repeats and ties.
ODD_TEXTS = [
    (1, None, "web"), (2, "", "web"), (3, " \n\t ", None), (4, "one", "books"), (4, "one", "books"),
    (None, "no id here but words enough to fill several windows of text", "web"), (5, "Ünï cödé İı ẞ  A B", "books"),
    (6, "a b c d e f g " * 40, None), (7, "\n\nsame line of text\nsame line of text\n", "web"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows with extra columns whose names an operator might use itself."""
    rows = [(i, t, s, 7, "x", 1.5) for i, t, s in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, count int, words string, size double")


@pytest.fixture(scope="session")
def corpus(spark, sf001, odd_docs):
    """The documents of the test tables with the odd rows."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source")
    return docs.unionByName(odd_docs.select("doc_id", "text", "source"))
