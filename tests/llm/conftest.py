import pytest


@pytest.fixture
def documents(spark):
    """A function that makes a documents table with a clashing extra column."""
    def make(texts, first=1):
        rows = [(first + i, text, "en", "web", 0, "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                           "n_chars long, words string")
    return make
