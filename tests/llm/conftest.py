import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a documents table from (doc_id, text) pairs."""

    def make(rows, **columns):
        full = [(i, text, columns.get("lang", "en"), f"s{(i or 0) % 3}", len(text or "")) for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return make
