import pytest


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string"


@pytest.fixture()
def documents(spark, monkeypatch):
    """Makes a documents table; score and kept are further columns with names that results use too."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        assert spark.sparkContext.getCheckpointDir()

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "own", "own") for i, t in rows], DOCUMENTS)
    return make


@pytest.fixture()
def odd_rows():
    """Nulls, blanks, a long text, repeated rows and a repeated id; made up for the tests."""
    return [(None, None), (1, ""), (2, " \n\t "), (3, "One word"), (3, "One word"), (4, None), (5, "é漢😀 " * 9),
            (6, "a long text, with the same words over and over. " * 4000), (None, "Some text without an id."),
            (7, "x" * 50_000)]


