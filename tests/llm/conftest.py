"""Small document tables with odd rows, made up for the tests."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """A ``documents`` table from ``(doc_id, text)`` pairs."""

    def make(rows, extra=()):
        full = [(i, t, None, "s", None if t is None else len(t), *[7] * len(extra)) for i, t in rows]
        return spark.createDataFrame(full, DOCS + "".join(f", {c} int" for c in extra)).repartition(3)

    return make


def by_id(df, *columns):
    """Rows as ``{doc_id: (columns...)}``."""
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}
