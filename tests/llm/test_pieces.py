import os
import random

import pytest

from tests.llm.conftest import by_id
from tripyard.llm.pieces import decode, encode


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def check(df, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = {r.doc_id: r.text or "" for r in df.collect()}
    encoded = encode(df.select("doc_id", "text"), model)
    ids = {k: list(v[0]) for k, v in by_id(encoded, "ids").items()}
    assert ids == {k: library.encode(t) for k, t in rows.items()}
    texts = {k: v[0] for k, v in by_id(decode(encoded, model), "text").items()}
    assert texts == {k: library.decode(ids[k]) for k in rows}


def test_equals_the_library_on_odd_texts(make_docs, model):
    rng = random.Random(4)
    texts = [None, "", " ", "\n", " a", "a  b", "▁a▁", "<s>", "<0x41>", "\x00", "日本", "𝒳́x", "-" * 3000, "x" * 40_000]
    texts += [" " * n + end for n in (14, 15, 16, 17, 31, 100, 3000) for end in ("", "a", "\n", "é")]
    for alphabet in ("ab", "etaoin ", "aA1 .,\n\t", "ing the ed", " \n", "-=*#", "日本語の"):
        texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 200))) for _ in range(30)]
    texts.append("".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGH+/") for _ in range(100_000)))
    check(make_docs(list(enumerate(texts))), model)


def test_equals_the_library_on_stored_documents(spark, sf0001, model):
    check(spark.read.parquet(f"{sf0001}/documents.parquet"), model)


def test_repeats_null_ids_and_empty_tables(make_docs, model):
    docs = make_docs([(None, "a"), (None, "a"), (1, None)], extra=["ids"])
    encoded = encode(docs, model)
    assert sorted(map(len, (r.ids for r in encoded.collect()))) == [0, 1, 1]
    assert sorted(r.text for r in decode(encoded, model).collect()) == ["", "a", "a"]
    assert encode(make_docs([]), model).count() == 0
