import os

from tripyard.llm.token_counts import token_counts
from tripyard.session import new_run_dir


def test_counts_equal_the_library_across_blocks(spark, make_docs, monkeypatch):
    import sentencepiece

    monkeypatch.setattr("tripyard.llm.token_counts.BLOCK_BYTES", 64)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [(k, "the quick brown fox " * (k % 17)) for k in range(90)] + [(100, None), (101, ""), (102, "z " * 20_000), (None, "a b")]
    counted = token_counts(make_docs(rows, ["file", "number"]), new_run_dir(spark, "test-tokens"), model).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {k: len(library.encode(t or "")) for k, t in rows}
    assert len(counted) == len(rows)
    assert token_counts(make_docs([]), new_run_dir(spark, "test-tokens"), model).count() == 0
