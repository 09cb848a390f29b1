import random

import numpy as np
import pyspark.sql.functions as F

from tripyard.llm import toxicity
from tripyard.llm.toxicity import document_scores, fit, score, train

# Invented insults and filler words; no real text.
INSULTS = ["grobnik", "zuvelfop", "snarkwit"]


def sentences(n, share, rng):
    filler = ["".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    out = []
    for k in range(n):
        words = [rng.choice(filler) for _ in range(rng.randrange(3, 40))]
        toxic = rng.random() < share
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        out.append((k, " ".join(words), int(toxic)))
    return out


def test_learns_words_and_their_disguises():
    import pyarrow as pa

    rows = sentences(900, 0.3, random.Random(2))
    model = train([r[1] for r in rows[:700]], [bool(r[2]) for r in rows[:700]])
    found = document_scores(model, pa.array([r[1] for r in rows[700:]])) >= 0.5
    assert sum(f == bool(t) for f, (_, _, t) in zip(found, rows[700:])) >= 195
    disguised = ["you g r o b n i k", "you g.r.o.b.n.i.k", "GROBNIK!", "a zuvel-fop", "zuvvelfop", "snarrkwit"]
    assert (document_scores(model, pa.array(disguised)) >= 0.5).all()
    assert (document_scores(model, pa.array(["", "  ", "the sunlit stone", None])) < 0.5).all()


def test_scores_every_row(spark, make_docs):
    rows = sentences(300, 0.3, random.Random(3))
    docs = make_docs([(k, t) for k, t, _ in rows] + [(None, "x"), (None, "x"), (999, None), (998, "a " * 500_000)], ["score"])
    labels = spark.createDataFrame([(k, t) for k, _, t in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    result = score(docs, fit(docs, labels))
    assert result.count() == 304
    assert result.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_without_labels_nothing_is_toxic(spark, make_docs):
    docs = make_docs([(1, "a b"), (2, None)])
    model = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score(docs, model).where("score >= 0.5").count() == 0
    assert score(make_docs([]), model).count() == 0


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score(docs.select("doc_id", "text"), fit(docs, labels.where(~held_out)))
    right = scored.join(labels.where(held_out), "doc_id").select(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] > 0.9


def test_word_scores_like_a_loop_over_subsequences():
    rng = random.Random(6)
    model = toxicity.WordModel(np.random.default_rng(1).normal(size=toxicity.LETTERS**3).astype(np.float32), 0.3)
    words = [bytes([toxicity.START, *(rng.randrange(1, 27) for _ in range(rng.randrange(1, 12)))]) for _ in range(80)]

    def looped(word):
        total, square = 0.0, 1e-3
        for i in range(len(word)):
            for j in range(i + 1, len(word)):
                for k in range(j + 1, min(i + 5, len(word) - 1) + 1):
                    weight = toxicity.DECAY ** (k - i + 1)
                    total += weight * model.weights[(word[i] * toxicity.LETTERS + word[j]) * toxicity.LETTERS + word[k]]
                    square += weight**2
        return total / square**0.5 + model.bias

    assert np.allclose(toxicity.word_scores(model, *toxicity._flat(words)), [looped(w) for w in words], atol=1e-4)
