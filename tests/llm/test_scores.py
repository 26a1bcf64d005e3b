"""Held-out accuracy of the quality and toxicity scores, and odd rows."""

import numpy as np

from tradescope.llm.quality import QualityNetwork, quality_scores, score_quality
from tradescope.llm.toxicity import BUCKET_BITS, ToxicityModel, score_toxicity, subwords, toxicity_scores, train


def held_out(spark, scores, folder, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return scores.where("held_out").join(labels, "doc_id").where(f"{label} is not null").select("predicted", label).collect()


def test_quality_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = held_out(spark, quality_scores(spark, folder), folder, "quality")
    assert len(rows) > 500 and sum(r.predicted == r.quality for r in rows) > 0.97 * len(rows)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = held_out(spark, toxicity_scores(spark, folder), folder, "toxic")
    assert len(rows) > 500 and sum(r.predicted == r.toxic for r in rows) > 0.95 * len(rows)


def test_odd_rows_get_a_score(spark):
    texts = [None, "", "a", "word " * 50_000, "one two", "one two"]
    docs = spark.createDataFrame([(k, t, 9.0) for k, t in enumerate(texts)], "doc_id long, text string, score double")
    for scored in (score_quality(docs, QualityNetwork()), score_toxicity(docs, train([], []))):
        rows = scored.collect()
        assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(docs.limit(0), QualityNetwork()).count() == 0


def test_scoring_sees_the_n_grams_of_training():
    """With a weight of 1 for one n-gram, a text's score is that n-gram's share of all, the gaps around the text included."""
    texts = ["damn", "", "a damn word"]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])
    for text, row in zip(texts, range(3)):
        found = np.concatenate([np.zeros(0, np.uint32), *(b[v] for b, v in subwords(np.frombuffer(f" {text} ".encode(), np.uint8)))])
        for bucket in np.unique(found):
            weights = np.zeros(1 << BUCKET_BITS, np.float32)
            weights[bucket] = 1
            score = ToxicityModel(weights, 0.0).scores(data, offsets)[row]
            assert np.isclose(np.log(score / (1 - score)), (found == bucket).mean())
