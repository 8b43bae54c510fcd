import random

import numpy as np

from runqc.llm import quality
from runqc.llm.queries import SOUND, grades, read


def test_held_out_accuracy(spark, data_dir):
    """Grades of documents that the fit has not seen."""
    folder = f"{data_dir}/sf0.1"
    labels = grades(read(spark, folder, "labels"))
    documents = read(spark, folder, "documents")
    scored = quality.classify(documents, labels.where("doc_id % 4 > 0"), SOUND)
    held = scored.join(labels.where("doc_id % 4 = 0"), "doc_id").select("grade", "kept").toPandas()
    kept = held.groupby("grade")["kept"].mean()
    assert kept[2] > 0.97 and kept[1] < 0.4 and kept[0] < 0.05


def test_thresholds_rise_and_tails_fall():
    rng = random.Random(3)
    words = ["bad", "fair", "fine", "great"]
    texts = [(g, f"{words[g]} " + " ".join(rng.choices("abcdefgh", k=5))) for g in range(4) for _ in range(40)]
    model = quality.fit_ordinal([quality.text_features(t) for _, t in texts], np.array([g for g, _ in texts]))
    assert (np.diff(model.thresholds) > 0).all()
    assert all((np.diff(model.tails(t)) <= 0).all() for _, t in texts)
    assert np.mean([round(model.tails(t).sum()) == g for g, t in texts]) > 0.9


def test_odd_rows_and_missing_ratings(spark, documents, no_documents, rows):
    ratings = spark.createDataFrame([(0, 1), (3, None), (None, 2), (0, 1), (6, 0)], "doc_id long, grade int")
    scored = quality.classify(documents, ratings, wanted=1)
    assert scored.count() == len(rows)
    assert dict(scored.dtypes)["kept"] == "boolean"
    assert quality.classify(documents, ratings.limit(0), wanted=2).where("NOT kept").count() == 0
    assert quality.classify(no_documents, ratings, wanted=1).count() == 0
