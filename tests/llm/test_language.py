"""Language identification: slopes against differences, and accuracy on texts not learned from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditpath.llm import language
from creditpath.llm.text import column_bytes


@pytest.fixture(scope="module")
def network():
    # Made up: two "languages" with letters of their own.
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list(letters), 60)) for letters in ("abc de", "abx yz") for _ in range(150)]
    return language.train(texts, ["one"] * 150 + ["two"] * 150, units=4, passes=40, batch=64)


def test_slopes_equal_differences(network):
    weights = {name: w.copy() for name, w in network.weights.items()}
    codes = np.array([[97, 98, 99, 120, 256], [121, 256, 256, 256, 256], [100, 97, 122, 98, 99]], np.intp).T
    labels = np.array([0, 1, 1])
    inside = codes != language.OUTSIDE

    def loss() -> float:
        chances = language._probabilities(weights, *[language._read(weights, way, codes) for way in (0, 1)])
        return -np.log(chances[:, labels, np.arange(3)].astype(float))[inside].mean()

    slopes = language._gradients(weights, codes, labels)
    rng = np.random.default_rng(3)
    for name, w in weights.items():
        places = np.argwhere(np.abs(slopes[name]) > 1e-4)
        for at in map(tuple, places[rng.permutation(len(places))[:12]]):
            own, step = w[at], 0.01
            w[at] = own + step
            up = loss()
            w[at] = own - step
            difference = (up - loss()) / (2 * step)
            w[at] = own
            assert slopes[name][at] == pytest.approx(difference, rel=0.05, abs=5e-4), (name, at)


def test_every_byte_of_long_texts_counts(network):
    texts = ["abc de" * 200, "", "abx yz" * 200 + "abc de" * 200, "d", "y" * 257]
    found = language.probabilities(network, *column_bytes(pa.array(texts)), group=3)
    assert found[0, 0] > 0.95 and found[1].sum() == 0 and found[2] == pytest.approx([0.5, 0.5], abs=0.05)
    assert found[[0, 2, 3, 4]].sum(axis=1) == pytest.approx(1, abs=1e-4)
    for k, text in enumerate(texts):
        alone = language.probabilities(network, *column_bytes(pa.array([text])))
        assert alone[0] == pytest.approx(found[k], abs=1e-5)
    short = np.frombuffer(b"abxde", np.uint8).astype(np.intp)[:, None]  # without any window around it
    plain = language._probabilities(network.weights, *[language._read(network.weights, way, short) for way in (0, 1)])
    assert language.probabilities(network, *column_bytes(pa.array(["abxde"])))[0] == pytest.approx(plain.mean(axis=0)[:, 0], abs=1e-5)


def test_accuracy_on_held_out_texts(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    odd = [(-1, None, "en"), (-2, "", "de"), (-3, "12 - 3!", "fr"), (None, "Les éon que la", None)]
    docs = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(odd, "doc_id long, text string, lang string"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    hidden = docs.withColumn("lang", F.when(~held_out, F.col("lang"))).withColumn("known", F.lit("x"))
    rows = {r["doc_id"]: r for r in language.predict_languages(hidden, held_out, each=600).collect()}
    assert len(rows) == docs.count()
    assert [rows[k]["lang_pred"] for k in (-1, -2, -3)] == ["und"] * 3
    truth = [(r["lang"], rows[r["doc_id"]]) for r in docs.where("doc_id >= 0").collect()]
    right = [lang == row["lang_pred"] for lang, row in truth if row["held_out"]]
    assert len(right) > 250 and np.mean(right) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (1, None, "en")], "doc_id long, text string, lang string")
    assert {(r["lang_pred"], r["score"]) for r in language.predict_languages(docs, F.lit(False)).collect()} == {("und", 0.0)}
    assert language.predict_languages(docs.limit(0), F.lit(None).cast("boolean")).count() == 0
