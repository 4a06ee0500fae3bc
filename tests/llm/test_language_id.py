"""Languages of texts, against profiles summed letter by letter and on held-out documents."""

import os

import numpy as np
from pyspark.sql import functions as F

from fieldreport.llm import language_id
from made_up import prose


def plain_profile(text: str) -> np.ndarray:
    """The sum over letters of the bound vectors of each and its neighbours."""
    total, numbers = np.zeros(language_id.DIMENSIONS), language_id.letter_numbers()
    text = f" {text.lower()} "
    for k in range(1, len(text) - 1):
        if text[k].isalpha():
            a, b, c = language_id.letter_vectors(np.array([numbers[ord(x)] for x in text[k - 1 : k + 2]]))
            total += np.roll(a, 2) * np.roll(b, 1) * c
    return total


def test_profiles_by_brute_force(monkeypatch):
    texts = ["Ab, c!", None, "", "ñandú über 日本語 x", prose(1, 300), "..."]
    import pyarrow as pa

    for size in (1 << 20, 50):
        monkeypatch.setattr(language_id, "CHARACTERS", size)
        monkeypatch.setattr(language_id, "RUNS", size // 10)
        found = np.zeros((len(texts), language_id.DIMENSIONS))
        for rows, parts in language_id._parts(pa.array(texts)):
            here, owners = np.unique(rows, return_inverse=True)
            found[here] += language_id.profiles(owners, len(here), parts)
        assert (found == [plain_profile(text or "") for text in texts]).all()


def test_languages_of_odd_texts(spark, docs, none):
    rows = [(k, prose(k, 60).translate(str.maketrans("aeiou", "ouaei")) if k % 2 else prose(k, 60), "ba" if k % 2 else "ab") for k in range(100, 200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    both = docs.withColumn("lang", F.lit(None).cast("string")).select(texts.columns).union(texts)
    found = language_id.predicted(both).collect()
    assert len(found) == both.count() and all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == ("ba" if r.doc_id % 2 else "ab") for r in found if r.doc_id is not None and r.doc_id >= 100)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {0, 1, 2}
    assert {r.lang_pred for r in language_id.predicted(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    assert language_id.predicted(none).count() == 0


def test_languages_of_held_out_documents(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = language_id.predicted(table).where("held_out").join(table, "doc_id")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert total > 200 and right >= 0.98 * total
