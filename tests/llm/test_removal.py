import pytest

from fieldreport.llm import removal


@pytest.mark.parametrize("places", [1, 20])
def test_listed_rows_go_and_all_others_stay(spark, monkeypatch, places):
    """Also with so few places that most rows share a bit with a listed key."""
    monkeypatch.setattr(removal, "PLACES", places)
    docs = spark.range(2000).selectExpr("id % 1000 AS doc_id", "id % 7 AS key", "'x' AS document", "'y' AS place")
    key = removal.F.when(docs["doc_id"] % 10 != 0, removal.F.xxhash64(docs["doc_id"]))
    listed = spark.range(300).selectExpr("xxhash64(id) AS key")
    left = removal.without(docs, key, listed)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i in range(1000) if i >= 300 or i % 10 == 0 for _ in range(2))
    assert sorted(r.doc_id for r in removal.one_of_each(docs, key, listed).collect()) == [i for i in range(300) if i % 10]
    assert removal.without(docs, key, listed.limit(0)).count() == 2000
