"""Texts with their middle last, against cuts made on plain strings, and back."""

import hashlib
import re

import numpy as np
import pytest

from fieldreport.llm import fill_middle
from made_up import odd_texts


def plain(key: int | None, text: str, drawn: fill_middle.Drawn) -> tuple:
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if drawn.units == "lines" else list(text)
    digest = hashlib.sha256(f"{drawn.seed}:{'' if key is None else key}".encode()).hexdigest()
    one, two, cuts, order = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or cuts % 100 >= drawn.percent:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ["".join(part) for part in (units[:a], units[a:b], units[b:])]
    if order % 100 < drawn.suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("drawn", [fill_middle.Drawn(), fill_middle.Drawn("characters", 60, 20, 3)])
def test_cuts_like_plain_strings(spark, drawn):
    texts = [*odd_texts(), "a\nü\n\n🙂é\r\nend", "\n", "\n\n", "no <M> here", "almost <P", "P> <S\n<", "x" * 9 + "ß"] * 8
    docs = spark.createDataFrame([*enumerate(texts), (None, "no\nid"), (3, texts[3])], "doc_id long, text string").selectExpr("doc_id", "text", "1 AS n", "'x' AS form")
    found = fill_middle.transformed(docs, drawn).withColumn("text", fill_middle.restored()).collect()
    expected = [(r.doc_id, *plain(r.doc_id, r.text or "", drawn), r.text or "") for r in docs.collect()]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_middle.transformed(docs.limit(0), drawn).count() == 0


def test_places_convert_both_ways():
    text = "añ🙂b語\n" * 3
    places = fill_middle.Places(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    in_bytes = [len(text[:k].encode()) for k in characters]
    assert places.to_bytes(characters).tolist() == in_bytes and places.to_characters(np.array(in_bytes)).tolist() == characters.tolist()
