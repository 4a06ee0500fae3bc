"""The corpus operators on small, made-up rows, against brute force or a round trip."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from fieldreport.llm import bpe, decontamination, graph, html_text, lattice_lm, near_dedup, pii, quality_classifier, quality_rules, substring_dedup, url_filter
from fieldreport.llm.queries import PIECE_FILE, URL_RULES, rank_file
from fieldreport.llm.words import hashed_words
from fieldreport.session import materialize
from made_up import odd_texts, prose

def test_near_duplicates(docs, none):
    found = [(r.doc_id, r.class_id, r.class_size) for r in near_dedup.near_duplicate_classes(docs).collect()]
    assert len(found) == docs.count()
    assert {x for x in found if x[0] in (4, 5, 6)} == {(4, 4, 4), (5, 4, 4), (6, 4, 4)}
    assert all(x[1:] == (x[0], 1) for x in found if x[0] in (0, 1, 2, 3, 8, 9, 10, 11))
    clashing = docs.selectExpr("*", "1 AS row", "2 AS root", "3 AS document")
    assert near_dedup.without_near_duplicates(clashing).columns == clashing.columns
    kept = near_dedup.without_near_duplicates(clashing).select(docs.columns)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 1, 2, 3, 4, 7, 8, 9, 10, 11]
    assert near_dedup.near_duplicate_classes(none).count() == 0


def test_similar_texts_meet_beside_the_centre_of_their_bucket(spark, monkeypatch):
    """Texts 1 and 2 are similar to each other, but not to text 0, the most connected one of their only bucket."""
    base = prose(30, 200).split()
    texts = [" ".join(base), *[" ".join(base[:180] + prose(31, 19).split() + [last]) for last in ("one", "two")], " ".join(base[:199] + ["three"])]
    texts[1:3] = [text.replace(" ".join(base[:20]), prose(32, 20)) for text in texts[1:3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    buckets = spark.createDataFrame([(0, 7, 3), (1, 7, 3), (2, 7, 3), (0, 8, 2), (3, 8, 2)], "doc_id long, band long, size long")
    monkeypatch.setattr(near_dedup, "_buckets", lambda texts, idf, rows: docs.join(buckets, "doc_id").selectExpr("xxhash64(text) AS node", "band", "size"))
    assert {(r.doc_id, r.class_id) for r in near_dedup.near_duplicate_classes(docs).collect()} == {(0, 0), (3, 0), (1, 1), (2, 1)}


def test_classes_of_a_large_group_equal_those_of_all_pairs(spark):
    """Hundreds of variants of one text, most pairs of which are just below the threshold, and pairs of their own beside them."""
    import random

    draw, base = random.Random(5), prose(40, 120).split()

    def varied(words: list[str], changes: int) -> list[str]:
        words = list(words)
        for place in draw.sample(range(len(words)), changes):
            words[place] = draw.choice(["one", "two", "three"])
        return words

    texts = [varied(base, draw.choice([1, 2, 3, 4, 5])) for _ in range(600)]
    for _ in range(40):
        own = varied(base, 8)
        texts += [own, varied(own, 1)]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    idf = near_dedup.Idf(docs)
    bags = [dict(zip(*[x.tolist() for x in bag])) for bag in near_dedup._bags(docs.select("text").toArrow()["text"].combine_chunks(), idf)]
    root = list(range(len(texts)))

    def top(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    links = []
    for a in range(len(bags)):
        for b in range(a):
            shared = sum(min(weight, bags[b].get(shingle, 0)) for shingle, weight in bags[a].items())
            if shared >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - shared):
                links.append((a, b))
                root[top(a)] = top(b)
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert all(top(a) == top(b) for a in found for b in (found[a],))
    assert sum(found[a] == found[b] for a, b in links) >= 0.999 * len(links)
    alone = [(a, b) for a, b in links if a >= 600]
    assert sum(found[a] == found[b] for a, b in alone) >= 0.9 * len(alone) > 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (1, 0)]
    found = dict(graph.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)}


def test_components_of_stars_take_no_further_step(spark):
    edges, steps = [(100, k) for k in range(101, 130)] + [(1, 0)], []
    found = graph.components(spark.createDataFrame(edges, "a long, b long"), lambda table: steps.append(table) or materialize(table))
    assert dict(found.collect()) == {1: 0} | {k: 100 for k in range(101, 130)}
    assert len(steps) == 1


def test_large_buckets_of_several_classes_are_refined_once(spark, monkeypatch):
    """However long the bands, all these texts share a bucket; only the last two are similar."""
    texts = [prose(50 + k, 100) for k in range(12)]
    texts.append(texts[-1] + " more")
    docs, rounds = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), []
    monkeypatch.setattr(near_dedup, "_buckets", lambda texts, idf, rows: rounds.append(rows) or docs.selectExpr("xxhash64(text) AS node", "7L AS band", "13L AS size"))
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()} == {k: min(k, 11) for k in range(13)}
    assert len(rounds) == 2


def test_masks_find_every_tolerated_overlap():
    from itertools import combinations

    for changed in combinations(range(decontamination.OVERLAP), decontamination.SUBSTITUTED):
        assert any(not {first + k for k in mask} & set(changed) for mask in decontamination.MASKS for first in range(decontamination.OVERLAP - mask[-1]))


def test_masks_find_short_items_with_replaced_words():
    from itertools import combinations

    for length in range(decontamination.SHORTEST, decontamination.OVERLAP):
        for changed in combinations(range(length), decontamination.SUBSTITUTED * length // decontamination.OVERLAP):
            assert any(not {first + k for k in mask} & set(changed) for mask in decontamination.MASKS for first in range(length - mask[-1]))


def test_benchmark_leaks(spark, docs, none):
    item = prose(9, 30).split()
    changed = [w if k % 6 else "other" for k, w in enumerate(item)]
    leaks = spark.createDataFrame([(50, prose(5, 50) + " " + " ".join(item[4:20]).upper() + ". " + prose(6, 30)), (51, " ".join(changed)), (52, " ".join(item[:9]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item)), (3, None), (4, "too short")], "item_id long, text string")
    both = docs.select("doc_id", "text").union(leaks)
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(both, items).collect()} == {(50, 1), (51, 1)}
    assert decontamination.without_contaminated(both, items).count() == both.count() - 2
    assert decontamination.contaminated_documents(none, items).count() == 0
    assert decontamination.contaminated_documents(both, items.limit(0)).count() == 0


def repeated_words(texts: list[list[str]]) -> set[tuple[int, int]]:
    """Text and place of every word in a run of 35 words that occurs elsewhere too."""
    places = {}
    for row, words in enumerate(texts):
        for k in range(len(words) - 34):
            places.setdefault(tuple(words[k : k + 35]), []).append((row, k))
    return {(row, k + j) for found in places.values() if len(found) > 1 for row, k in found for j in range(35)}


def test_repeated_passages_by_brute_force(docs, none):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()]
    removed = repeated_words([words for _, words in rows])
    expected = sorted((str(key), len(words), " ".join(w for k, w in enumerate(words) if (row, k) not in removed)) for row, (key, words) in enumerate(rows))
    assert sorted((str(r.doc_id), r.n_words, r.text) for r in substring_dedup.without_repeats(docs).collect()) == expected
    assert substring_dedup.without_repeats(none).count() == 0


def test_phrases_with_similar_hashes_stay(spark):
    """The last words are chosen so that 40 bits of the phrases' hashes agree."""
    rows = [(k, f"{prose(20, 34)} {word}") for k, word in enumerate(["w176711", "w2068310"])]
    assert [r.n_removed for r in substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [0, 0]


def test_edges_of_a_common_passage_spread_over_blocks(spark):
    passage = prose(21, 36)
    rows = [(k, f"{prose(2 * k + 100, 34)} {passage} {prose(2 * k + 101, 34)}") for k in range(8000)]
    texts = spark.createDataFrame(rows, "row_key long, text string")
    size, blocks = substring_dedup.PRINT_BYTES, {}
    for row in substring_dedup._phrases(texts, 35).collect():
        blocks.setdefault(row.anchor, set()).update(row.prints[k : k + size] for k in range(0, len(row.prints), size))
    assert max(map(len, blocks.values())) < 100_000
    kept = substring_dedup.without_repeats(texts.withColumnRenamed("row_key", "doc_id"))
    expected = Counter(row for row, _ in repeated_words([text.split() for _, text in rows]))
    assert {r.doc_id: r.n_removed for r in kept.collect()} == expected


# The pages, hosts and personal data below are made up for the tests.
PAGE = """<html><head><title>t</title></head><body class="has-sidebar"><header>Site name</header><div class="cookie-notice">We use cookies, accept them all now please.</div>
<div>Subscribe today</div><article class=post><h1>Title &amp; more</h1><p>First <b>bold</b>&nbsp;text<br>next.</p><aside>See also</aside><ul><li>one<li><a href=b>two</a></ul><p>End.
</article><section id="comments"><p>Nice post, I really liked it a lot, thanks!</p></section><footer>(c)</footer>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "plain &lt;text&gt;"), (1, "u", PAGE)], "page_id long, url string, html string")
    texts = sorted((r.page_id, r.text) for r in html_text.extracted(pages).collect())
    article = "Title & more\nFirst bold text next.\none\ntwo\nEnd."
    assert texts == [(1, article), (1, article), (2, ""), (3, ""), (4, "plain <text>")]
    assert html_text.extracted(pages.limit(0)).count() == 0


def test_short_blocks_and_unusual_names_stay_in_the_article(spark):
    """Pages of one site mark their article and hold an advert in a div; the others wrap each block of theirs."""
    marked = [(k, "u", f"<body><div class=ad>{prose(k, 9)}</div><article><h1>{prose(k, 4)}</h1><p>{prose(k + 1, 80)}<p>{prose(k + 2, 60)}</article><div>{prose(k, 5)}</div>") for k in range(60)]
    blocks = ["A headline", "By someone", prose(71, 90), "A short line", prose(72, 70), "The end."]
    wrapped = "".join(f"<div class='{name}'><div>{text}</div></div>" for name, text in zip(["title", "byline has-sidebar", "text", "related-work", "no-comments", "last"], blocks))
    pages = [(100, "u", f"<nav>Menu</nav><div>{wrapped}</div><footer>(c)</footer>"), (101, "u", f"<article class='post sidebar-none'>{wrapped}<div class='ad-box'>Buy</div></article><div class='comment-list'>{prose(73, 900)}</div>"),
             (102, "u", f"<article><header><h1>{blocks[0]}</h1></header><section id=related-work><p>{blocks[2]}</p></section></article>"), (103, "u", "<p>" + "<b>word</b> " * 60_000)]
    table = spark.createDataFrame(marked + pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extracted(table).collect()}
    assert found[100] == found[101] == "\n".join(blocks)
    assert found[102] == "\n".join([blocks[0], blocks[2]]) and found[103] == " ".join(["word"] * 60_000)
    assert all(found[k] == "\n".join([prose(k, 4), prose(k + 1, 80), prose(k + 2, 60)]) for k in range(60))


def test_the_region_is_that_of_all_sums():
    import random

    for seed in range(200):
        scores = [random.Random(seed).choice([-3, -1, 0.5, 2]) for _ in range(seed % 12)]
        first, last = html_text.best_region(scores)
        assert sum(scores[first:last]) == max([0, *(sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1))])


def test_url_verdicts(spark):
    link = '<a href="https://bad.example.net/x">x</a>'
    pages = [(1, "http://A.Example.com/en/1?q", None), (2, "http://www.example.com/en/", ""), (3, "http://a.com", None), (4, None, None), (5, "no scheme", "x"),
             (6, "http://bad.example.net/es/1", None), (7, "https://farm.org/a#b", link), (8, "http://good.org/en/", "<a href='/local'>")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(spark.createDataFrame(pages, "page_id long, url string, html string"), URL_RULES).collect()}
    assert found == {1: ("a.example.com", "/en/1", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"), 3: ("a.com", "", None, "allow"),
                     4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("bad.example.net", "/es/1", "net/es/", "block"), 7: ("farm.org", "/a", None, "block"), 8: ("good.org", "/en/", None, "allow")}


def test_distrust_does_not_thin_out_over_linking_hosts(spark):
    link = '<a href="https://{}/">x</a>'.format
    pages = [(0, "http://bad.net/es/1", None), *[(k, f"http://farm{k}.org/", link("bad.net")) for k in range(1, 9)],
             (9, "http://list.org/", link("bad.net") + "".join(link(f"site{k}.org") for k in range(9)))]
    found = url_filter.judged(spark.createDataFrame(pages, "page_id long, url string, html string"), URL_RULES).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(9))


def test_personal_data(spark, docs, none):
    text = "ñ a.b@c.de.f-g, 1.2.3.255 1.2.3.256 x 4111 1111 1111 1111 and +1 (017) 555-7713, 4111111111111112"
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(70, text), (71, "1 2 " * 9000), (72, "a.b" * 9000 + "@")], "doc_id long, text string"))
    found = {r.doc_id: r.s for r in pii.personal_data(rows).select("doc_id", pii.listed("checked").alias("s")).collect()}
    assert found.pop(70) == "email:2:14,ip:16:25,card:38:57,phone:62:79"
    assert not any(found.values())
    clashing = rows.selectExpr("doc_id", "text", "1 AS spans", "2 AS document", "3 AS _spans")
    assert pii.redacted(clashing).columns == clashing.columns
    cleaned = {r.doc_id: r.text for r in pii.redacted(clashing).collect()}
    assert cleaned[70] == "ñ [email], [ip] 1.2.3.256 x [card] and [phone], 4111111111111112" and cleaned[0] is None
    assert pii.personal_data(none).count() == 0


def test_all_certain_spans_are_examples(spark):
    """The order numbers are made up."""
    docs = spark.range(10_500).selectExpr("id AS doc_id", "concat('order ', 10000000 + id) AS text")
    table = pii.candidates(docs).select("doc_id", *pii.CHECKED, F.expr(pii._with_features("number")).alias("number"))
    made = pii.PER_FORMAT * len(pii.OTHER_FORMATS)
    assert pii._examples(table, "number").where("label = 0").agg(F.sum("n")).first()[0] == 10_500 + made


def test_all_labels_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "fitted", lambda labelled: labelled.count())
    table = spark.range(27_000).selectExpr("id AS doc_id", "array(double(id)) AS _statistics")
    labels = spark.range(27_000).selectExpr("id AS doc_id", "id % 2 AS quality")
    assert quality_classifier._learned(table, labels, "quality") == table.where(~quality_classifier.held_out()).count() > 20_000


def test_phone_numbers_without_a_plus_and_rare_secrets(spark):
    """Phone numbers, order numbers and keys are made up. Few of the candidates are secrets."""
    key = lambda k: hashlib.sha256(str(k).encode()).hexdigest()[:32]
    rows = [(k, f"{prose(k, 12)} call 0{k % 90 + 10} {5550000 + k} before 2024-0{k % 9 + 1}-1{k % 10}, order {10**10 + 7 * k}.") for k in range(200)]
    rows += [(k, f"{prose(k, 12)} commit {key(k)} and 1{k % 10}.0.{k % 7}.{k}.9, {k} 000 000 in all") for k in range(200, 800)] + [(k, f'{prose(k, 9)} token = "{key(k)}" end') for k in range(800, 830)]
    added = ("number", "secret")
    found = {r.doc_id: [text[s.start : s.stop] for s in r.spans if s.kind in added] for text, r in zip([t for _, t in rows], pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect())}
    assert sum(found[k] == [f"0{k % 90 + 10} {5550000 + k}"] for k in range(200)) >= 190
    assert sum(found[k] != [] for k in range(200, 800)) <= 6
    assert sum(found[k] == [key(k)] for k in range(800, 830)) >= 28


def test_quality_rules_count_like_plain_python(docs, none):
    found = {r.doc_id: r for r in quality_rules.checked(docs).collect()}
    for key, text in enumerate(odd_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 2000 else None
        row = found[key]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert repeated is None or row.n_repeat_words == len(repeated)
    assert quality_rules.checked(none).count() == 0


def test_quality_classifier_learns_from_labels(spark, docs, none):
    rows = [(k, prose(k, 80) if k % 2 else " ".join(w.upper() + "!!" for w in prose(k, 80).split())) for k in range(100, 500)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2, None) for k, _ in rows], "doc_id long, quality int, _statistics string")
    scores = quality_classifier.scored(texts, labels).where("held_out").collect()
    assert scores and all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores)
    clashing = docs.withColumn("_statistics", docs["key"])
    kept = quality_classifier.of_quality(clashing, labels.union(labels.selectExpr("doc_id", "1 - quality", "'x'").where("doc_id = 100")), 0.0)
    assert kept.columns == clashing.columns and kept.count() == docs.count()
    assert quality_classifier.scored(none, labels).count() == 0


def test_lattice_sums_over_all_cuts():
    model = lattice_lm.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    word = b" theme"
    value = lambda piece: (lambda at: np.exp(model.logs[at]) if at >= 0 else 0.0)(
        int(model.find(lattice_lm.mixed((lattice_lm.EXACT[np.frombuffer(piece, np.uint8)] * lattice_lm.Powers.upto(99)[0][: len(piece)]).sum(keepdims=True)))[0]))

    def total(rest: bytes) -> float:
        return 1.0 if not rest else sum(value(rest[:k]) * total(rest[k:]) for k in range(1, len(rest) + 1))

    lattice = lattice_lm.Lattice(np.frombuffer(word, np.uint8)[None, :], model)
    assert np.exp(lattice.total()[0]) == pytest.approx(total(word))


def test_likelihoods(docs, none):
    found = lattice_lm.scored(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    rows = found.collect()
    assert len(rows) == docs.count() and all(r.score < 0 and r.base_score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (0, 1, 2)} == {1} and {r.n_tokens for r in rows if r.doc_id == 4} == {121}
    assert lattice_lm.scored(none, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)).count() == 0


def test_bpe_matches_the_installed_tokenizer(docs, none):
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(rank_file()), special_tokens={})
    for row in bpe.encoded(docs, rank_file()).collect():
        text = prose(4, 60) if row.doc_id is None else odd_texts()[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert hashlib.sha256(row.decoded).digest() == hashlib.sha256(text.encode()).digest()
    assert bpe.encoded(none, rank_file()).count() == 0


def test_words_that_come_again_are_taken_apart_once(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    ranks = bpe.read_ranks(rank_file())
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, taken_apart = bpe.Codec(ranks), Counter()
    encode = codec.encode
    monkeypatch.setattr(codec, "encode", lambda words: taken_apart.update(words) or encode(words))
    often = [" zq" + letter * n for letter in "aeé" for n in (3, 4, 5)] + ["=-" * 300 + "=" * 301]
    for k in range(6):
        codec.forget()
        pieces = often + [f" xq{chr(97 + k)}{chr(97 + n)}vw.\n" for n in range(25)]
        found = codec.look_up(pieces).to_pylist()
        for piece, rows in zip(pieces, found):
            assert np.frombuffer(b"".join(codec.ids[row].as_py() for row in rows), "<u4").tolist() == encoding.encode_ordinary(piece)
            assert b"".join(codec.decoded[row].as_py() for row in rows) == piece.encode()
    assert len(taken_apart) > 150 and {taken_apart[word.encode()] for word in often} == {1}


def test_large_columns_of_text_take_little_memory():
    texts = pa.array([prose(k, 2000) for k in range(500)], pa.large_binary())
    batch = pa.RecordBatch.from_arrays([pa.array(range(500)), texts], ["doc_id", "text"])
    assert texts.nbytes > 3_000_000 and sum(len(part) for _, part in bpe._rounds(iter([batch]))) == 500
    assert all(part.nbytes <= 1_100_000 for _, part in bpe._rounds(iter([batch])))
    tracemalloc.start()
    n_words = sum(len(found.hashes) for found in hashed_words(texts))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_words == 500 * 2000 and most < 12_000_000


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    found = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    texts = [r.text for r in found.collect()]
    assert 100 < len(texts) == len(set(texts))


def test_pipeline_stages_on_odd_and_empty_tables(spark, docs, none, tmp_path):
    """Every stage keeps the columns, whatever their names, and runs without rows, labels or benchmark items."""
    import corpus_pipeline

    for folder, labels in (("some", [(k, k % 2, 0) for k in range(12)]), ("no", [])):
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / folder / "labels.parquet"))
        items = spark.createDataFrame([(1, prose(3, 30)), (2, None)], "item_id long, text string")
        items.limit(2 * bool(labels)).write.parquet(str(tmp_path / folder / "benchmark.parquet"))
        for table in (docs.selectExpr("*", "1 AS spans", "2 AS root", "3 AS document", "4 AS _statistics"), none):
            for name, stage in corpus_pipeline.STAGES:
                kept = stage(spark, table, str(tmp_path / folder))
                assert name == "tokens" or kept.columns == table.columns
                assert kept.count() <= table.count()
