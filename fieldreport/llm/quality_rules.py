"""Quality rules by distribution divergence, in DataFrame functions only.

The share of character classes and of the most common words of a document are compared with those
of all documents of its language by the Jensen-Shannon distance (0: equal, 1: disjoint). Symbol
noise, upper-case shouting, tables and word lists lie far from running text. Short texts are not
compared, as their shares say little. Plain counts of repetition are returned beside it.

Defined results: words are runs of anything but the six ASCII white-space characters. A null text
has none. Documents without a language, or of one with few words, are compared with all documents.
Repeated rows each give a row. Columns other than doc_id, text and lang are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldreport.session import materialize

#: Texts of fewer words always fail.
MIN_WORDS = 50
#: Texts of fewer words are not compared with their language's common words.
MIN_WORDS_FOR_COMMON = 100
#: Most share of words in repeated three-word windows.
MAX_REPEATED_SHARE = 0.5
MAX_CLASS_DISTANCE, MAX_COMMON_DISTANCE = 0.22, 0.27
COMMON_WORDS = 12
#: Languages with a smaller share of all words have no reference of their own, so there are at most 1000.
MIN_LANGUAGE_SHARE = 0.001
#: What the sketch of frequent words keeps; a word with more than a thousandth of the words is never missed.
TRACKED_WORDS = 10_000

SYMBOLS = "#*$%&|<>"
#: Patterns of what is not in a class of characters; letters in lower case and all else are the rest.
CLASSES = {"upper": "[^A-Z]+", "digits": "[^0-9]+", "marks": "[^.,;:!?]+", "symbols": f"[^{SYMBOLS}]+"}


def _count(pattern: str) -> Column:
    return F.length(F.regexp_replace("text", pattern, ""))


def _window_keys(words: Column, n_words: Column) -> tuple[Column, Column]:
    """Sorted hashes of all three-word windows, and the mask of their lowest bits.

    These bits hold the window's place, so that sorting brings equal windows together.
    """
    low = F.expr("shiftleft(1L, length(bin(n_words))) - 1")
    keys = F.transform(F.sequence(F.lit(0), n_words.cast("int") - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
    keys = F.sort_array(F.when(n_words >= 3, keys).otherwise(F.array().cast("array<bigint>")))
    return keys, low


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the words as an array, and plain counts of every document."""
    docs = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+", -1), ""))
    docs = docs.withColumn("n_words", F.size("words").cast("long")).withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("lines", lines).withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    for name, pattern in CLASSES.items():
        docs = docs.withColumn(name, _count(pattern).cast("long"))
    keys, low = _window_keys(F.col("words"), F.col("n_words"))
    docs = docs.withColumn("low", low).withColumn("keys", keys)
    twice = F.filter("keys", lambda key, i: F.coalesce(key.bitwiseXOR(F.get("keys", i - 1)).between(0, F.col("low")), F.lit(False))
                     | F.coalesce(key.bitwiseXOR(F.get("keys", i + 1)).between(0, F.col("low")), F.lit(False)))
    places = F.flatten(F.transform(twice, lambda key: F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda k: (key.bitwiseAND(F.col("low")) + k).cast("int"))))
    docs = docs.withColumn("n_repeat_words", F.size(F.array_distinct(places)).cast("long"))
    return docs.select("doc_id", "lang", "words", "n_words", "word_chars", F.col("symbols").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
                       F.array(*CLASSES, F.col("word_chars") - sum(F.col(c) for c in CLASSES)).alias("classes"))


def references(docs: DataFrame) -> DataFrame:
    """Per language, and for all documents together (lang null), the shares of character classes and common words.

    Columns: lang, class_shares, common (words) and common_shares.
    """
    texts = docs.where("text IS NOT NULL").select("lang", "text")
    classes = texts.select("lang", *[_count(p).alias(c) for c, p in CLASSES.items()], _count(r"[\x20\x09-\x0D]+").alias("word_chars"))
    classes = classes.rollup("lang").agg(*[F.sum(c).alias(c) for c in [*CLASSES, "word_chars"]], F.grouping("lang").alias("whole")).where("whole = 1 OR lang IS NOT NULL")
    rest = F.col("word_chars") - sum(F.col(c) for c in CLASSES)
    classes = classes.select("lang", F.transform(F.array(*CLASSES, rest), lambda n: n / F.greatest("word_chars", F.lit(1))).alias("class_shares"))
    words = texts.select("lang", F.explode(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+", -1), "")).alias("word"))
    # The sketch holds TRACKED_WORDS words per language and task, however many there are.
    common = words.groupBy("lang").agg(F.count("*").alias("n"), F.expr(f"approx_top_k(word, {5 * COMMON_WORDS}, {TRACKED_WORDS})").alias("top"))
    common = materialize(common.select("lang", "n", F.posexplode("top").alias("rank", "word")).select("lang", "n", "rank", "word.item", F.col("word.count").alias("count")))
    whole = common.groupBy("item").agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "item").limit(COMMON_WORDS)
    total = common.select("lang", "n").distinct().agg(F.sum("n")).first()[0] or 0
    common = common.where((F.col("n") >= MIN_LANGUAGE_SHARE * total) & F.col("lang").isNotNull() & (F.col("rank") < COMMON_WORDS)).select("lang", "n", "item", "count")
    common = common.union(whole.select(F.lit(None).cast("string"), F.lit(total), "item", "count"))
    common = common.groupBy("lang").agg(F.collect_list(F.struct("item", F.col("count") / F.col("n"))).alias("top"))
    common = common.select("lang", F.col("top.item").alias("common"), F.transform("top", lambda word: word["col2"]).alias("common_shares"))
    return materialize(classes.join(common.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l"))).drop("l"))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, from 0 to 1."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _with_rest(shares: Column) -> Column:
    return F.concat(shares, F.array(F.greatest(1 - F.aggregate(shares, F.lit(0.0), lambda s, x: s + x), F.lit(0.0))))


def checked(docs: DataFrame) -> DataFrame:
    """The counts of every document, its distances from its language, base_failed and kept."""
    known = references(docs)
    whole = known.where("lang IS NULL").first() or {"class_shares": [1.0] * (len(CLASSES) + 1), "common": [], "common_shares": []}
    own = known.where("lang IS NOT NULL").withColumnRenamed("lang", "known_lang")
    found = measured(docs).join(F.broadcast(own), F.col("lang") == F.col("known_lang"), "left")
    for name, kind in (("class_shares", "double"), ("common", "string"), ("common_shares", "double")):
        found = found.withColumn(name, F.coalesce(name, F.array(*map(F.lit, whole[name])).cast(f"array<{kind}>")))
    shares = F.transform("classes", lambda n: n / F.greatest("word_chars", F.lit(1)))
    found = found.withColumn("class_distance", divergence(shares, F.col("class_shares")))
    shares = F.transform("common", lambda word: (F.col("n_words") - F.size(F.array_remove("words", word))) / F.greatest("n_words", F.lit(1)))
    found = found.withColumn("common_distance", F.when(F.col("n_words") >= MIN_WORDS_FOR_COMMON, divergence(_with_rest(shares), _with_rest(F.col("common_shares")))))
    found = found.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")))
    far = (F.col("class_distance") > MAX_CLASS_DISTANCE) | F.coalesce(F.col("common_distance") > MAX_COMMON_DISTANCE, F.lit(False))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"), "class_distance", "common_distance")
