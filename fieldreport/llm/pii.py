"""Personal data in texts: candidate spans, judged by boosted trees, in DataFrame functions only.

Generators propose spans with high recall: e-mail addresses, IP addresses, card numbers and phone
numbers by their format, and besides them loose numbers and key-like tokens. Spans that pass the
exact checks of their kind always count. For the others, gradient-boosted trees weigh their format
and the words before them. The trees learn from the corpus itself: secrets that a word introduces
and phone numbers that open with a plus are examples of personal data; other keys, and numbers in a
harmless format such as a date, are not. Typical formats of both sorts are added, for a corpus may
lack them. The trees never see the mark that tells the examples apart. A threshold per kind,
calibrated so that few examples of the second sort pass, selects what is added.

Defined results: a null text is empty and has no spans. Places count code points, the end exclusive.
Repeated rows each give a row. Columns other than doc_id and text are not read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreport.llm.trees import Path, paths, summed
from fieldreport.session import materialize

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


class Kind(NamedTuple):
    """A kind of span: its pattern, what a text must match to be searched, and the exact check.

    Possessive quantifiers and the conditions before a match keep a search linear and free of
    recursion in texts of any make; they change no match.
    """

    pattern: str
    sign: str
    check: str = "true"


DIGITS = "regexp_replace(s.value, '[^0-9]+', '')"
CHECKED = {
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": Kind(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", rf"s.value rlike r'^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$'"),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][0-9\x20-]{10}", f"length({DIGITS}) between 12 and 19 and luhn_check({DIGITS})"),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", f"length({DIGITS}) between 9 and 15"),
}
#: Candidates without an exact check of their own.
PROPOSED = {
    "secret": Kind(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+", "[0-9]"),
    "number": Kind(r"(?<![0-9A-Za-z])[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![A-Za-z])", r"[0-9][0-9\x20()./-]{5}"),
}
KINDS = [*CHECKED, *PROPOSED]

#: Characters before a span that serve as its context.
CONTEXT = 24
#: Share of counter-examples that may pass a threshold.
MAX_FALSE_SHARE = 0.01
TREES, DEPTH = 10, 3
#: What the trees see of a span s.
FEATURES = {
    "length": "length(s.value)", "digits": f"length({DIGITS})", "groups": "size(split(s.value, '[^0-9A-Za-z]+'))",
    "changes": "length(regexp_replace(s.value, '[0-9]+|[^0-9]+', 'x'))", "letters": "length(regexp_replace(s.value, '[^A-Za-z]+', ''))",
    "upper": "length(regexp_replace(s.value, '[^A-Z]+', ''))", "kinds_of_letters": "size(array_distinct(split(s.value, '')))",
    "longest": "length(regexp_extract(s.value, '([0-9]+)$', 1))", "dots": "length(regexp_replace(s.value, '[^.]+', ''))",
    "quoted": "int(s.before rlike r'[\"\\x27]$')", "blank_before": "int(s.before rlike r'(?:^|\\s)[+(]*$')",
    "word_before": "length(regexp_extract(s.before, r'(\\pL+)\\PL*$', 1))",
    "opens_with_0": "int(s.value like '0%')", "pairs": "size(regexp_extract_all(s.value, '(?<![0-9])[0-9]{2}(?![0-9])', 0))",
}
#: Words that introduce a secret. They only tell examples apart and are no feature.
INTRODUCED = r"(?i)(?:token|secret|key|password|passwd|pwd|auth)[a-z_]*[\"\x27]?\s*[:=]\s*[\"\x27]?$"
#: Numbers in one of these formats are dates, versions, amounts or ids.
HARMLESS = (r"(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?:[^0-9].*+)?+"
            r"|[0-9]++(?:\.[0-9]++)++|[1-9][0-9]{0,2}(?:[\x20.][0-9]{3})++|[0-9](?:[^0-9]++[0-9])++|[0-9]++")
#: Typical formats of phone numbers without a plus and of other numbers; # is any digit.
PHONE_FORMATS = ["0## #######", "0## ###-####", "0##) ###-####", "0###/######", "0# ## ## ## ##", "### ## ## ##", "##-###-####-###", "## ## ### ####", "###-###-####", "###) ###-####", "0### ### ###"]
OTHER_FORMATS = ["20##-##-##", "##.##.20##", "##/##/19##", "20##-##-## ##", "1 ### ###", "## ### ###", "2## ### ###", "#.##.###.#", "###.###.##.###", "# # # # # # #", "########", "###########", "################"]
#: Examples made of each format.
PER_FORMAT = 100

_SPANS = "array<struct<start:int,stop:int,value:string,before:string>>"


def found(kind: Kind) -> Column:
    """All leftmost matches in text, with their places and what stands before them."""
    gaps, matches = F.split("text", kind.pattern, -1), F.regexp_extract_all("text", F.lit(kind.pattern), 0)

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        stop = start + F.coalesce(F.length(part["value"]), F.lit(0))
        before = F.right(part["gap"], F.lit(CONTEXT))
        span = F.struct(start.alias("start"), stop.alias("stop"), part["value"].alias("value"), before.alias("before"))
        return F.struct(stop.alias("at"), F.when(part["value"].isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(span))).alias("spans"))

    parts = F.zip_with(gaps, matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.array().cast(_SPANS)
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen["spans"])
    return F.when(F.col("text").rlike(kind.sign), spans).otherwise(none)


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id and one array of spans per kind; spans of checked kinds have passed."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", *[found(kind).alias(name) for name, kind in (CHECKED | PROPOSED).items()])
    return docs.select("doc_id", *[F.expr(f"filter({name}, s -> {kind.check})").alias(name) for name, kind in (CHECKED | PROPOSED).items()])


class Judge(NamedTuple):
    """Boosted trees over FEATURES and the score that a span of a kind must exceed."""

    trees: list[list[Path]]
    threshold: float

    def keeps(self, span: str) -> str:
        return f"{summed(self.trees, [f'{span}.{name}' for name in FEATURES])} > {self.threshold!r}D"


def _with_features(name: str) -> str:
    harmless = f"s.value rlike r'^(?:{HARMLESS})$' AS harmless"
    return f"transform({name}, s -> struct(s.start, s.stop, s.before, {harmless}, {', '.join(f'{sql} AS {f}' for f, sql in FEATURES.items())}))"


def _of_formats(spark: SparkSession) -> DataFrame:
    """Examples of PHONE_FORMATS (label 1) and OTHER_FORMATS (0), with digits drawn by a hash."""
    formats = [(text, label) for label, texts in ((1.0, PHONE_FORMATS), (0.0, OTHER_FORMATS)) for text in texts]
    drawn = spark.createDataFrame(formats, "format string, label double").withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(PER_FORMAT))))
    value = "array_join(transform(split(format, ''), (c, i) -> if(c = '#', string(pmod(xxhash64(format, start, i), 10)), c)), '')"
    spans = drawn.selectExpr("label", "start", f"array(named_struct('start', start, 'stop', start, 'value', {value}, 'before', ' ')) AS spans")
    return spans.selectExpr("0L AS doc_id", f"explode({_with_features('spans')}) AS s", "label").select("doc_id", "s.*", "label")


def _examples(table: DataFrame, name: str) -> DataFrame:
    """All candidates of a kind that are (1) or are not (0) personal data for certain.

    Examples that look the same are one row, counted in n. Half of them, by a hash, are for fitting.
    """
    spans = table.select("doc_id", *CHECKED, F.explode(name).alias("s"))
    if name == "secret":
        label = F.col("s.before").rlike(INTRODUCED).cast("double")
    else:
        label = F.when(F.col("s.harmless"), 0.0).when(F.expr("exists(phone, b -> b.start < s.stop AND s.start < b.stop)"), 1.0)
    found = spans.select("doc_id", "s.*", label.alias("label")).where("label IS NOT NULL")
    found = found if name == "secret" else found.union(_of_formats(table.sparkSession))
    fitting = F.xxhash64("start", "doc_id", "label") % 2 == 0
    return found.groupBy(*FEATURES, "label", fitting.alias("fitting")).agg(F.count("*").alias("n")).sortWithinPartitions("label", *FEATURES)


def learned(table: DataFrame, name: str) -> Judge | None:
    """The judge of a proposed kind, or None where the corpus lacks examples of either sort."""
    data = VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(materialize(_examples(table, name)))
    # Either sort weighs the same, however rare it is.
    sorts = {r["label"]: r["n"] for r in data.where("fitting").groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(sorts) < 2:
        return None
    weight = F.col("n") * F.when(F.col("label") == 1, max(sorts.values()) / sorts[1.0]).otherwise(max(sorts.values()) / sorts[0.0])
    fitting = materialize(data.where("fitting").select("label", "features", weight.alias("weight")))
    trees = paths(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, weightCol="weight").fit(fitting).toDebugString)
    others = data.where("label = 0 AND NOT fitting").select(F.expr(summed(trees, [*FEATURES])).alias("score"), "n")
    highest = others.agg(F.percentile("score", 1 - MAX_FALSE_SHARE, F.col("n"))).first()[0]
    return Judge(trees, max(0.0, highest or 0.0))


def _ordered(names: list[str]) -> Column:
    """The spans of several kinds, by start and rank."""
    parts = [F.expr(f"transform({name}, s -> struct(s.start AS start, {KINDS.index(name)} AS rank, '{name}' AS kind, s.stop AS stop))") for name in names]
    return F.array_sort(F.concat(*parts))


def personal_data(docs: DataFrame) -> DataFrame:
    """Every document's personal data.

    Columns: doc_id; checked and spans, arrays of (start, rank, kind, stop) by start and rank, the
    place of the kind in KINDS. checked has the spans that pass an exact check, spans these and
    what the trees add; added spans overlap no others.
    """
    table = candidates(docs)
    table = materialize(table.select("doc_id", *CHECKED, *[F.expr(_with_features(name)).alias(name) for name in PROPOSED]))
    for name in PROPOSED:
        judge = learned(table, name)
        earlier = " OR ".join(f"exists({other}, b -> b.start < s.stop AND s.start < b.stop)" for other in KINDS[: KINDS.index(name)])
        table = table.withColumn(name, F.expr(f"filter({name}, s -> NOT ({earlier}) AND {judge.keeps('s') if judge else 'false'})"))

    return table.select("doc_id", _ordered([*CHECKED]).alias("checked"), _ordered(KINDS).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, with each span of personal data replaced by its kind in brackets."""
    found_in = personal_data(docs.select(F.xxhash64("text").alias("doc_id"), "text").where("text IS NOT NULL"))
    found_in = found_in.where(F.size("spans") > 0).groupBy("doc_id").agg(F.first("spans").alias("spans"))

    def put(seen: Column, s: Column) -> Column:
        start = F.greatest(s["start"], seen["at"])
        return F.when(s["stop"] <= seen["at"], seen).otherwise(F.struct(s["stop"].alias("at"), F.concat(
            seen["out"], F.substring("text", seen["at"] + 1, start - seen["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out")))

    text = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), put, lambda seen: F.concat(seen["out"], F.substring("text", seen["at"] + 1, F.length("text"))))
    rows = docs.select(F.struct("*").alias("document"), "text", F.xxhash64("text").alias("doc_id")).join(found_in, "doc_id", "left")
    return rows.select(F.col("document").withField("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(text)).alias("document")).select("document.*")
