"""Personal data in texts: exact formats, and more spans that boosted trees select.

Four formats are always found: e-mail addresses, IP addresses, payment card
numbers and phone numbers. On top of them, generators with a high recall propose
every span that could be an address, a number or a secret, and these may overlap.
Gradient-boosted trees score each span by its shape and by the text before it; a
span is added if it reaches a threshold that was set, for its kind, on spans kept
apart from learning. The trees learn from the spans of all texts: those that a strict
test proves (check digits, value ranges, known lengths of keys) against those that
fail it, and they don't see the test's result.

All work on texts is built-in SQL functions; the trees are scored as one SQL
expression, so no row leaves the executor's JVM. Learning shuffles only how many
spans share the same traits.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import load

#: The four formats in their order of rank. The quantifiers never give back what they
#: took and a match starts where its run of characters starts, so that a long run
#: costs no more than its length; the matches are those of the plain patterns.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Generators of further spans: anything with an @, any number with seven digits or
#: more, any long run of letters and digits.
PROPOSALS = {
    "address": r"(?<![^\s@])[^\s@]++@[^\s@]*+[^\s@.,;:!?*&%$#|]",
    "number": r"(?<![0-9])[0-9](?:[ ().-]{0,2}+[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
}
#: A kind's threshold is the lowest score above which this share of spans was right.
MIN_PRECISION = 0.95
_SHAPE = ("length", "digits", "letters", "capitals", "dots", "blanks", "symbols", "key_before", "quote_before", "plus_before")


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first: an array of (start, end, match).

    Positions count code points from 0; ``end`` is the first one after the match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(between.alias("gap"), found.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, add)["spans"]
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda x: F.coalesce(x.try_cast("int"), F.lit(0)))
    weighed = F.transform(each, lambda x, i: F.when(i % 2 == 0, x).otherwise(2 * x - F.when(x > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """The test that a match of a format must pass."""
    digits = _digits(value)
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda x: F.regexp_replace(x, "^0+(?=.)", ""))
        return F.forall(parts, lambda x: (F.length(x) <= 3) & (F.coalesce(x.try_cast("int"), F.lit(256)) <= 255))
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _proven(kind: str, value: Column) -> Column:
    """The strict test that the trees learn from."""
    if kind == "address":
        return F.regexp_like(value, F.lit(f"^{FORMATS['email']}$"))
    if kind == "number":
        digits = _digits(value)
        card = F.length(digits).between(14, 19) & _luhn(digits)
        phone = F.length(digits).between(10, 15) & F.regexp_like(value, F.lit(r"[ ().-]"))
        return card | phone
    return F.regexp_like(value, F.lit("^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64})$"))


def _level(number: Column) -> Column:
    """A count as the trees see it: exact up to 64, then in sixteen steps for each doubling."""
    return F.when(number <= 64, number).otherwise(F.floor(16 * F.log2(number)))


def _proposals(text: Column, kind: str) -> Column:
    """The spans that one generator proposes, with the traits that the trees see.

    Traits are whole numbers (shares in 32 parts), so that many spans have the same ones.
    """

    def described(span: Column) -> Column:
        value, size = span["value"], F.length(span["value"])
        before = F.substring(text, F.greatest(span["start"] - 7, F.lit(1)), F.least(span["start"], F.lit(8)))

        def count(characters: str) -> Column:
            return size - F.length(F.regexp_replace(value, characters, ""))

        def share(characters: str) -> Column:
            return F.floor(32 * count(characters) / size)

        numbers = (
            _level(size),
            share("[0-9]"),
            share("[A-Za-z]"),
            share("[A-Z]"),
            _level(count("[.]")),
            _level(count("[ ()-]")),
            _level(count("[^A-Za-z0-9 ().-]")),
            F.regexp_like(before, F.lit("[=:]")).cast("int"),
            F.regexp_like(before, F.lit("[\"'`]$")).cast("int"),
            F.regexp_like(before, F.lit("[+]")).cast("int"),
        )
        traits = [n.cast("double").alias(name) for n, name in zip(numbers, _SHAPE)]
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), value.alias("value"), *traits)

    return F.transform(matches(text, PROPOSALS[kind]), described)


def _tree(node, traits: list[Column]) -> Column:
    """One regression tree of a fitted model as an SQL expression."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = _tree(node.leftChild(), traits), _tree(node.rightChild(), traits)
    return F.when(traits[split.featureIndex()] <= float(split.threshold()), left).otherwise(right)


class SpanModel:
    """Boosted trees for each generator's spans, and the scores from which they are taken."""

    def __init__(self):
        self.trees: dict[str, list] = {}
        self.threshold: dict[str, int] = {}

    def score(self, kind: str, span: Column) -> Column:
        """The sum of the trees' votes in whole thousandths; from 0 on, personal data is more likely than not."""
        traits = [span[name] for name in _SHAPE]
        votes = [F.lit(weight) * _tree(root, traits) for weight, root in self.trees[kind]]
        return F.floor(1000 * reduce(Column.__add__, votes))


def train(docs: DataFrame) -> SpanModel:
    """Fit the trees on the spans of all documents.

    Spans with the same traits are counted and weigh as many. Four fifths of the
    distinct values teach the trees, one fifth sets the thresholds. A kind with under
    20 right or under 20 wrong spans to learn from adds nothing.
    """
    spans = [
        docs.select(F.explode(_proposals(F.col("text"), kind)).alias("x"))
        .select("x.*")
        .withColumn("label", _proven(kind, F.col("value")).cast("double"))
        .select(F.lit(kind).alias("kind"), "label", (F.pmod(F.xxhash64("value"), F.lit(5)) == 0).alias("judge"), *_SHAPE)
        for kind in PROPOSALS
    ]
    rows = reduce(DataFrame.unionByName, spans).groupBy("kind", "label", "judge", *_SHAPE).agg(F.count("*").cast("double").alias("spans"))
    rows = rows.persist()
    sizes = rows.groupBy("kind", "judge", "label").agg(F.sum("spans").alias("spans"), F.count("*").alias("rows")).toPandas()
    model = SpanModel()
    for kind, size in sizes.groupby("kind"):
        teach = size[~size.judge]
        if len(teach) < 2 or teach.spans.min() < 20 or not size.judge.any():
            continue
        own = rows.where(F.col("kind") == kind)
        frame = VectorAssembler(inputCols=list(_SHAPE), outputCol="features").transform(own.where("NOT judge"))
        # Spark looks for split points in as many rows as the square of the bins: here in all.
        bins = max(128, math.isqrt(int(teach.rows.sum())) + 1)
        trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=1, maxBins=bins, weightCol="spans")
        fitted = trees.fit(frame.select("label", "features", "spans"))
        roots = [t._call_java("rootNode") for t in fitted.trees]
        model.trees[kind] = list(zip(map(float, fitted.treeWeights), roots))
        # One row for each score, of which there are some ten thousand at most.
        scored = own.where("judge").groupBy(model.score(kind, F.struct(*_SHAPE)).alias("score"))
        scored = scored.agg(F.sum("spans").alias("spans"), F.sum(F.col("spans") * F.col("label")).alias("right")).toPandas()
        scored = scored.sort_values("score", ascending=False)
        good = scored.score[scored.right.cumsum() >= MIN_PRECISION * scored.spans.cumsum()]
        if good.empty:
            del model.trees[kind]
        else:
            model.threshold[kind] = int(good.min())
    rows.unpersist()
    return model


def find_spans(text: Column, model: SpanModel) -> Column:
    """All personal data of a text: an array of (start, rank, end, kind), sorted by start and rank.

    The four formats come with ranks 0 to 3 and their own names. Spans that the
    trees add follow them and never overlap them; among themselves they may.
    """
    text = F.coalesce(text, F.lit(""))

    def named(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    def exact(rank: int, kind: str) -> Column:
        return named(F.filter(matches(text, FORMATS[kind]), lambda s: _valid(kind, s["value"])), rank, kind)

    def added(rank: int, kind: str, base: Column) -> Column:
        def chosen(span: Column) -> Column:
            taken = F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
            return (model.score(kind, span) >= model.threshold[kind]) & ~taken

        return named(F.filter(_proposals(text, kind), chosen), rank, kind)

    def all_spans(base: Column) -> Column:
        more = (added(rank, kind, base) for rank, kind in enumerate(PROPOSALS, len(FORMATS)) if kind in model.trees)
        return F.array_sort(F.concat(base, *more))

    # A one-element array binds the base spans to a name, so that they are found once.
    base = F.concat(*(exact(rank, kind) for rank, kind in enumerate(FORMATS)))
    return F.transform(F.array(base), all_spans)[0]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans by the first one's kind."""

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def redacted(text: Column, model: SpanModel) -> Column:
    """A text column without the personal data that ``find_spans`` finds; null stays null."""
    return F.transform(F.array(find_spans(text, model)), lambda spans: redact(text, spans))[0]


def personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Each document's personal data: counts of the four formats, and all spans.

    Columns: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``
    (a digest of the four formats' spans), ``spans`` (all spans as kind:start:end).
    A null text counts as empty; null or repeated ids are returned as they are.
    """
    model = model or train(docs)
    rows = docs.select("doc_id", find_spans(F.col("text"), model).alias("found"))
    base = F.filter("found", lambda s: s["rank"] < len(FORMATS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(count, FORMATS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(load(spark, folder, "documents"))
