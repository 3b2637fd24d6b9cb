"""A quality score for texts, learnt from trusted good texts and unlabelled ones.

Web text has no list of its bad texts, so the model is fitted by
positive-unlabelled learning: it minimises the non-negative unbiased risk of
Kiryo et al. (2017), which takes the bad texts' share of the loss from the
unlabelled texts, less what good texts contribute to it by their estimated share
(the class prior). The model adds up one weight per binned trait of the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import load
from tidemark.llm.words import WHITE_SPACE, Runs, blocks, span_hashes, word_hashes, word_spans

#: The fit uses at most so many good and so many unlabelled texts, chosen by a hash of their ids.
SAMPLE_TEXTS = 15_000
MIN_SCORE = 0.3
#: The class prior is taken a little below its estimate: one that is too high hides bad texts.
PRIOR_MARGIN = 0.95
_BINS = 16
_STEPS = 500
_RATE = 0.05
_DECAY = 1e-5
_LINE_ENDS = np.arange(256) == 10


def _classes() -> np.ndarray:
    """For each byte, which of the counted kinds it belongs to."""
    kinds = [b"#*$%&|<>", b"!?", b".,;:", b"()[]{}\"'=/\\_~^@+-", b"0123456789", bytes(range(65, 91)), b"\n", b"|"]
    return np.stack([np.isin(np.arange(256), list(k)) for k in kinds])


_KINDS = _classes()


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _distinct(runs: Runs) -> np.ndarray:
    return np.array([len(np.unique(runs.values[a:b])) for a, b in zip(runs.bounds[:-1], runs.bounds[1:])])


def traits(texts: Runs) -> np.ndarray:
    """A row of numbers for each text; none depends on the language or on where it came from."""
    size = np.maximum(np.diff(texts.bounds), 1)
    words = word_hashes(texts, WHITE_SPACE)
    n = np.maximum(np.diff(words.bounds), 1)
    owner = np.repeat(np.arange(len(n)), np.diff(words.bounds))
    columns = [np.log1p(np.diff(words.bounds)), np.diff(texts.bounds) / n]
    columns += [_sums(kind[texts.values], texts.bounds) / size for kind in _KINDS]
    for back in (1, 2):
        same = np.zeros(len(words.values), bool)
        same[back:] = (words.values[back:] == words.values[:-back]) & (owner[back:] == owner[:-back])
        columns.append(_sums(same, words.bounds) / n)
    starts, ends, bounds = word_spans(texts, _LINE_ENDS)
    lines = Runs(span_hashes(texts.values, starts, ends), bounds)
    columns.append(1 - _distinct(lines) / np.maximum(np.diff(bounds), 1))
    columns.append(_distinct(words) / n**0.8)
    return np.stack(columns, axis=1)


class QualityModel(NamedTuple):
    """Bin edges (traits x bins - 1), and a weight for each trait's bins."""

    edges: np.ndarray
    weights: np.ndarray
    offset: float

    def places(self, rows: np.ndarray) -> np.ndarray:
        """For each text and trait, the place of its weight."""
        found = [np.searchsorted(e, x, "right") for e, x in zip(self.edges, rows.T)]
        found = np.stack(found, axis=1) if found else np.zeros((len(rows), 0), np.int64)
        return found + np.arange(len(self.edges)) * _BINS

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[self.places(rows)].sum(axis=1) + self.offset)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Fit by gradient steps (Adam) on the non-negative risk with logistic loss."""
    both = np.concatenate([good, unlabelled])
    edges = np.quantile(both, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0).T
    # Rare extremes get bins of their own: quantiles alone would put them with normal texts.
    edges[:, -3:] = np.quantile(both, [0.95, 0.98, 0.995], axis=0).T
    edges.sort(axis=1)
    weights = np.zeros(edges.size // (_BINS - 1) * _BINS)
    model = QualityModel(edges, weights, 0.0)
    p, u = model.places(good), model.places(unlabelled)
    state = np.append(weights, np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(state), np.zeros_like(state)

    def slopes(places: np.ndarray, by_row: np.ndarray) -> np.ndarray:
        by_weight = np.bincount(places.ravel(), np.repeat(by_row, places.shape[1]), len(weights))
        return np.append(by_weight, by_row.sum()) / len(places)

    for step in range(1, _STEPS + 1):
        g_p, g_u = (state[x].sum(axis=1) + state[-1] for x in (p, u))
        bad_risk = np.logaddexp(0, g_u).mean() - prior * np.logaddexp(0, g_p).mean()
        s_p, s_u = 1 / (1 + np.exp(-g_p)), 1 / (1 + np.exp(-g_u))
        bad_slope = slopes(u, s_u) - prior * slopes(p, s_p)
        slope = prior * slopes(p, s_p - 1) + bad_slope if bad_risk >= 0 else -bad_slope
        slope[:-1] += _DECAY * state[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        state -= _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(edges, state[:-1], float(state[-1]))


def score(text: Column, model: QualityModel) -> Column:
    """The score of a text column, 0 to 1; null texts are scored as empty ones."""

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        parts = [model.scores(traits(texts)) for _, texts in blocks(column)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return scores(text)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is set aside for tests: a fifth of all ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the good texts among ``labels`` and on unlabelled ones of ``docs``, without those held out.

    At most SAMPLE_TEXTS of each are used. The class prior is the share of good
    texts among all labels that aren't held out, times PRIOR_MARGIN and kept between
    0.05 and 0.95.
    Labels that are null, or of documents that are missing, don't count. Without a good
    and an unlabelled text to learn from, as in an empty table, every text scores 0.5.
    """
    known = labels.select("doc_id", "quality").dropna().filter(~held_out())
    prior = known.agg(F.avg("quality")).first()[0]
    by_hash = F.xxhash64("doc_id")

    def chosen(ids: DataFrame, good: int) -> DataFrame:
        return ids.orderBy(by_hash).limit(SAMPLE_TEXTS).withColumn("good", F.lit(good))

    ids = chosen(known.filter("quality = 1").select("doc_id").distinct(), 1).unionByName(
        chosen(docs.select("doc_id").filter("doc_id IS NOT NULL").filter(~held_out()), 0)
    )
    as_list = F.arrow_udf(_trait_lists, "array<double>")
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("good", as_list("text").alias("traits"))
    rows = sample.toPandas()
    found = [np.array(rows.traits[rows.good == k].tolist()) for k in (1, 0)]
    if not all(map(len, found)):
        return QualityModel(np.zeros((0, _BINS - 1)), np.zeros(0), 0.0)
    return fit(*found, min(max(PRIOR_MARGIN * prior, 0.05), 0.95))


def _trait_lists(column: pa.Array) -> pa.Array:
    rows = np.concatenate([traits(texts) for _, texts in blocks(column)] or [np.zeros((0, 1))])
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out from learning."""
    docs = load(spark, folder, "documents")
    model = train(docs, load(spark, folder, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= MIN_SCORE).cast("int")
    )
