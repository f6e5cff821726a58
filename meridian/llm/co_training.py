"""Document quality by two classifiers that teach each other.

One classifier reads a document's text, the other only what is recorded about
it (source, language, length).  Few documents are labelled.  In each round
either classifier labels the documents that it is sure of, for the other to
learn from as well.  At the end, both opinions are weighed on labelled
documents that neither has learnt from, which gives a calibrated probability.

Texts are read once, into the short list of features that the labelled
documents show to be common enough to learn from; the rounds work on that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import text_arrays as ta
from meridian.llm.frames import add_columns, written
from meridian.sources.tables import load


@dataclass(frozen=True)
class CoTraining:
    """The classifiers learn from ``labelled`` labelled documents at most, a fifth of which only serves to weigh them, and
    from words that a ``common`` part of these has.  In each of ``rounds`` rounds either passes on the ``taught``
    documents of each class that it is surest of, if it is right about such documents with a chance of ``sure``."""

    labelled: int = 10_000
    common: float = 0.005
    rounds: int = 2
    taught: int = 2_000
    sure: float = 0.97


_MARKS = {name: ta.byte_table(marks) for name, marks in {"symbol": "#*$%&|<>_={}\\^~", "mark": ".,;:!?", "digit": "0123456789", "capital": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}.items()}
_EDGE = ta.byte_table("".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()))


def _traits(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what a text consists of, and the text of each: its words without punctuation, and grades of its form."""
    words, n = ta.words(texts), len(texts)
    size = np.maximum(np.bincount(words.text, minlength=n), 1)
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3):
        start += (start < end) & _EDGE[texts.data[np.minimum(start, len(texts.data) - 1)]] if len(start) else 0
        end -= (start < end) & _EDGE[texts.data[np.maximum(end - 1, 0)]] if len(end) else 0
    hashes = ta.span_hashes(texts.lowered(), ta.Spans(start, end, words.text))
    echo = np.zeros(len(words), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    shares = [texts.per_text(table[texts.data]) / size for table in _MARKS.values()] + [np.bincount(words.text[echo], minlength=n) / size]
    grades = [ta.mix(np.minimum(8 * share, 40).astype(np.uint64) + np.uint64(1000 * k)) for k, share in enumerate(shares, 1)]
    return np.concatenate([hashes, *grades]), np.concatenate([words.text, *[np.arange(n)] * len(grades)])


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """The distinct numbers of each text, as lists."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[new], np.arange(n + 1)), pa.int32()), pa.array(hashes[new].astype(np.int64)))


def _known_traits(vocabulary: np.ndarray | None):
    """The text's traits as hashes, or as places in a sorted vocabulary, without those that it lacks."""
    def work(texts: ta.Texts) -> dict[str, object]:
        hashes, owner = _traits(texts)
        if vocabulary is not None:
            at = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
            found = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
            hashes, owner = at[found], owner[found]
        return {"text_view": _distinct(hashes, owner, len(texts))}
    return work


def _lists(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and how many each row has."""
    return column.combine_chunks().flatten().to_numpy() if isinstance(column, pa.ChunkedArray) else column.flatten().to_numpy(), pc.list_value_length(column).to_numpy()


def fit(traits: np.ndarray, sizes: np.ndarray, good: np.ndarray, n_traits: int, passes: int = 12, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on the traits that a row has, and the constant at the end (AdaGrad, small batches)."""
    weights, steps = np.zeros(n_traits + 1), np.full(n_traits + 1, 1e-6)
    bounds, draw = np.append(0, np.cumsum(sizes)), np.random.default_rng(0)
    for _ in range(max(passes, 100_000 // len(good))):
        for rows in np.array_split(draw.permutation(len(good)), max(1, len(good) // 128)):
            own = np.repeat(np.arange(len(rows)), sizes[rows])
            ids = traits[np.repeat(bounds[rows] - np.append(0, np.cumsum(sizes[rows]))[:-1], sizes[rows]) + np.arange(len(own))]
            error = _chance(np.bincount(own, weights[ids], len(rows)) + weights[-1]) - good[rows]
            slope = np.append(np.bincount(ids, error[own], n_traits), error.sum()) / len(rows) + penalty * weights
            steps += slope ** 2
            weights -= 0.2 * slope / np.sqrt(steps)
    return weights


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    traits, sizes = _lists(column)
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[traits], len(sizes)) + weights[-1]


def weigh(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of several scores, and a constant, that make them one calibrated log odds (Newton's method)."""
    x = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = _chance(x @ weights)
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + 1e-2 * np.eye(len(weights)), x.T @ (p - good) + 1e-2 * weights)
    return weights


def _surest(models: dict[str, np.ndarray], scales: dict[str, np.ndarray], settings: CoTraining):
    """Of a task's documents, those that either classifier is surest of, for each class."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[str, float], pa.Table] = {}
        for batch in batches:
            for teacher, weights in models.items():
                slope, constant = scales[teacher]
                chance = _chance(slope * _scores(batch.column(teacher), weights) + constant)
                for label, sure in ((1.0, chance), (0.0, 1 - chance)):
                    rows = np.flatnonzero(sure >= settings.sure)
                    new = pa.Table.from_arrays([pa.array([teacher] * len(rows), pa.string()), pa.array(np.full(len(rows), label)), pa.array(sure[rows]),
                                                *(batch.column(c).take(pa.array(rows)) for c in ("tie", "text_view", "page_view"))],
                                               names=["teacher", "label", "sure", "tie", "text_view", "page_view"])
                    merged = pa.concat_tables([best[teacher, label], new]) if (teacher, label) in best else new
                    best[teacher, label] = merged.take(pc.select_k_unstable(merged, settings.taught, [("sure", "descending"), ("tie", "ascending")])) if len(merged) > settings.taught else merged
        for table in best.values():
            yield from table.combine_chunks().to_batches()
    return work


def _best(sure: DataFrame, n: int) -> pa.Table:
    """The ``n`` surest rows in order, ties by ``tie``.

    Only these two numbers are sorted over all rows; features are fetched for the chosen rows alone.
    """
    key, columns = F.struct((-F.col("sure")).alias("unsure"), F.col("tie")), ["label", "text_view", "page_view", "sure", "tie"]
    last = sure.select(key.alias("key")).orderBy("key").limit(n).agg(F.max("key")).first()[0]
    if last is None:
        return sure.select(*columns).limit(0).toArrow().select(columns[:3])
    edge = F.struct(F.lit(last["unsure"]).alias("unsure"), F.lit(last["tie"]).alias("tie"))
    above = sure.filter(key < edge).select(*columns).toArrow()  # fewer than n
    rest = sure.filter(key == edge).select(*columns).limit(n - len(above)).toArrow()
    return pa.concat_tables([above, rest]).sort_by([("sure", "descending"), ("tie", "ascending")]).select(columns[:3])


def score_quality(docs: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()) -> DataFrame:
    """``(doc_id, text_score, page_score, quality, kept)`` for every document.

    ``labels`` has ``doc_id`` and ``good`` (true or false; rows with null or an
    unknown id are ignored, and of several for one id one counts).  Scores are
    log odds, ``quality`` is a probability and ``kept`` says whether it is one
    half or more.  Null values count as empty.  Unless labels of both classes
    exist, nothing can be learnt: the scores are null and everything is kept.
    Rows with equal ids share their label, and each is returned.
    """
    chosen = (docs.select("doc_id").join(labels.filter("good is not null"), "doc_id").groupBy("doc_id").agg(F.min(F.col("good").cast("double")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.labelled))
    chosen = F.broadcast(written(chosen, "chosen-labels"))  # settings.labelled rows at most

    length = F.floor(2 * F.log2(F.length(F.coalesce("text", F.lit(""))) + F.lit(1.0)))
    recorded = [F.concat_ws("=", F.lit(name), F.coalesce(value.cast("string"), F.lit(""))) for name, value in
                [*((c, F.col(c)) for c in ("source", "lang") if c in docs.columns), ("length", length)]]
    rows = docs.select("doc_id", "text", F.array(*recorded).alias("recorded"))
    sample = add_columns(rows.join(chosen, "doc_id"), "text_view array<long>", _known_traits(None), keep=["label", "recorded"]).toArrow()
    label = sample.column("label").to_numpy()
    if len(set(label)) < 2:
        return docs.select("doc_id", *[F.lit(None).cast("double").alias(c) for c in ("text_score", "page_score", "quality")], F.lit(True).alias("kept"))
    hashes, times = np.unique(_lists(sample.column("text_view"))[0].view(np.uint64), return_counts=True)
    vocabulary = hashes[times >= max(3, settings.common * len(sample))]
    values = sorted(set(sample.column("recorded").combine_chunks().flatten().to_pylist()))

    place = F.transform("recorded", lambda v: F.array_position(F.array(*map(F.lit, values)), v) - 1)
    read = rows.withColumn("page_view", F.filter(place, lambda k: k >= 0)).withColumn("tie", F.xxhash64("doc_id")).drop("recorded")
    views = written(add_columns(read, "text_view array<long>", _known_traits(vocabulary), keep=["doc_id", "tie", "page_view"]), "document-views")

    own = views.join(chosen, "doc_id").select("label", "tie", "text_view", "page_view").toArrow().sort_by("tie")
    held = np.arange(len(own)) % 5 == 0
    if len(set(label := own.column("label").to_numpy())) < 2 or len(set(label[held])) < 2 or len(set(label[~held])) < 2:
        held = np.ones(len(own), bool)  # too few labels to set some aside
    known, judged = own.filter(pa.array(~held if not held.all() else held)), own.filter(pa.array(held))
    truth, sizes = judged.column("label").to_numpy(), {"text_view": len(vocabulary), "page_view": len(values)}

    def learn(view: str, lessons: pa.Table) -> np.ndarray:
        return fit(*_lists(lessons.column(view)), lessons.column("label").to_numpy(), sizes[view])

    models = {view: learn(view, known) for view in sizes}
    unlabelled = views.join(chosen.select("doc_id"), "doc_id", "left_anti")
    for _ in range(settings.rounds):
        scales = {view: weigh(_scores(judged.column(view).combine_chunks(), weights)[:, None], truth) for view, weights in models.items()}
        columns = "teacher string, label double, sure double, tie long, text_view array<long>, page_view array<long>"
        sure = written(unlabelled.select("tie", "text_view", "page_view").mapInArrow(_surest(models, scales, settings), columns), "sure-documents")
        for teacher, pupil in (("text_view", "page_view"), ("page_view", "text_view")):
            lessons = [known.select(["label", "text_view", "page_view"])]
            for value in (0.0, 1.0):
                taught = _best(sure.filter((F.col("teacher") == teacher) & (F.col("label") == value)), settings.taught)
                lessons.append(taught.cast(lessons[0].schema))
            models[pupil] = learn(pupil, pa.concat_tables(lessons))

    scores = lambda rows: np.column_stack([_scores(rows.column(view), models[view]) for view in ("text_view", "page_view")])
    final = weigh(scores(judged.combine_chunks().to_batches()[0]), truth)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = scores(batch)
            quality = _chance(both @ final[:-1] + final[-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (both[:, 0], both[:, 1], quality, quality >= 0.5))],
                                             names=["doc_id", "text_score", "page_score", "quality", "kept"])

    return views.select("doc_id", "text_view", "page_view").mapInArrow(
        judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_score double, page_score double, quality double, kept boolean")


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``; a good document is one labelled as of high quality and not as toxic."""
    labels = load(spark, folder, "labels").select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    return score_quality(load(spark, folder, "documents"), labels)
