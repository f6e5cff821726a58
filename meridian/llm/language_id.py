"""Language of web pages from all the evidence that a page offers.

The text speaks through the likelihood of its letter triples, the markup
through the language that it declares, the address through its suffix, and the
host through the languages of its other pages.  Each is a factor in Bayes'
rule.  What declared languages and suffixes are worth is learnt from the pages
themselves, and a host with few pages leans on its parent domain, and that on
all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import text_arrays as ta
from meridian.llm.frames import written
from meridian.sources.tables import load

#: Triples of bytes are counted in this many buckets, which bounds the model's size.
BUCKETS = 1 << 16
#: Triples follow from one another, so a long text counts as this many independent ones at most.
EVIDENCE = 60
#: Pages that a prior from the next higher level is worth, and smoothing of what is learnt about declarations.
PRIOR_PAGES, SMOOTHING = 5.0, 1.0

_TAG = re.compile(r"(?i)<(?:(script|style|nav|aside|footer|head)\b|(!--))?")
#: What ends an element whose content isn't read, a comment, and any other tag.
_END = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "nav", "aside", "footer", "head")} | {"!--": re.compile("-->"), ">": re.compile(">")}
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def visible_text(html: str | None) -> str:
    """The text of a page without markup, scripts and menus.

    An end that doesn't occur any more is looked for once only, so a page with
    very many unclosed tags takes no longer than any other of its length.
    """
    html, kept, look, parts, absent = html or "", 0, 0, [], set()
    while tag := _TAG.search(html, look):
        look = tag.end()
        for end in ((tag[1] or tag[2] or ">").lower(), ">"):
            if end not in absent:
                if found := _END[end].search(html, look):
                    parts.append(html[kept:tag.start()])
                    kept = look = found.end()
                    break
                absent.add(end)
    return unescape(" ".join([*parts, html[kept:]]))


def _triples(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each triple of neighbouring bytes of a text, and the text of each; anything but letters counts as a gap."""
    data = texts.lowered().data
    data = np.where(_LETTER[data], data, 0x20).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    owner = np.searchsorted(texts.bounds, np.arange(len(code)), "right") - 1
    use = (np.arange(len(code)) + 3 <= texts.bounds[owner + 1]) & (data[1:-1] != 0x20)
    return ((code[use] * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64) % BUCKETS, owner[use]


def letter_models(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Log probabilities of letter triples for each language of labelled texts, counted over all of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for texts in ta.slices(batches):
            buckets, owner = _triples(texts)
            langs = np.array(texts.rows.column("lang").to_pylist())
            for name in set(langs.tolist()):
                totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                totals[name] += np.bincount(buckets[(langs == name)[owner]], minlength=BUCKETS)
        for name, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(total[some])], names=["lang", "bucket", "n"])

    counted = (labelled.select(F.col(text).alias("text"), F.lower(lang).alias("lang")).filter("lang is not null")
               .mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
               .groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")))  # at most BUCKETS entries for a language
    rows = sorted(counted.collect())
    model = np.full((len(rows), BUCKETS), 0.1)
    for k, row in enumerate(rows):
        buckets, n = np.array(row["counts"], np.int64).reshape(-1, 2).T
        model[k, buckets] += n
    return [r["lang"] for r in rows], np.log(model / model.sum(axis=1, keepdims=True))


def _text_evidence(model: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):  # pages are far larger than their texts
                part = batch.slice(start, 200)
                plain = pa.RecordBatch.from_arrays([part.column("row"), part.column("url"), part.column("declared"),
                                                    pa.array([visible_text(x) for x in part.column("html").to_pylist()], pa.string())], names=["row", "url", "declared", "text"])
                for texts in ta.slices([plain]):
                    buckets, owner = _triples(texts)
                    n = np.bincount(owner, minlength=len(texts))
                    score = np.stack([np.bincount(owner, weights, len(texts)) for weights in model[:, buckets]], axis=1).astype(float)
                    score *= (np.minimum(n, EVIDENCE) / np.maximum(n, 1))[:, None]
                    flat = pa.array((score - score.max(axis=1, keepdims=True)).ravel())
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(model)), flat)
                    yield pa.RecordBatch.from_arrays([*(texts.rows.column(c) for c in ("row", "url", "declared")), lists], names=["row", "url", "declared", "text_score"])
    return work


def _normal(scores: Column) -> Column:
    """Probabilities from log scores."""
    odds = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))


def _sums(n: int) -> Column:
    return F.array(*[F.sum(F.col("share")[k]) for k in range(n)])


def identify_languages(pages: DataFrame, labelled: DataFrame, id_column: str = "page_id") -> DataFrame:
    """``(id, host, declared, text_lang, lang, probability)`` for every page.

    ``pages`` has ``url`` and ``html``, ``labelled`` has texts with their
    ``lang``.  A missing declaration or suffix is evidence like any other; a
    null or empty page is judged by its address and host; a page without an
    address has the host null, whose pages share a prior too.  Equal
    probabilities go to the first language in alphabetic order.  Without any
    labelled text, ``lang`` and ``probability`` are null.  Repeated rows each
    give a row, an empty table none.  Very long pages are read whole.
    """
    langs, model = letter_models(labelled)
    host = F.lower(F.regexp_extract("url", r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^<>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    if not langs:
        return pages.select(id_column, host.alias("host"), declared.alias("declared"), *[F.lit(None).cast(t).alias(c) for c, t in (("text_lang", "string"), ("lang", "string"), ("probability", "double"))])

    row = pages.schema[id_column].dataType.simpleString()
    read = pages.select(F.col(id_column).alias("row"), "url", F.coalesce(declared, F.lit("")).alias("declared"), "html")
    scored = written(read.mapInArrow(_text_evidence(model), f"row {row}, url string, declared string, text_score array<double>")
                     .withColumn("host", F.coalesce(host, F.lit("")))
                     .withColumn("domain", F.substring_index("host", ".", -2))
                     # the suffix of the host, and the language folder that many sites put behind it
                     .withColumn("suffix", F.concat_ws("/", F.substring_index("host", ".", -1), F.lower(F.regexp_extract("url", r"(?i)://[^/]+/([a-z]{2})(?:[/?#]|$)", 1))))
                     .withColumn("share", _normal(F.col("text_score"))), "page-evidence")

    n = len(langs)
    overall = F.array(*[F.lit(float(x or 0)) for x in scored.agg(_sums(n)).first()[0]])
    known = scored.withColumn("all_sums", overall)
    for level in ("host", "domain", "declared", "suffix"):
        known = known.join(scored.groupBy(level).agg(_sums(n).alias(f"{level}_sums")), level)

    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    own = lambda level: F.zip_with(f"{level}_sums", "share", lambda a, b: F.greatest(a - b, F.lit(0.0)))  # without the page itself
    smoothed = lambda sums, prior: F.zip_with(sums, prior, lambda a, p: (a + PRIOR_PAGES * p) / (total(sums) + PRIOR_PAGES))
    everywhere = F.transform("all_sums", lambda a: (a + SMOOTHING) / (total(F.col("all_sums")) + n * SMOOTHING))
    known = (known.withColumn("all_prior", everywhere)
             .withColumn("domain_own", own("domain")).withColumn("domain_prior", smoothed(F.col("domain_own"), F.col("all_prior")))
             .withColumn("host_own", own("host")).withColumn("prior", smoothed(F.col("host_own"), F.col("domain_prior")))
             .withColumn("declared_own", own("declared")).withColumn("suffix_own", own("suffix")))
    # how often a language's pages declare this, or have this suffix
    says = lambda level: F.zip_with(f"{level}_own", "all_sums", lambda a, b: F.log((a + SMOOTHING * 0.1) / (b + SMOOTHING)))
    score = F.col("text_score")
    for part in (F.transform("prior", lambda p: F.log(p)), says("declared"), says("suffix")):
        score = F.zip_with(score, part, lambda a, b: a + b)
    names = F.array(*map(F.lit, langs))
    best = lambda values: F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))
    return (known.withColumn("score", score).withColumn("posterior", _normal(F.col("score")))
            .select(F.col("row").alias(id_column), "host", "declared", best(F.col("text_score")).alias("text_lang"),
                    best(F.col("posterior")).alias("lang"), F.array_max("posterior").alias("probability")))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``pages``, with letter models from ``documents``."""
    return identify_languages(load(spark, folder, "pages"), load(spark, folder, "documents"))
