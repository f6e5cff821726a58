"""Rule-based cleaning that judges lines before documents.

Web text mixes good paragraphs with menus, share buttons and legal notices.
Judging whole documents by such rules throws good text away, so every line is
judged first: failing lines go, and a document is rejected only when too much
of it went, or when it fails the base rules for whole documents (very few
words, or passages that repeat themselves).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import text_arrays as ta
from meridian.llm.frames import add_columns, rewrite_texts
from meridian.sources.tables import load

#: Phrases of legal notices and page furniture, in lower case.
BOILERPLATE = ("all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy", "use cookies",
               "licensed under", "released under the", "enable javascript", "lorem ipsum", "click here", "sign up for our")
#: What a sentence ends with: ASCII marks, and the last bytes of the UTF-8 marks … ” ’ » 。 ！ ？
ENDS = '.!?:;,"\')'
WIDE_ENDS = ("…", "”", "’", "»", "。", "！", "？")

_SYMBOLS = ta.byte_table("#*$%&|<>")
_MARKS = ta.byte_table("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_SEPARATORS = ta.byte_table("|>")
_ENDS = ta.byte_table(ENDS)

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_removed_lines long, removed_share double, base_failed boolean, kept boolean, clean_text string")


@dataclass(frozen=True)
class LineRules:
    """Thresholds: a document needs ``min_words``; at most ``max_repeat_pct`` % of its words may lie in repeated
    windows of ``window`` words; a line may have ``max_marks`` punctuation per non-space byte and ``max_separators``
    menu separators per word; a document may lose ``max_removed`` of its word bytes."""

    min_words: int = 20
    window: int = 8
    max_repeat_pct: int = 30
    max_marks: float = 0.12
    max_separators: float = 0.2
    max_removed: float = 0.4


def _span_sums(flags: np.ndarray, spans: ta.Spans) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[spans.end] - total[spans.start]


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether the same text has it elsewhere too, and whether it had it earlier."""
    order = np.lexsort((keys, owner))
    k, o = keys[order], owner[order]
    same = np.zeros(len(k), bool)
    same[1:] = (k[1:] == k[:-1]) & (o[1:] == o[:-1])
    several = same.copy()
    several[:-1] |= same[1:]
    anywhere, earlier = np.zeros(len(k), bool), np.zeros(len(k), bool)
    anywhere[order], earlier[order] = several, same
    return anywhere, earlier


def failing_lines(texts: ta.Texts, lines: ta.Spans, n_words: np.ndarray, solid: np.ndarray, rules: LineRules) -> np.ndarray:
    """Which lines break the punctuation, navigation or boilerplate rule (blank lines never do)."""
    body = ta.strip(texts, lines)
    some = body.end > body.start
    last = np.where(some, body.end - 1, 0)
    data = texts.data if len(texts.data) else np.zeros(1, np.uint8)
    ended = _ENDS[data[last]]
    for mark in WIDE_ENDS:
        code = mark.encode()
        fits = np.flatnonzero(~ended & (body.end - body.start >= len(code)))
        hit = np.ones(len(fits), bool)
        for back, byte in enumerate(reversed(code)):
            hit &= data[last[fits] - back] == byte
        ended[fits[hit]] = True
    marks = _span_sums(_MARKS[texts.data], lines)
    punctuation = ~ended | (marks > 2 + rules.max_marks * solid)
    separators = _span_sums(_SEPARATORS[texts.data], lines)
    navigation = (separators >= 2) & (separators > rules.max_separators * n_words)
    boilerplate = np.zeros(len(lines), bool)
    content, starts = texts.lowered().data.tobytes(), lines.start
    for phrase in BOILERPLATE:
        code = phrase.encode()
        at = content.find(code)
        while at >= 0:
            line = int(np.searchsorted(starts, at, "right")) - 1
            boilerplate[line] |= at + len(code) <= lines.end[line]
            at = content.find(code, at + len(code))
    return some & (punctuation | navigation | boilerplate)


def judge(texts: ta.Texts, rules: LineRules = LineRules()) -> dict[str, object]:
    """Counts, verdict and cleaned text of each text of a slice."""
    n = len(texts)
    words, lines = ta.words(texts), ta.lines(texts)
    first = words.first_of_text(n)
    n_words = np.diff(first)
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[words.start] += 1
    np.subtract.at(inside, words.end, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    word_number = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    line_words = word_number[1] - word_number[0]
    spoken = np.flatnonzero(line_words > 0)
    of_line = ta.Spans(lines.start[spoken], lines.end[spoken], lines.text[spoken])
    _, earlier = _repeats(ta.span_hashes(texts, of_line), of_line.text)

    keys, at = ta.window_hashes(ta.span_hashes(texts, words), first, rules.window)
    repeated, _ = _repeats(keys, words.text[at])
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at[repeated], 1)
    np.add.at(cover, at[repeated] + rules.window, -1)
    covered = np.cumsum(cover[:-1]) > 0
    n_repeat = np.bincount(words.text[covered], minlength=n)

    solid = _span_sums(inside, lines)
    failed = failing_lines(texts, lines, line_words, solid, rules)
    whole = np.bincount(lines.text, solid, n)
    removed = np.bincount(lines.text[failed], solid[failed], n) / np.maximum(whole, 1)
    base_failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeat_pct * n_words)
    return {
        "n_words": n_words, "word_chars": texts.per_text(inside & ((texts.data & 0xC0) != 0x80)), "n_symbols": texts.per_text(_SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(of_line.text[earlier], minlength=n), "n_repeat_words": n_repeat,
        "n_removed_lines": np.bincount(lines.text[failed], minlength=n), "removed_share": removed,
        "base_failed": base_failed, "kept": ~base_failed & (removed <= rules.max_removed),
        "clean_text": ta.keep_spans(texts, lines, ~failed),
    }


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), keep: list[str] | None = None) -> DataFrame:
    """Judge every document line by line and attach counts, verdict and cleaned text.

    Words are runs without ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` counts words in
    windows that the text has twice or more.  A null or empty text has no
    words and is rejected.  Repeated rows are judged alike; an empty table
    gives an empty result; columns of the input with the names of new ones are
    replaced.  Each row is judged on its own, so nothing is shuffled.
    """
    return add_columns(docs, COLUMNS, lambda texts: judge(texts, rules), keep)


def keep_clean(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Only the documents that pass, with their failing lines removed; the columns stay the same."""
    return rewrite_texts(docs, lambda given: clean_lines(given, rules).filter("kept"), "clean_text")


def run_line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``."""
    return clean_lines(load(spark, folder, "documents"), keep=["doc_id"]).drop("clean_text")
