"""Very long and very short inputs of the text jobs; all texts are made up for the tests."""

import re
import time
from html import unescape

import numpy as np
import pytest

from meridian.llm import co_training, decontamination, language_id, line_dedup

MARKUP = re.compile(r"(?is)<(script|style|nav|aside|footer|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def test_visible_text_equals_one_pattern():
    pieces = ["<nav>", "</nav >", "<NAV x=1>", "<header>", "<head", "</head>", "<!--", "-->", "<", ">", "a &amp; b", "<p>", "</p>", "<script>", "</SCRIPT\n>", " word "]
    draw = np.random.default_rng(3)
    for _ in range(3000):
        html = "".join(draw.choice(pieces, draw.integers(0, 14)))
        assert language_id.visible_text(html) == unescape(MARKUP.sub(" ", html)), html
    assert language_id.visible_text(None) == ""


@pytest.mark.parametrize("piece", ["<nav>", "<nav ", "<", "<!--", "<script>x"])
def test_unclosed_tags_take_linear_time(piece):
    start = time.perf_counter()
    language_id.visible_text(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 5


def test_short_benchmark_items_are_whole_words(spark):
    docs = spark.createDataFrame([(1, "So: Seven, eels!"), (2, "seven eelskins"), (3, "seven els"), (4, "eleven eels"), (5, None), (6, "Seven eels")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "seven eels"), ("b", " ?! "), ("c", None)], "item_id string, text string")
    assert sorted((r["doc_id"], r["item_id"], r["distance"]) for r in decontamination.find_leaks(docs, items).collect()) == [(1, "a", 0), (6, "a", 0)]


def test_frequent_lines_are_compared_exactly():
    known = np.sort(np.array([5, 2**63 + 9, 2**64 - 1], np.uint64))
    asked = np.array([0, 5, 6, 2**63 + 9, 2**64 - 1, 2**64 - 2], np.uint64)
    assert line_dedup._among(asked, known).tolist() == [False, True, False, True, True, False]
    assert not line_dedup._among(asked, known[:0]).any()


def test_surest_rows_with_ties(spark):
    rows = [(1.0, [k], [0], s, t) for k, (s, t) in enumerate([(0.9, 5), (0.9, -3), (0.99, 7), (0.9, 5), (0.5, 1), (0.9, 6)])]
    frame = spark.createDataFrame(rows, "label double, text_view array<long>, page_view array<long>, sure double, tie long").repartition(3)
    order = sorted(rows, key=lambda r: (-r[3], r[4]))
    for n in (1, 2, 3, 4, 5, 9):
        got = [x[0] for x in co_training._best(frame, n).column("text_view").to_pylist()]
        assert [rows[k][3:] for k in got] == [r[3:] for r in order[:n]]
    assert len(co_training._best(frame.limit(0), 3)) == 0
