"""Stages that rewrite texts: columns of the caller stay as they were, and very long words take little time."""

import time

from meridian.llm import line_cleaning, line_dedup, token_counts

COLUMNS = "kept int, text string, n_words string, text_key long, kept_text string, line long, n_chars int, doc_id long"


def row(k, text):
    return (k, text, f"w{k}", k * 2, f"t{k}", k * 3, -1, k)


def test_stages_leave_other_columns_alone(spark):
    """Made-up documents that share a line and have columns with the names of those that the stages make."""
    prose = "The river ran past the old mill {} and on to the sea, as it always had, and nobody could say who had built it."
    rows = [row(k, f"{prose.format(k)}\nEvery document has this line, which is long enough to be one of prose.") for k in range(12)]
    docs = spark.createDataFrame(rows, COLUMNS)
    for stage, text in ((line_cleaning.keep_clean, lambda r: r[1]), (line_dedup.without_shared_lines, lambda r: r[1].split("\n")[0])):
        expected = [(*r[:1], text(r), *r[2:6], len(text(r)), r[7]) for r in rows]
        assert sorted(map(tuple, stage(docs).collect())) == expected
        assert stage(docs.limit(0)).columns == docs.columns


def test_long_words_are_searched_once():
    """One word of a million letters, beside an address that was made up."""
    start = time.time()
    found = [m.group() for m in token_counts._PERSONAL.finditer("x" * 1_000_000 + " write to a.b+c@mail.example.org, now")]
    assert found == ["a.b+c@mail.example.org"]
    assert time.time() - start < 5
