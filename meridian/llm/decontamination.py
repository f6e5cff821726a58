"""Find benchmark items that leaked into documents, also when they were edited.

An item may be quoted with up to ``k`` edits.  Cut into ``k + 1`` pieces, at
least one piece must then be in the document unchanged (the pigeonhole
principle).  One automaton finds the pieces of all items in a single pass over
each text, and only around such hits is the edit distance to the whole item
computed, a machine word of characters at a time (Myers' bit-parallel method).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.tables import load

#: ASCII punctuation counts as white space when texts are compared.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_BLANKED = bytes.maketrans(_PUNCTUATION.encode(), b" " * len(_PUNCTUATION))
_WORD = re.compile(rf"[^\x09-\x0D\x20{re.escape(_PUNCTUATION)}]+")
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000


@dataclass(frozen=True)
class Leak:
    """An item leaks with up to ``edits`` changed characters per character; one below ``min_chars`` only unchanged and as whole words."""

    edits: float = 0.06
    min_chars: int = 25

    def budget(self, item: str) -> int:
        return int(self.edits * len(item)) if len(item) >= self.min_chars else 0


def plain(text: str | None) -> str:
    """Lower case, with one space for each run of white space and ASCII punctuation."""
    return b" ".join((text or "").lower().encode().translate(_BLANKED).split()).decode()


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    masks: dict[str, int] = {}
    for k, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << k
    last, ones = 1 << len(item) - 1, (1 << len(item)) - 1
    more, less, score = ones, 0, len(item)
    best, end = score, 0
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        across = ((equal & more) + more ^ more) | equal | less
        up, down = less | ~(across | more) & ones, more & across
        score += (up & last > 0) - (down & last > 0)
        up, down = up << 1 & ones, down << 1 & ones
        more, less = down | ~(equal | less | up) & ones, up & (equal | less)
        if score < best:
            best, end = score, at
    return best, end


class Finder:
    """Searches texts for benchmark items, given as ``(number, plain text)``."""

    def __init__(self, items: list[tuple[int, str]], leak: Leak):
        self.items, self.leak, pieces = items, leak, {}
        for k, (_, item) in enumerate(items):
            n = leak.budget(item) + 1
            cuts = [len(item) * j // n for j in range(n + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(item[start:end], []).append((k, end))
        self.pieces = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def search(self, text: str) -> dict[int, tuple[int, int, int]]:
        """For each item that leaked: edit distance, start and end of the closest part of a plain text."""
        if not self.items:
            return {}
        found: dict[int, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, where in self.pieces.iter(text):
            for k, end_in_item in where:
                item = self.items[k][1]
                start = last + 1 - end_in_item
                if (k, start) in tried or k in found and found[k][0] == 0:
                    continue
                tried.add((k, start))
                budget = self.leak.budget(item)
                left, right = max(0, start - budget), start + len(item) + budget
                if len(item) < self.leak.min_chars and (text[start - 1:start].strip() or text[last + 1:last + 2].strip()):
                    continue  # part of a longer word
                if text.startswith(item, max(0, start)):
                    found[k] = (0, start, start + len(item))
                    continue
                distance, end = best_match(item, text[left:right])
                if distance <= budget and distance < found.get(k, (budget + 1,))[0]:
                    _, length = best_match(item[::-1], text[left:left + end][::-1])
                    found[k] = (distance, left + end - length, left + end)
        return found


def _original_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Where a part of the plain text lies in the text itself, rounded to whole words."""
    at, first, last = 0, None, 0
    for word in _WORD.finditer(text):
        size = len(word.group().lower())
        if first is None and at + size > start:
            first = word.start()
        if at < end:
            last = word.end()
        at += size + 1
    return first or 0, last


def find_leaks(docs: DataFrame, benchmark: DataFrame, leak: Leak = Leak(), id_column: str = "doc_id") -> DataFrame:
    """``(id, item_id, distance, start, end)`` for every benchmark item found in a document.

    Case, white space and ASCII punctuation don't count as edits.  ``start``
    and ``end`` are character positions in the document, of the closest match
    when an item occurs several times.  Null and empty texts have no leaks;
    neither do items without a word.  Very long texts are searched whole.
    Repeated documents each give their rows; items repeated with one id give
    one row.  Empty tables give an empty result.

    The benchmark is held in blocks of bounded size, with one pass over the
    documents for each, and the documents are never shuffled.
    """
    items = benchmark.select("item_id", "text").filter("text is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // BLOCK_CHARS))
    id_field, item_field = docs.schema[id_column], benchmark.schema["item_id"]
    columns = f"`{id_column}` {id_field.dataType.simpleString()}, item_id {item_field.dataType.simpleString()}, distance int, start int, end int"

    def search(rows: list):
        ids = [r["item_id"] for r in rows]
        texts = [(k, text) for k, r in enumerate(rows) if (text := plain(r["text"]))]

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(texts, leak)
            for batch in batches:
                out = []
                for doc, text in zip(batch.column(0), batch.column(1)):
                    text = text.as_py()
                    if text and (found := finder.search(plain(text))):
                        nearest: dict = {}
                        for k, match in found.items():
                            item = ids[texts[k][0]]
                            nearest[item] = min(match, nearest.get(item, match))
                        out += [(doc.as_py(), item, d, *_original_span(text, start, end)) for item, (d, start, end) in nearest.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in out], batch.column(0).type), pa.array([r[1] for r in out]).cast(item_type),
                     *(pa.array([r[k] for r in out], pa.int32()) for k in (2, 3, 4))], names=[id_column, "item_id", "distance", "start", "end"])

        from pyspark.sql.pandas.types import to_arrow_type
        item_type = to_arrow_type(item_field.dataType)
        return docs.select(id_column, "text").mapInArrow(work, columns)

    found = None
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        part = search(block)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, leak: Leak = Leak(), id_column: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark item was found; rows without an id stay."""
    leaked = find_leaks(docs, benchmark, leak, id_column).select(id_column).distinct()
    return docs.join(leaked, id_column, "left_anti").select(*docs.columns)


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in ``documents``."""
    return find_leaks(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
