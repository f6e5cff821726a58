"""Token counts that survive edits without encoding the texts again.

Each document keeps a segment tree over blocks of its pre-tokens.  A node holds
the characters and tokens below it, so that a position finds its block in a
few steps, and a changed block corrects the sums on its way to the root.  After
an edit only the touched blocks are encoded again, with a neighbour where the
edit changes what stands at a block's border.

No token of a byte-level vocabulary spans the place between a character and
the white space after it, so what is encoded again begins and ends there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meridian.llm import text_arrays as ta
from meridian.llm.frames import add_columns
from meridian.llm.vocabulary import BYTE_BPE, tokenizer_file, vocabulary
from meridian.sources.tables import load

#: Pre-tokens in a block, and pre-tokens that a worker remembers the counts of.
BLOCK, REMEMBERED = 32, 500_000
#: White space in the sense of Unicode (the first six characters are ASCII).
WHITE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"
_WIDE_WHITE = [c.encode() for c in WHITE[6:]]

EDITS = "edits array<struct<start: int, end: int, text: string>>"
TREE = "n_tokens long, tree_chars array<int>, tree_tokens array<int>"

#: Personal data and secrets, with what replaces them.
PERSONAL = {
    "<email>": r"(?<![\w.+-])(?:[\w.+-]++@[\w-]+\.[\w.-]*\w)+",  # begins with a word only, so that long ones are read once
    "<key>": r"\b(?:AKIA[0-9A-Z]{16}|(?:sk|ghp|xox[bp])[-_][0-9A-Za-z_-]{16,})\b",
    "<address>": r"\b(?:\d{1,3}\.){3}\d{1,3}\b",
    "<phone>": r"\+\d{1,3} ?\(?\d{2,4}\)? ?\d{3}[- ]?\d{4}\b",
    "<number>": r"\b\d{13,19}\b",
}
_PERSONAL = re.compile("|".join(f"({pattern})" for pattern in PERSONAL.values()))


_MARK, _LETTER = ta.byte_table(".,"), ta.byte_table("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


class TokenCounter:
    """Tokens of pre-tokens; each distinct one is encoded once."""

    def __init__(self, tokenizer: str):
        self.tokenizer = vocabulary(tokenizer).tokenizer
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, int] = {}

    def counts(self, units: list[bytes]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({x for x in units if x not in self.known})
        for unit, encoding in zip(new, self.tokenizer.encode_batch_fast([x.decode() for x in new], add_special_tokens=False)):
            self.known[unit] = len(encoding.ids)
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))

    def count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def counter(tokenizer: str) -> TokenCounter:
    """The counter of a tokenizer file's content, with what this Python worker has counted so far."""
    return TokenCounter(tokenizer)


class SegmentTree:
    """Sums of characters and tokens; node 1 is the root, and node n has the children 2n and 2n + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, chars: np.ndarray, tokens: np.ndarray) -> SegmentTree:
        width = 1 << max(0, len(chars) - 1).bit_length()
        trees = []
        for values in (chars, tokens):
            tree = np.zeros(2 * width, np.int32)
            tree[width:width + len(values)] = values
            while width > 1:
                tree[width // 2:width] = tree[width:2 * width].reshape(-1, 2).sum(axis=1)
                width //= 2
            width = len(tree) // 2
            trees.append(tree)
        return cls(*trees)

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def block_at(self, position: int) -> tuple[int, int]:
        """The block that holds a character position, and where that block begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node - self.width, start

    def set(self, block: int, chars: int, tokens: int) -> None:
        node = block + self.width
        more = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2


def apply_edits(text: str, tree: SegmentTree, edits: list[tuple[int, int, str]], count) -> tuple[str, int]:
    """Edit a text and correct its tree; returns the new text and how many characters were encoded again.

    ``edits`` replace ``text[start:end]`` and refer to the text as it came;
    they must not overlap.
    """
    ends = np.cumsum(tree.chars[tree.width:]).tolist()
    blocks = [text[a:b] for a, b in zip([0, *ends], ends)]
    encoded = 0

    def beside(block: int, step: int) -> int | None:
        block += step
        while 0 <= block < len(blocks) and not blocks[block]:
            block += step
        return block if 0 <= block < len(blocks) else None

    def border(left: str, right: str) -> bool:
        return left[-1] not in WHITE and right[0] in WHITE

    for start, end, new in sorted(edits, reverse=True):
        low, at = tree.block_at(start)
        high = max(low, tree.block_at(max(start, end - 1))[0])
        region = "".join(blocks[low:high + 1])
        region = region[:start - at] + new + region[end - at:]
        while True:
            left, right = beside(low, -1), beside(high, 1)
            if left is not None and not border(blocks[left], region or (blocks[right] if right is not None else " ")):
                low, region = left, blocks[left] + region
            elif right is not None and region and not border(region, blocks[right]):
                high, region = right, region + blocks[right]
            else:
                break
        for block in range(low, high + 1):
            blocks[block] = region if block == low else ""
            tree.set(block, len(blocks[block]), count(region) if block == low and region else 0)
        encoded += len(region)
    return "".join(blocks), encoded


def _units(texts: ta.Texts) -> np.ndarray:
    """Where groups of pre-tokens end: white space with the characters behind it, a mark, or white space at a text's end."""
    words = ta.words(texts)
    ends = words.end
    # a mark behind a word is a token of its own: set apart, it doesn't make the word a new one
    marked = ends[ends - words.start > 1]
    marked = marked[_MARK[texts.data[marked - 1]] & _LETTER[texts.data[marked - 2]]] - 1
    last = texts.data[ends - 1] if len(ends) else np.zeros(0, np.uint8)
    wide = np.flatnonzero(last >= 0x80)
    if len(wide):  # Unicode white space before ASCII white space belongs to the same run
        content, drop = texts.data, np.zeros(len(ends), bool)
        for code in _WIDE_WHITE:
            fits = wide[ends[wide] >= len(code)]
            same = np.ones(len(fits), bool)
            for back, byte in enumerate(reversed(code), 1):
                same &= content[ends[fits] - back] == byte
            drop[fits[same]] = True
        ends = ends[~drop]
    return np.union1d(np.concatenate([ends, marked]), texts.bounds[1:][np.diff(texts.bounds) > 0])


def count_tokens(docs: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """Attach ``n_tokens`` and the segment tree of each whole text (``tree_chars``, ``tree_tokens``).

    A null or empty text has no tokens and a tree of one empty block.
    """
    def work(texts: ta.Texts) -> dict[str, object]:
        ends = _units(texts)
        starts = np.append(0, ends[:-1]) if len(ends) else ends
        units = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(np.ascontiguousarray(texts.data))])
        coded = units.dictionary_encode()
        tokens = counter(tokenizer).counts(coded.dictionary.to_pylist())[coded.indices.to_numpy()] if len(ends) else np.zeros(0, np.int64)
        chars = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
        chars = chars[ends] - chars[starts]
        first = np.searchsorted(ends, texts.bounds, "right")
        trees = []
        for a, b in zip(first, first[1:]):
            cuts = np.arange(0, b - a, BLOCK)
            trees.append(SegmentTree.over(*(np.add.reduceat(x[a:b], cuts) if b > a else np.zeros(1, np.int64) for x in (chars, tokens))))
        return {"n_tokens": pa.array([int(t.tokens[1]) for t in trees], pa.int64()),
                "tree_chars": _lists([t.chars for t in trees]), "tree_tokens": _lists([t.tokens for t in trees])}
    return add_columns(docs, TREE, work, keep)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(np.concatenate(arrays), pa.int32()))


def personal_data_edits(docs: DataFrame) -> DataFrame:
    """Attach ``edits`` that replace e-mail and network addresses, phone and card numbers and keys by their kind."""
    names = list(PERSONAL)

    def find(texts: ta.Texts) -> dict[str, object]:
        return {"edits": pa.array([[{"start": m.start(), "end": m.end(), "text": names[m.lastindex - 1]} for m in _PERSONAL.finditer(text or "")]
                                   for text in texts.rows.column("text").to_pylist()],
                                  pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())])))}
    return add_columns(docs, EDITS, find)


def recount_tokens(counted: DataFrame, tokenizer: str) -> DataFrame:
    """Apply the ``edits`` of documents that ``count_tokens`` has counted; text, tree and ``n_tokens`` become the new ones.

    ``encoded_chars`` says how much text was encoded again.  Edits are
    character ranges with their new text, refer to the old text and don't
    overlap.  Documents with null or no edits stay as they are.
    """
    counted = counted.drop("encoded_chars")
    names = counted.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer).count
        for texts in ta.slices(batches):
            rows = texts.rows
            edited = np.flatnonzero(pc.fill_null(pc.list_value_length(rows.column("edits")), 0).to_numpy())
            new = {c: rows.column(c).to_pylist() for c in ("text", "n_tokens")}
            trees = {c: [np.asarray(x.values) for x in rows.column(c)] for c in ("tree_chars", "tree_tokens")}
            encoded = np.zeros(len(rows), np.int64)
            for i in edited:
                tree = SegmentTree(trees["tree_chars"][i].copy(), trees["tree_tokens"][i].copy())
                edits = [(e["start"], e["end"], e["text"] or "") for e in rows.column("edits")[int(i)].as_py()]
                new["text"][i], encoded[i] = apply_edits(new["text"][i] or "", tree, edits, count)
                new["n_tokens"][i], trees["tree_chars"][i], trees["tree_tokens"][i] = int(tree.tokens[1]), tree.chars, tree.tokens
            made = {"text": pa.array(new["text"], pa.string()), "n_tokens": pa.array(new["n_tokens"], pa.int64()), **{c: _lists(x) for c, x in trees.items()}}
            yield pa.RecordBatch.from_arrays([*(made.get(c, rows.column(c)) for c in names), pa.array(encoded)], names=[*names, "encoded_chars"])

    return counted.mapInArrow(work, StructType([*counted.schema.fields, StructField("encoded_chars", LongType())]))


def run_token_recount(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every row of ``documents``, before and after personal data is masked."""
    tokenizer = tokenizer or tokenizer_file(BYTE_BPE)
    counted = count_tokens(personal_data_edits(load(spark, folder, "documents").select("doc_id", "text")), tokenizer)
    masked = recount_tokens(counted.withColumn("n_tokens_before", F.col("n_tokens")), tokenizer)
    return masked.select("doc_id", "n_tokens_before", F.size("edits").cast("long").alias("n_edits"), "encoded_chars", "n_tokens",
                         F.sha2("text", 256).alias("masked_sha256"))
