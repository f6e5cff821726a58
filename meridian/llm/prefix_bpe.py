"""Byte-pair encoding of many words at once, sharing the work on common beginnings.

Merging by rank has a useful property: the encoding of a string is the only
split into tokens in which every two neighbours stand as they are when encoded
together.  So the encoding of a prefix is known from its *last token* alone:
take that token off, and what remains is a shorter prefix with a last token of
its own.  Each distinct word of a batch is resolved from its end in this way, and
the prefixes that were asked for are remembered with their last token and ids.
A prefix that a thousand words share is encoded once.

Texts are cut at white space, as no token crosses it, and a worker remembers
the ids of the parts between, so that a frequent word costs one look-up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from meridian.llm.vocabulary import WORD_BPE, Vocabulary, tokenizer_file, vocabulary
from meridian.sources.tables import load

#: Parts of texts, and nodes of the trie, that a worker remembers; beyond that it starts anew.
REMEMBERED = 500_000
#: Longer pieces are no words and share no beginnings; they stay out of the trie.
SHARED_CHARS = 200
#: Characters of text that are encoded at a time.
SLICE_CHARS = 4_000_000
#: A word of Latin letters and the marks behind it, which need no tokenizer to be told apart.
_PLAIN_PART = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?]*)")


class PrefixEncoder:
    """Byte-pair encoding of a vocabulary's pieces by the last tokens of their prefixes."""

    def __init__(self, words: Vocabulary):
        self.words = words
        self.pairs: dict[tuple[str, str], bool] = {}
        self.longest = max(map(len, words.ids))
        self.trie: dict[str, tuple[str, bytes]] = {"": ("", b"")}
        self.code = {token: np.int32(k).tobytes() for token, k in words.ids.items()}

    def merge(self, token: str, follower: str = "") -> list[str]:
        """Plain byte-pair merging of one or two tokens' symbols: the pair of lowest rank first, from the left."""
        ranks, symbols = self.words.ranks, []
        for text in filter(None, (token, follower)):
            stem = text.removesuffix(self.words.word_end)
            symbols += [*stem[:-1], stem[-1] + text[len(stem):]]
        while len(symbols) > 1:
            rank, at = min((ranks.get(pair, len(ranks)), k) for k, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(ranks):
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def stands(self, token: str, follower: str) -> bool:
        """Whether two tokens (or one, after the start of a word) come out of merging as they are."""
        pair = token, follower
        known = self.pairs.get(pair)
        if known is None:
            known = self.pairs[pair] = self.merge(*pair) == [x for x in pair if x]
        return known

    def encode(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece, as bytes of 32-bit integers.

        The trie has a node for each prefix whose last token was asked for, with
        that token and the prefix's ids.  Sorted pieces visit it depth first:
        all that start alike come together.
        """
        if len(self.trie) > REMEMBERED:
            self.trie = {"": ("", b"")}
        code, longest, end, pairs, trie = self.code, self.longest, self.words.word_end, self.pairs, self.trie

        def reach(path: str, mark: str) -> tuple[str, bytes]:
            n = len(path)
            for start in range(max(0, n - longest), n):
                token = path[start:] + mark
                if token in code:
                    stem = path[:start]
                    state = trie.get(stem)
                    if state is None:
                        state = trie[stem] = reach(stem, "")
                    pair = state[0], token
                    fits = pairs.get(pair)
                    if self.stands(*pair) if fits is None else fits:
                        return token, state[1] + code[token]
            raise KeyError(f"the vocabulary has no symbol for {path[-1] + mark!r}")

        encoded = {}
        for piece in sorted(pieces):
            encoded[piece] = reach(piece, end)[1] if len(piece) <= SHARED_CHARS else self.encode_alone(piece)
        return encoded

    def encode_alone(self, piece: str) -> bytes:
        """The ids of one long piece, from the last tokens of all its prefixes."""
        states = [""]
        for n in range(1, len(piece) + 1):
            mark = self.words.word_end if n == len(piece) else ""
            starts = range(max(0, n - self.longest), n)
            states.append(next(token for start in starts if (token := piece[start:n] + mark) in self.code and self.stands(states[start], token)))
        ids, at = [], len(piece)
        while at:
            token = states[at]
            ids.append(self.code[token])
            at -= len(token) - (len(self.words.word_end) if at == len(piece) else 0)
        return b"".join(reversed(ids))


class TextEncoder:
    """Token ids of whole texts, for a tokenizer file whose tokens never cross white space."""

    def __init__(self, words: Vocabulary):
        if not words.drops_space:
            raise ValueError("this encoder needs a tokenizer file that drops white space")
        self.words, self.encoder = words, PrefixEncoder(words)
        self.special = re.compile("(" + "|".join(map(re.escape, words.special)) + ")")
        self.letters = str.maketrans({c: words.pieces(c)[0] for c in map(chr, range(0xDF, 0x100)) if c != "÷"})
        self.known: dict[str, bytes] = {}

    def split(self, part: str) -> list[str | int]:
        """The pieces of a part of a text, and the ids of special tokens written in it."""
        plain = _PLAIN_PART.fullmatch(part)
        if plain:
            word, marks = plain.groups()
            word = word.lower()
            return [x for x in (word if word.isascii() else word.translate(self.letters), marks) if x]
        out: list[str | int] = []
        for k, x in enumerate(self.special.split(part) if self.words.special else [part]):
            out += [self.words.special[x]] if k % 2 else self.words.pieces(x)
        return out

    def learn(self, parts: list[str]) -> None:
        split = [self.split(part) for part in parts]
        encoded = self.encoder.encode({piece for pieces in split for piece in pieces if isinstance(piece, str)})
        for part, pieces in zip(parts, split):
            self.known[part] = encoded[pieces[0]] if len(pieces) == 1 and isinstance(pieces[0], str) else b"".join(
                encoded[x] if isinstance(x, str) else np.int32(x).tobytes() for x in pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text.  Only distinct parts between white space are looked at one by one."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = parts.flatten().dictionary_encode()
        distinct, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([x for x in distinct if x not in self.known])
        ids = [self.known[x] for x in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, own = np.cumsum(sizes) - sizes, sizes[which]
        ends = np.append(0, np.cumsum(own))
        at = np.repeat(starts[which] - ends[:-1], own) + np.arange(ends[-1])
        bounds = ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)[at]))


def parts_of(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts (or lists) of a column add up to about ``most`` bytes (or items) in each part."""
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    ends, at = np.cumsum(pc.fill_null(length(values), 0).to_numpy()), 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Attach the token ids of each whole text, for the tokenizer file with the content ``tokenizer``.

    Strings of special tokens in a text become those tokens, and no others are
    added.  A null or empty text has no ids.  A column of ``docs`` with the
    name of the new one is replaced; an empty table gives an empty result.
    """
    rest = docs.drop(ids)
    schema = StructType([*rest.schema.fields, StructField(ids, ArrayType(IntegerType()))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary(tokenizer))
        for batch in batches:
            for part in parts_of(batch, text, SLICE_CHARS):
                yield part.append_column(ids, encoder.encode(part.column(text)))

    return rest.mapInArrow(work, schema)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Attach the text that the tokenizer gives for a column of ids, special tokens included (null ids: empty).

    A file without a decoder joins its tokens by spaces, word-end marks included.
    """
    rest = encoded.drop(text)
    schema = StructType([*rest.schema.fields, StructField(text, StringType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer)
        tokens = pa.array(words.tokens)
        for batch in batches:
            for part in parts_of(batch, ids, SLICE_CHARS):
                column = part.column(ids)
                if words.tokenizer.decoder is None:
                    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
                    strings = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), tokens.take(column.flatten()))
                    out = pc.binary_join(strings, " ")
                else:
                    out = pa.array(words.tokenizer.decode_batch([x or [] for x in column.to_pylist()], skip_special_tokens=False), pa.string())
                yield part.append_column(text, out)

    return rest.mapInArrow(work, schema)


def run_encode_and_decode(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every row of ``documents`` and the text decoded from them, as digests."""
    tokenizer = tokenizer or tokenizer_file(WORD_BPE)
    coded = decode(encode(load(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text"), tokenizer)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
