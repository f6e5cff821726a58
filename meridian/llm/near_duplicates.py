"""Groups of near-duplicate documents by MinHash bands, odd sketches and a check on full shingle sets.

1. Each document gives the set of its distinct word shingles: its size, a
   fingerprint, MinHash samples hashed into bands, and an odd sketch, a bitmap
   in which every sample flips one bit.  Documents with equal sets are one
   class from here on, so thousands of copies weigh as much as one.
2. Classes that share a band are compared by the number of bits in which their
   sketches differ, which tells high similarities apart well.  Rows of one
   band meet first inside each task and then across tasks, and in both places
   a row that is almost equal to an earlier one is only linked to it and goes
   no further.
3. The links of step 2 make candidate groups.  Inside them, the full shingle
   sets are compared, and the exact links make the result.  A large group is
   cut into blocks that share a few representatives, which link most near
   copies with one another.  Only texts outside the largest linked part then
   meet the whole group, so that no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import text_arrays as ta
from meridian.llm.components import connected_components
from meridian.llm.frames import add_columns, written
from meridian.sources.tables import load

SKETCH_BITS = 512
#: Documents and shingles of a candidate group that one task compares at a time.
GROUP_DOCS, GROUP_SHINGLES = 1000, 2_000_000
#: Documents of a large candidate group, on average, that every block of it is compared with first.
REPRESENTATIVES = 16


@dataclass(frozen=True)
class Similarity:
    """Documents are linked when their sets of ``shingle`` words have ``percent`` % of their union in common.

    ``bands`` bands of ``rows`` samples each miss a pair at exactly 80 % with a
    chance of 2 in 100,000, and closer pairs less often (4 in 100 million at
    85 %).  A lower ``percent`` needs bands with fewer rows.
    """

    percent: int = 80
    shingle: int = 5
    bands: int = 36
    rows: int = 6

    def bits_apart(self, share: float) -> float:
        """Sketch bits expected to differ at this Jaccard similarity."""
        flips = 2 * self.bands * self.rows * (1 - share)
        return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)

    @property
    def candidate_bits(self) -> int:
        """Bits in which a wanted pair differs at most: four deviations of the estimate above the expected number."""
        return int(self.bits_apart(self.percent / 100) + 4 * np.sqrt(2 * self.bits_apart(self.percent / 100)))

    @property
    def equal_bits(self) -> int:
        """Bits below which one row stands for another in the same band."""
        return int(self.bits_apart(0.98))


def shingle_sets(texts: ta.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, as hashes, and where each text's begin.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words than ``size`` has its whole sequence as one shingle; one
    without words has none.
    """
    texts = texts.lowered()
    words = ta.words(texts)
    hashes, first = ta.span_hashes(texts, words), words.first_of_text(len(texts))
    keys, at = ta.window_hashes(hashes, first, size)
    owner = words.text[at]
    lengths = np.diff(first)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        whole = np.array([ta.mix(np.array([sum((int(h) * pow(ta.SHORT_BASE, k + 1, 1 << 64)) for k, h in enumerate(hashes[first[i]:first[i + 1]])) % (1 << 64)], np.uint64))[0] for i in short], np.uint64)
        keys, owner = np.concatenate([keys, whole]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        keys, owner = keys[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i in range(len(texts)):
        keys[bounds[i]:bounds[i + 1]].sort()
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def sketch_sets(like: Similarity):
    """A function from a slice of texts to set sizes, set fingerprints, bands and odd sketches."""
    samples = like.bands * like.rows
    factors = (ta.mix(np.arange(1, samples + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    places = ta.mix(np.arange(samples) + 7919)

    def work(texts: ta.Texts) -> dict[str, object]:
        keys, bounds = shingle_sets(texts, like.shingle)
        sizes = np.diff(bounds)
        some = np.flatnonzero(sizes)
        starts = bounds[some]
        least = np.empty((len(some), samples), np.uint32)
        narrow, moved = (keys >> np.uint64(32)).astype(np.uint32), np.empty(len(keys), np.uint32)
        if len(some):
            for k, factor in enumerate(factors):
                np.multiply(narrow, factor, out=moved)
                least[:, k] = np.minimum.reduceat(moved, starts)
        marked = ta.mix(least.astype(np.uint64) + places)
        banded = np.zeros((len(texts), like.bands), np.uint64)
        banded[some] = ta.mix(marked.reshape(len(some), like.bands, like.rows).sum(axis=2, dtype=np.uint64) + np.arange(like.bands, dtype=np.uint64))
        bits = (np.arange(len(some))[:, None] * SKETCH_BITS + (marked >> np.uint64(40)).astype(np.int64) % SKETCH_BITS).ravel()
        sketches = np.zeros((len(texts), SKETCH_BITS // 8), np.uint8)
        sketches[some] = np.packbits((np.bincount(bits, minlength=len(some) * SKETCH_BITS) & 1).astype(bool)).reshape(len(some), -1)
        prints = [np.zeros(len(texts), np.uint64) for _ in range(2)]
        for salt, out in enumerate(prints):
            if len(some):
                out[some] = np.add.reduceat(ta.mix(keys + np.uint64(salt + 1)), starts)
        return {"n_shingles": sizes, "set_a": prints[0].view(np.int64), "set_b": prints[1].view(np.int64),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * like.bands), pa.array(banded.ravel().view(np.int64))),
                "sketch": pa.array([x.tobytes() for x in sketches], pa.binary())}
    return work


def _link_band(nodes: np.ndarray, sketches: np.ndarray, like: Similarity) -> tuple[list[tuple[int, int]], list[int]]:
    """Links between the rows of one band, and which of them have to meet other tasks' rows.

    Every row is compared with the rows that stand for the band so far.  Of the
    rows that it may be similar to, it is linked to one of each linked group.
    """
    links, heads, group = [], [0], {0: 0}
    for i in range(1, len(nodes)):
        apart = np.bitwise_count(sketches[heads] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(apart <= like.candidate_bits)
        met: set[int] = set()
        for k in near[np.argsort(apart[near], kind="stable")]:
            head = heads[k]
            if group[head] not in met:
                met.add(group[head])
                links.append((int(nodes[i]), int(nodes[head])))
        if len(near) == 0 or apart.min() > like.equal_bits:
            heads.append(i)
            group[i] = min(met, default=i)
        if len(met) > 1:
            one = min(met)
            group = {k: one if g in met else g for k, g in group.items()}
    return links, heads


def _link_bands(like: Similarity, last: bool):
    """Over rows sorted by band: links (``other`` is set), and unless ``last`` the rows that other tasks must see."""
    def flush(band, nodes, sketches):
        links, heads = _link_band(nodes, sketches, like)
        rest = [] if last else heads
        return pa.RecordBatch.from_arrays([
            pa.array([band] * (len(links) + len(rest)), pa.int64()),
            pa.array([a for a, _ in links] + [int(nodes[i]) for i in rest], pa.int64()),
            pa.array([b for _, b in links] + [None] * len(rest), pa.int64()),
            pa.array([None] * len(links) + [sketches[i].tobytes() for i in rest], pa.binary())], names=["band", "node", "other", "sketch"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            linked = batch.column("other").is_valid()
            yield batch.filter(linked)
            batch = batch.filter(pa.compute.invert(linked))
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0] if len(batch) else held
            if not len(batch):
                continue
            bands = batch.column("band").to_numpy()
            edges = np.flatnonzero(np.append(True, bands[1:] != bands[:-1]))
            held = batch.slice(int(edges[-1]))
            yield from of_bands(batch, edges)
        if held is not None:
            yield from of_bands(held, np.array([0]), closed=True)

    def of_bands(batch, edges, closed=False):
        sizes = np.diff(np.append(edges, len(batch)))
        if not closed:
            edges, sizes = edges[:-1], sizes[:-1]
        if not last and (sizes == 1).any():
            yield batch.take(pa.array(edges[sizes == 1]))
        several = edges[sizes > 1]
        if len(several):
            nodes, bands = batch.column("node").to_numpy(), batch.column("band").to_numpy()
            sketch = batch.column("sketch")
            made = [flush(bands[at], nodes[at:at + n], np.frombuffer(b"".join(sketch.slice(int(at), int(n)).to_pylist()), np.uint64).reshape(int(n), -1))
                    for at, n in zip(several, sizes[sizes > 1])]
            yield from pa.Table.from_batches(made).combine_chunks().to_batches()
    return work


def _exact_links(like: Similarity):
    """Over rows sorted by part of a candidate group: links between texts whose full sets are similar enough."""
    def linked(nodes: np.ndarray, keys: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
        n, sizes = len(nodes), np.diff(bounds)
        shared = np.zeros((n, n), np.float32)
        _, column, times = np.unique(keys, return_inverse=True, return_counts=True)
        owner, common = np.repeat(np.arange(n), sizes), times[column] > 1
        renumbered = np.cumsum(times > 1) - 1
        owner, column = owner[common], renumbered[column[common]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        width = max(64, (1 << 22) // n)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [start, start + width])
            held = np.zeros((n, width), np.float32)
            held[owner[a:b], column[a:b] - start] = 1
            shared += held @ held.T
        near = 100 * shared.astype(np.int64) >= like.percent * (sizes[:, None] + sizes[None, :] - shared.astype(np.int64))
        links, seen = [], np.zeros(n, bool)
        for i in range(n):
            if not seen[i]:
                reached = new = near[i] | (np.arange(n) == i)
                while new.any():
                    new = near[new].any(axis=0) & ~reached
                    reached = reached | new
                seen |= reached
                links += [(int(nodes[k]), int(nodes[i])) for k in np.flatnonzero(reached) if k != i]
        return links

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nodes, sets = None, [], []

        def flush():
            if len(nodes) > 1:
                found = linked(np.array(nodes), np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])]))
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for texts in ta.slices(batches):
            keys, bounds = shingle_sets(texts, like.shingle)
            parts = zip(*(texts.rows.column(c).to_pylist() for c in ("candidates", "low", "high")))
            for i, (own, node) in enumerate(zip(parts, texts.rows.column("node").to_pylist())):
                if own != part:
                    yield from flush()
                    part, nodes, sets = own, [], []
                nodes.append(node)
                sets.append(keys[bounds[i]:bounds[i + 1]])
        yield from flush()
    return work


def _blocks(of: Column) -> Column:
    """Blocks needed for the rows of a group for which ``of`` holds."""
    return F.ceil(F.greatest(F.count(F.when(of, 1)) / GROUP_DOCS, F.coalesce(F.sum(F.when(of, F.col("n_shingles"))), F.lit(0)) / GROUP_SHINGLES)).cast("int")


def _in_parts(members: DataFrame) -> DataFrame:
    """Cut large candidate groups into blocks: each document goes to its own, and a few representatives go to all."""
    sizes = members.groupBy("candidates").agg(F.count("*").alias("docs"), _blocks(F.lit(True)).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    stands = F.pmod(F.xxhash64("node", F.lit(1)), F.col("docs")) < REPRESENTATIVES
    return (members.join(sizes, "candidates")
            .withColumn("low", F.explode(F.when(stands, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))))
            .select("node", "candidates", "low", F.col("low").alias("high"), "blocks"))


def _left_parts(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Parts in which the documents outside their group's largest linked component meet all others of the group.

    Documents of the largest component are linked already and need not meet each other.
    """
    known = members.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = (known.groupBy("candidates", "component").agg(F.count("*").alias("docs"))
               .groupBy("candidates").agg(F.max_by("component", F.struct("docs", "component")).alias("largest")))
    known = known.join(largest, "candidates").withColumn("outside", F.col("component") != F.col("largest"))
    sizes = known.groupBy("candidates").agg(_blocks(F.col("outside")).alias("outer"), _blocks(~F.col("outside")).alias("inner")).filter("outer > 0")
    spread = F.xxhash64("node")
    block = F.when(F.col("outside"), F.pmod(spread, F.col("outer"))).otherwise(F.col("outer") + F.pmod(spread, F.col("inner"))).cast("int")
    last = F.col("outer") - 1 + F.when(F.col("outside"), F.col("inner")).otherwise(0)
    return (known.join(sizes, "candidates").withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), last)))
            .filter("with <> block")
            .select("node", "candidates", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")))


def near_duplicate_groups(docs: DataFrame, like: Similarity = Similarity(), id_column: str = "doc_id") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every document.

    ``component_id`` is the smallest id that a document reaches through links,
    its own included, and ``kept`` marks the document that has this id.  A null
    or empty text has no shingles and is linked with nothing.  Rows repeated
    with the same id are one document and each is returned; a row without an
    id stays as it is, with null as its component, and is kept.  An empty
    table gives an empty result.  Ids are whole numbers.
    """
    node = F.col(id_column).cast("long").alias("node")
    sketched = written(add_columns(docs.select(node, "text"), "n_shingles long, set_a long, set_b long, bands array<long>, sketch binary",
                                   sketch_sets(like), keep=["node"]), "document-sketches")
    same = ["set_a", "set_b", "n_shingles"]
    classes = written(sketched.filter("n_shingles > 0 and node is not null").groupBy(*same)
                      .agg(F.min("node").alias("first"), F.min_by("bands", "node").alias("bands"), F.min_by("sketch", "node").alias("sketch")), "document-classes")

    rows = (classes.select(F.explode("bands").alias("band"), F.col("first").alias("node"), F.lit(None).cast("long").alias("other"), "sketch"))
    met = rows.sortWithinPartitions("band").mapInArrow(_link_bands(like, last=False), rows.schema)
    links = (met.repartition("band").sortWithinPartitions("band").mapInArrow(_link_bands(like, last=True), rows.schema)
             .select(F.col("node").alias("a"), F.col("other").alias("b")))
    groups = connected_components(links).withColumnRenamed("component", "candidates")

    members = written(groups.join(classes.select(F.col("first").alias("node"), "n_shingles"), "node"), "candidate-groups")
    # the first row with an id speaks for its class, so that repeated ids don't repeat texts
    wanted = docs.select(node, "text").join(members.select("node"), "node", "left_semi")

    def exact(parts: DataFrame) -> DataFrame:
        return (wanted.join(parts.select("node", "candidates", "low", "high"), "node")
                .repartition("candidates", "low", "high").sortWithinPartitions("candidates", "low", "high", "node")
                .mapInArrow(_exact_links(like), "a long, b long"))

    parts = _in_parts(members)
    found = connected_components(exact(parts))
    large = parts.filter("blocks > 1").select("candidates").distinct()
    if not large.isEmpty():
        left = _left_parts(members.join(large, "candidates", "left_semi"), found)
        found = connected_components(exact(left).unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    named = (classes.select(*same, "first").join(found, F.col("first") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "first").alias("component_id")))
    return (sketched.select("node", *same).join(named, same, "left")
            .select(F.col("node").alias(id_column), "n_shingles", F.coalesce("component_id", "node").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def one_of_each(docs: DataFrame, like: Similarity = Similarity(), id_column: str = "doc_id") -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id; rows without an id stay."""
    others = near_duplicate_groups(docs, like, id_column).filter("not kept").select(id_column).distinct()
    return docs.join(others, id_column, "left_anti").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, folder: str, percent: int = 85) -> DataFrame:
    """Near-duplicate groups of ``documents``."""
    return near_duplicate_groups(load(spark, folder, "documents"), Similarity(percent))
