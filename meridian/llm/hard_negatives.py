"""Hard negatives for training embeddings: rows of another label that score just below a positive.

All vectors lie in the leaves of a distance tree.  An anchor goes only to the
leaves that may hold a score in its window, and there it is compared with
every vector, so the results are exact.  Leaves are laid together, or split,
into cells of about equal size; the anchors of a cell stream past its vectors.
A vector that very many rows share therefore fills several cells, not one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.distance_tree import DistanceTree
from meridian.llm.frames import written

#: Scores in a matrix of queries and vectors that are looked at together.
_AT_ONCE = 1 << 20


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = np.asarray(column.flatten(), np.float64)
    return out


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in the narrowest type that holds every partial sum."""
    if not len(queries) or not len(vectors):
        return np.zeros((len(queries), len(vectors)))
    bound = np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1]
    if bound < 1 << 24:
        return queries.astype(np.float32) @ vectors.astype(np.float32).T
    return queries @ vectors.T if bound < 1 << 53 else queries.astype(np.int64) @ vectors.astype(np.int64).T


def _first(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row, ties by the smaller id."""
    if scores.shape[1] > k:
        masked = np.where(allowed, scores, -np.inf if scores.dtype.kind == "f" else np.iinfo(np.int64).min)
        allowed = allowed & (masked >= np.partition(masked, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, label, vector)`` with components ``floor(scale * x)``; rows with a null or non-finite part are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.filter("vec_id is not null and label is not null and embedding is not null").filter(~bad)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


class _Search:
    """The vectors in their cells, and exact searches over them."""

    def __init__(self, vectors: DataFrame, sample_size: int, cell_rows: int):
        n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
        self.width = width
        share = min(1.0, sample_size / max(n, 1))
        drawn = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * sample_size).collect()
        drawn = sorted(drawn, key=lambda r: r["vec_id"])
        matrix = np.array([r["vector"] + [0] * (width - len(r["vector"])) for r in drawn], np.float64).reshape(len(drawn), width)
        self.sample = matrix, np.array([r["label"] for r in drawn], np.int64), np.array([r["vec_id"] for r in drawn], np.int64)
        self.tree = tree = DistanceTree(matrix)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("leaf", pa.array(tree.leaves_of(_matrix(batch.column("vector"), width)), pa.int32()))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tree.measure(_matrix(batch.column("vector"), width))
            found = list(tree.ranges())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["node", "point", "subtree", "low", "high", "short", "long"])

        placed = written(vectors.mapInArrow(place, "vec_id long, label long, vector array<long>, leaf int"), "vectors")
        ranges = (placed.select("vector").mapInArrow(measure, "node long, point long, subtree long, low double, high double, short double, long double")
                  .groupBy("node", "point", "subtree").agg(F.min("low"), F.max("high"), F.min("short"), F.max("long")))
        tree.put_ranges(ranges.collect())  # as many rows as the sample's tree has pairs of points

        # Leaves follow each other into cells; a leaf with more rows than a cell takes several of its own.
        counts = dict(placed.groupBy("leaf").count().collect())
        first, pieces, at, room = {}, {}, 0, cell_rows
        for leaf in sorted(counts):
            need = -(-counts[leaf] // cell_rows)
            if need > 1 or counts[leaf] > room:
                at, room = at + (room < cell_rows), cell_rows
            first[leaf], pieces[leaf] = at, need
            at, room = (at + need, cell_rows) if need > 1 else (at, room - counts[leaf])
        self.cells = at + 1
        self.cells_of_leaf = [range(first.get(k, 0), first.get(k, 0) + pieces.get(k, 0)) for k in range(max(tree.n_leaves, 1))]
        number = F.create_map(*(F.lit(x) for leaf in counts for x in (leaf, first[leaf]))) if counts else None
        parts = F.create_map(*(F.lit(x) for leaf in counts for x in (leaf, pieces[leaf]))) if counts else None
        cell = number[F.col("leaf")] + F.pmod(F.xxhash64("vec_id"), parts[F.col("leaf")]).cast("int") if counts else F.lit(0)
        self.vectors = placed.withColumn("cell", cell)

    def visit(self, anchors: DataFrame, wanted: int, same_label: bool) -> DataFrame:
        """The first ``wanted`` rows for each window of each anchor: ``(anchor_id, window_id, found_id, score)``.

        ``anchors`` has ``vec_id``, ``label``, ``vector`` and ``windows``, an
        array of ids with the least and greatest score.  Each cell gives its
        own first rows; the caller takes the first of all.
        """
        tree, width, cells_of_leaf = self.tree, self.width, self.cells_of_leaf

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            in_cell = np.zeros((len(cells_of_leaf), max((r.stop for r in cells_of_leaf), default=0) or 1), bool)
            for leaf, cells in enumerate(cells_of_leaf):
                in_cell[leaf, cells.start:cells.stop] = True
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    some = batch.slice(at, 1000)
                    least, most = _outer_window(some.column("windows"))
                    row, cell = np.nonzero(tree.may_hold(_matrix(some.column("vector"), width), least, most).astype(np.float32) @ in_cell.astype(np.float32) > 0)
                    yield some.take(pa.array(row)).append_column("cell", pa.array(cell, pa.int32()))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cell, held, vectors = None, [], None
            for batch in batches:
                cells, queries = batch.column("cell").to_numpy(), batch.column("windows").is_valid().to_numpy(zero_copy_only=False)
                edges = np.flatnonzero((np.diff(cells) != 0) | (np.diff(queries) != 0)) + 1
                for at, to in zip([0, *edges], [*edges, len(batch)]):
                    if to == at:
                        continue
                    part = batch.slice(at, to - at)
                    if cells[at] != cell:
                        cell, held, vectors = cells[at], [], None
                    if not queries[at]:
                        held.append(part.select(["vec_id", "label", "vector", "leaf"]))
                        continue
                    if vectors is None:
                        vectors = pa.Table.from_batches(held) if held else None
                        if vectors is not None:
                            vectors = [np.asarray(vectors.column(c)) for c in ("vec_id", "label", "leaf")] + [_matrix(vectors.column("vector"), width)]
                        held = []
                    if vectors is not None:
                        yield from _compare(tree, part, vectors, width, wanted, same_label)

        columns = ["cell", "leaf", "vec_id", "label", "vector", "windows"]
        queries = anchors.mapInArrow(spread, "vec_id long, label long, vector array<long>, windows array<struct<id:long,least:long,most:long>>, cell int")
        together = self.vectors.unionByName(queries, allowMissingColumns=True).select(*columns)
        return (together.repartition(max(self.cells, 1), "cell").sortWithinPartitions("cell", F.col("windows").isNotNull(), "leaf", "vec_id")
                .mapInArrow(search, "anchor_id long, window_id long, found_id long, score long"))


def _outer_window(windows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that any window of each row allows."""
    flat, first = windows.flatten(), np.concatenate([[0], np.cumsum(np.asarray(windows.value_lengths()))])[:-1]
    return (np.minimum.reduceat(np.asarray(flat.field("least"), np.float64), first), np.maximum.reduceat(np.asarray(flat.field("most"), np.float64), first))


def _compare(tree: DistanceTree, anchors: pa.RecordBatch, vectors: list, width: int, wanted: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """Compare anchors with the vectors of a cell, leaf by leaf, and give the first rows of each window."""
    ids, labels, leaves, matrix = vectors
    edges = np.flatnonzero(np.diff(leaves)) + 1
    queries, least_most = _matrix(anchors.column("vector"), width), _outer_window(anchors.column("windows"))
    own_ids, own_labels = np.asarray(anchors.column("vec_id")), np.asarray(anchors.column("label"))
    windows = anchors.column("windows").to_pylist()
    alive = tree.may_hold(queries, *least_most)
    best = np.zeros((0, 4), np.int64)  # anchor, window, found id and score of the first rows so far
    waiting: list[np.ndarray] = []
    for start, end in zip([0, *edges], [*edges, len(ids)]):
        rows = np.flatnonzero(alive[:, leaves[start]])
        for begin in range(start, end, _AT_ONCE // 8):
            to = min(end, begin + _AT_ONCE // 8)
            step = max(1, _AT_ONCE // (to - begin))
            for at in range(0, len(rows), step):
                some = rows[at:at + step]
                scores = _scores(queries[some], matrix[begin:to])
                fits = (own_labels[some, None] == labels[None, begin:to]) == same_label
                fits &= own_ids[some, None] != ids[None, begin:to]
                for k in range(max(len(windows[r]) for r in some)):
                    window = [windows[r][k] if k < len(windows[r]) else {"id": -1, "least": 1, "most": 0} for r in some]
                    low, high = (np.array([w[c] for w in window])[:, None] for c in ("least", "most"))
                    row, column = _first(scores, fits & (scores >= low) & (scores <= high), ids[begin:to], wanted)
                    waiting.append(np.column_stack([some[row], np.full(len(row), k), ids[begin:to][column], scores[row, column].astype(np.int64)]))
                if sum(map(len, waiting)) > _AT_ONCE:
                    best, waiting = _first_of_each([best, *waiting], wanted), []
    best = _first_of_each([best, *waiting], wanted)
    names = np.array([windows[r][k]["id"] for r, k in best[:, :2].tolist()], np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (own_ids[best[:, 0]], names, best[:, 2].copy(), best[:, 3].copy())],
                                     names=["anchor_id", "window_id", "found_id", "score"])


def _first_of_each(found: list[np.ndarray], wanted: int) -> np.ndarray:
    """The first rows of each anchor and window, without repeated ones."""
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 3], rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(1)
    rows = rows[new]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
    first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    return rows[np.arange(len(rows)) - first < wanted]


def _ranked(found: DataFrame, wanted: int) -> DataFrame:
    """The first rows of all cells, numbered from 1."""
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "found_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)


def mine_hard_negatives(rows: DataFrame, is_anchor: str = "vec_id % 50 = 0", positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95, sample_size: int = 4096, cell_rows: int = 32768) -> DataFrame:
    """Find hard negatives for each anchor and each of its nearest rows of the same label.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  A row's score is the inner
    product of its whole-numbered vector with the anchor's; higher ones come
    first, then smaller ids.  Positives are the first other rows of the
    anchor's label, and negatives the first rows of other labels that score
    between ``least_percent`` and ``most_percent`` of the positive.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Rows with a null id, label or vector, or with a null or
    non-finite component, take no part; a shorter vector ends in zeros.
    Repeated rows count once, and an empty table gives no rows.  The tree is
    fitted on about ``sample_size`` rows and indexes all of them, so results
    don't depend on the sample.
    """
    search = _Search(whole_vectors(rows), sample_size, cell_rows)
    width, (matrix, labels, ids) = search.width, search.sample

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Open each anchor's window at the score that enough rows of the sample reach."""
        for batch in batches:
            vectors, own, own_ids = _matrix(batch.column("vector"), width), np.asarray(batch.column("label")), np.asarray(batch.column("vec_id"))
            least = np.full(len(batch), -(1 << 53), np.int64)
            for at in range(0, len(batch), 256):
                part = slice(at, at + 256)
                scores = np.where((own[part, None] == labels) & (own_ids[part, None] != ids), _scores(vectors[part], matrix), -np.inf)
                if scores.shape[1] >= positives:
                    reached = np.partition(scores, -positives, axis=1)[:, -positives]
                    least[part] = np.where(np.isfinite(reached), reached, -(1 << 53)).astype(np.int64)
            window = [[{"id": 0, "least": int(x), "most": 1 << 53}] for x in least]
            yield batch.append_column("windows", pa.array(window, pa.list_(pa.struct([("id", pa.int64()), ("least", pa.int64()), ("most", pa.int64())]))))

    anchors = written(search.vectors.filter(is_anchor).select("vec_id", "label", "vector").dropDuplicates(["vec_id"])
                      .mapInArrow(expect, "vec_id long, label long, vector array<long>, windows array<struct<id:long,least:long,most:long>>"), "anchors")
    near = written(_ranked(search.visit(anchors, positives, True), positives).select("anchor_id", "found_id", "score"), "positives")

    # least_percent * positive <= 100 * negative <= most_percent * positive, in whole numbers
    window = F.struct(F.col("found_id").alias("id"), F.expr(f"({least_percent} * score + 99) div 100").alias("least"),
                      F.expr(f"({most_percent} * score) div 100").alias("most"))
    windows = near.filter("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    found = _ranked(search.visit(anchors.drop("windows").join(windows, "vec_id").select("vec_id", "label", "vector", "windows"), negatives, False), negatives)
    return (found.join(near.select("anchor_id", F.col("found_id").alias("window_id"), F.col("score").alias("positive_score")), ["anchor_id", "window_id"])
            .select("anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
