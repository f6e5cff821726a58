"""Repair of the structure of chat conversations at the lowest cost, with an account of every edit.

A good conversation may begin with a system turn; user and assistant turns
then take turns, and the assistant has the last word.  Repairing means
keeping turns (K), giving them the other role (R), deleting them (D) and
inserting empty ones (I).  Blank turns and turns that say again what was said
before always go.

What an edit costs depends only on the role that the repaired conversation
ends in so far, so a turn is a small matrix of costs from role to role, and
several turns are the min-plus product of theirs.  Equal turns in a row use
binary powers of one matrix.  As products can be taken in any grouping, a
conversation may lie over many partitions: each multiplies its own piece,
the pieces' matrices give what remains to be paid behind each of them, and
each piece then chooses its edits for every role that it may start from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.llm.frames import written

#: Costs of the edits, and of keeping a turn that breaks off.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Roles that a repaired conversation can end in: none yet, system, user, assistant.
_ROLES = ("", "s", "u", "a")
_NAMES = {2: "user", 3: "assistant"}
_NEVER = 1 << 40
#: What it costs to end behind each role, and the inserts that this takes.
_END, _END_EDITS = (0, 2 * INSERT, INSERT, 0), ("", "II", "I", "")
#: Symbol of a turn that has to go.  The others are an initial and, for a turn that breaks off, a dash.
_GONE = "-"

_SPACE = r"[\x20\x09-\x0D]"
_LEAST_TURN = -(1 << 63)


def _other(role: int) -> int:
    """The role of a turn that is inserted, or given another role, behind ``role``."""
    return 3 if role == 2 else 2


def _kept(role: int, symbol: str) -> int | None:
    """The role behind a turn that is kept, if it may stand there."""
    if symbol[0] == "s":
        return 1 if role == 0 else None
    return _other(role) if symbol[0] == _ROLES[_other(role)] else None


def _edits(role: int, symbol: str) -> list[tuple[str, int, int]]:
    """Edits that use up the turn: letter, cost and role behind it, in order of the letters."""
    if symbol == _GONE:
        return [("D", DELETE, role)]
    extra, kept = TRUNCATED * (len(symbol) > 1), _kept(role, symbol)
    return [("D", DELETE, role), *([("K", extra, kept)] if kept else []), ("R", REROLE + extra, _other(role))]


def _product(a: tuple, b: tuple) -> tuple:
    return tuple(tuple(min(_NEVER, *(x + row[k] for x, row in zip(line, b))) for k in range(4)) for line in a)


@lru_cache(maxsize=4096)
def _power(symbol: str, exponent: int) -> tuple:
    """Costs from role to role of ``2 ** exponent`` equal turns, inserts before each of them included."""
    if exponent:
        return _product(_power(symbol, exponent - 1), _power(symbol, exponent - 1))
    lines = []
    for role in range(4):
        line, paid = [_NEVER] * 4, 0
        for _ in range(3):  # more than two inserts lead to a role that fewer reach
            for _, cost, behind in _edits(role, symbol):
                line[behind] = min(line[behind], paid + cost)
            role, paid = _other(role), paid + INSERT
        lines.append(tuple(line))
    return tuple(lines)


@lru_cache(maxsize=1 << 16)
def _run(symbol: str, n: int) -> tuple:
    return reduce(_product, (_power(symbol, k) for k in range(n.bit_length()) if n >> k & 1))


@lru_cache(maxsize=1 << 16)
def _choices(symbol: str, after: tuple) -> tuple[tuple, tuple]:
    """The cheapest edits of one turn from each role, given what each role costs behind it.

    Returns what each role costs before the turn, less the least of these, and
    the edits with the role that they end in.  Of equally cheap edits, those
    whose letters come first are chosen.
    """
    direct = [min(cost + after[behind] for _, cost, behind in _edits(role, symbol)) for role in range(4)]
    before = []
    for role in range(4):
        one, two = _other(role), _other(_other(role))
        before.append(min(direct[role], INSERT + direct[one], 2 * INSERT + direct[two]))
    moves = []
    for role in range(4):
        letters = ""
        while True:
            best = [(letter, behind) for letter, cost, behind in _edits(role, symbol) if cost + after[behind] == before[role]]
            inserted = INSERT + before[_other(role)] == before[role]
            if inserted and not (best and best[0][0] == "D"):
                letters, role = letters + "I", _other(role)
                continue
            moves.append((letters + best[0][0], best[0][1]))
            break
    least = min(before)
    return tuple(x - least for x in before), tuple(moves)


def _unroll(runs: list[tuple[str, int]], after: tuple) -> list[tuple[str, int]]:
    """Edits of a piece, and the role that it ends in, for each role that it may start from."""
    least = min(after)
    after, steps = tuple(x - least for x in after), []
    for symbol, n in reversed(runs):
        for _ in range(n):
            after, moves = _choices(symbol, after)
            steps.append(moves)
    out = []
    for role in range(4):
        letters = []
        for moves in reversed(steps):
            edits, role = moves[role]
            letters.append(edits)
        out.append(("".join(letters), role))
    return out


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, with the columns that order them within a conversation."""
    or_space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    return (turns.filter("conv_id is not null").select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(_LEAST_TURN)).alias("turn"), or_space("role"), or_space("text"))
            .withColumn("head", F.substring("text", 1, 40)).withColumn("said", F.unhex(F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text")))))


_ORDER = ["conv_id", "turn", "role", "head", "said"]


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _map_rows(df: DataFrame, function, schema: StructType) -> DataFrame:
    """Run ``function`` over the rows of each partition, as tuples that come and go in Arrow batches."""
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _batches(function(_rows_of(batches)), arrow), schema)


def _illegal(first: str, second: str) -> bool:
    return first[:1] + second[:1] not in ("su", "ua", "au")


def _pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation in a sorted partition: its runs, their matrix, and its faults."""
    piece = TaskContext.get().partitionId()
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        symbols: list[list] = []
        faults, turns, wrong, first, last, low, high = [0, 0, 0], 0, 0, None, None, None, None

        def put(symbol: str, n: int) -> None:
            if n and symbols and symbols[-1][0] == symbol:
                symbols[-1][1] += n
            elif n:
                symbols.append([symbol, n])

        for _, turn, role, n, blank, unfinished, first_turn in group:
            fresh = 0 if blank else int(turn == first_turn)
            if fresh:
                put((role[:1] or " ") + ("-" if unfinished else ""), 1)
            put(_GONE, n - fresh)
            faults[0] += n if blank else 0
            faults[1] += 0 if blank else n - fresh
            faults[2] += fresh if unfinished else 0
            wrong += (n - 1) * _illegal(role, role) + (last is not None and _illegal(last, role))
            first, last = role if first is None else first, role
            if turn != _LEAST_TURN and turn != high:
                turns, low, high = turns + 1, turn if low is None else low, turn
        matrix = reduce(_product, (_run(s, n) for s, n in symbols))
        yield (conv_id, piece, [s for s, _ in symbols], [n for _, n in symbols], [x for line in matrix for x in line],
               *faults, wrong, turns, low, high, first[:1], last[:1])


def _remaining(rows: Iterator[tuple]) -> Iterator[tuple]:
    """What each role costs behind each piece of a conversation, and what the whole of it costs."""
    for conv_id, pieces in rows:
        after, behind = _END, []
        for piece in sorted(pieces, key=lambda p: p["piece"], reverse=True):
            behind.append((piece["piece"], list(after)))
            m = piece["matrix"]
            after = tuple(min(_NEVER, *(m[4 * role + k] + after[k] for k in range(4))) for role in range(4))
        for number, costs in behind:
            yield conv_id, number, costs, after[0]


def _choose(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, piece, symbols, counts, after, cost in rows:
        found = _unroll(list(zip(symbols, counts)), tuple(after))
        yield conv_id, piece, cost, [edits for edits, _ in found], [role for _, role in found]


def _join_up(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Walk through the pieces of a conversation and put the edits and counts together."""
    for conv_id, pieces in rows:
        pieces = sorted(pieces, key=lambda p: p["piece"])
        role, audit = 0, []
        for p in pieces:
            audit.append(p["edits"][role])
            role = p["ends"][role]
        audit.append(_END_EDITS[role])
        audit = "".join(audit)
        blank, duplicate, truncated, wrong, n_turns = (sum(p[c] for p in pieces) for c in ("blank", "duplicate", "truncated", "illegal", "n_turns"))
        for a, b in zip(pieces, pieces[1:]):
            wrong += _illegal(a["last_role"], b["first_role"])
        numbered = [p for p in pieces if p["n_turns"]]
        n_turns -= sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
        gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - n_turns if numbered else 0
        yield conv_id, gaps, blank, duplicate, truncated, wrong, pieces[0]["cost"], audit


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of each conversation and the cheapest edits that repair it.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated`` (turns by their first fault), ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``,
    the letters of the edits in order.  Of equally cheap repairs the one whose
    letters come first is taken.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  A null role or text counts as one space, and a turn without
    number comes first.  Turns with the same number stand in order of role and
    text.  A repeated row is a duplicate.  Rows without a conversation are left
    out, and an empty table gives no rows.  Long texts are only hashed here.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    rows = (_prepared(turns).withColumn("blank", ~F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("unfinished", ~F.col("text").rlike(r"[.!?]" + _SPACE + r"*\z"))
            .groupBy(*_ORDER).agg(F.count("*").alias("n"), F.first("blank").alias("blank"), F.first("unfinished").alias("unfinished")))
    rows = written(rows, "turns")
    first = rows.groupBy("conv_id", "said").agg(F.min("turn").alias("first_turn"))
    rows = written(rows.join(first, ["conv_id", "said"]), "turns-with-first")
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.repartitionByRange(partitions, *_ORDER).sortWithinPartitions(*_ORDER)
              .select("conv_id", "turn", "role", "n", "blank", "unfinished", "first_turn"))
    counts = "blank long, duplicate long, truncated long, illegal long, n_turns long, low long, high long, first_role string, last_role string"
    pieces = written(_map_rows(placed, _pieces, StructType.fromDDL(
        f"conv_id {id_type}, piece int, symbols array<string>, counts array<long>, matrix array<long>, {counts}")), "conversation-pieces")

    together = lambda df, *columns: df.groupBy("conv_id").agg(F.collect_list(F.struct("piece", *columns)).alias("pieces"))
    after = _map_rows(together(pieces, "matrix"), _remaining, StructType.fromDDL(f"conv_id {id_type}, piece int, after array<long>, cost long"))
    chosen = _map_rows(pieces.select("conv_id", "piece", "symbols", "counts").join(after, ["conv_id", "piece"]), _choose,
                       StructType.fromDDL(f"conv_id {id_type}, piece int, cost long, edits array<string>, ends array<int>"))
    whole = together(chosen.join(pieces.drop("symbols", "counts", "matrix"), ["conv_id", "piece"]),
                     "cost", "edits", "ends", *(c.split()[0] for c in counts.split(", ")))
    return _map_rows(whole, _join_up, StructType.fromDDL(
        f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Carry out the edits: ``(conv_id, place, edit, role, text)`` for each of them, in order.

    ``audits`` has the ``conv_id`` and ``audit`` that ``audit_conversations``
    found for the same turns.  The turns of a conversation stream through one
    task in order, after its audit; only the audit is held in memory.  Deleted
    turns are listed too, with the edit D.  The rows of a conversation come
    together and in order.
    """
    said = _prepared(turns).withColumn("part", F.lit(1))
    audit = audits.select("conv_id", F.lit(0).alias("part"), F.col("audit").alias("text"))
    rows = (said.unionByName(audit, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", "part", *_ORDER[1:]).select("conv_id", "part", "role", "text"))

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            _, part, _, edits = next(group)
            if part:
                raise ValueError(f"conversation {conv_id} has no audit")
            behind = 0
            for place, edit in enumerate(edits):
                role, text = (_NAMES[_other(behind)], "") if edit == "I" else next(group)[2:]
                if edit == "R":
                    role = _NAMES[_other(behind)]
                if edit != "D":
                    behind = max(_ROLES.index(role[0]), 1)
                yield conv_id, place, edit, role, text

    return _map_rows(rows, work, StructType.fromDDL(f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, edit string, role string, text string"))


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        digest, between = sha256(), ""
        for _, edit, role, text in group:
            if edit == "D":
                continue
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield conv_id, digest.hexdigest()


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Audit each of ``conversations`` and add a digest of its repaired turns; one without turns has no faults."""
    audits = written(audit_conversations(turns), "audits")
    repaired = repaired_turns(turns, audits).select("conv_id", "edit", "role", "text")
    digests = _map_rows(repaired, _digests, StructType([repaired.schema["conv_id"], *StructType.fromDDL("repaired_sha256 string").fields]))
    found = conversations.select("conv_id").distinct().join(audits.join(digests, "conv_id", "left"), "conv_id", "left")
    zero: list[Column] = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *zero, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
