"""Chat training data as prefix trees, so that shared beginnings are trained on once.

Conversations that start with the same turns share these turns' nodes.  Each
node is one formatted turn: its token ids, its place in a depth-first walk of
the tree, the position id of its first token (which counts the tokens above
it), and the intervals of the walk that it may attend to, which are those of
its ancestors.  A trainer that lays the nodes out in order of ``start`` and
masks attention by the intervals gets the same loss as from whole
conversations, without their repeated beginnings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from meridian.llm.frames import written
from meridian.llm.prefix_bpe import parts_of
from meridian.llm.vocabulary import BYTE_BPE, tokenizer_file, vocabulary

#: Turns are encoded together up to about this many bytes.
ENCODED_BYTES = 1 << 20

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: What may follow "<" or "[" in a control string of this template or of other common ones.
_CONTROL = r"(\|(?:im_start|im_end|endoftext)\||/?s>|/?INST\]|</?SYS>>)"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE) + "\n", re.S)


def escape(text: str) -> str:
    """Put a backslash into each control string, one more where there are some already."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns, path)``: each conversation's turns in order, and the node that each of them ends in.

    A node is named by a digest of all roles and texts up to it, so equal
    beginnings have equal nodes wherever they are.  Null roles and texts are
    empty; rows with the same turn number stand in order of role and text, and
    a repeated row is a turn of its own.  Rows without a conversation are left out.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    digest = lambda x: F.unhex(F.md5(x))
    step = lambda path, t: F.concat(path, F.array(digest(F.concat(F.element_at(path, -1), digest(t["role"]), digest(t["text"])))))
    path = F.aggregate("turns", F.array(F.unhex(F.lit(""))), step)
    return ordered.withColumn("path", F.slice(path, 2, F.size("turns")))


def _encode_nodes(tokenizer: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary(tokenizer).tokenizer
        encoder.encode_special_tokens = True
        frames: dict[str, list[int]] = {}

        def framing(text: str) -> list[int]:
            if text not in frames:
                frames[text] = encoder.encode(text, add_special_tokens=False).ids
            return frames[text]

        end = framing(f"{CLOSE}\n")
        for batch in (part for whole in batches for part in parts_of(whole, "text", ENCODED_BYTES)):
            if len(frames) > 1000:
                frames.clear()
            heads = [framing(f"{OPEN}{quote(role, safe='')}\n") for role in batch.column("role").to_pylist()]
            bodies = [x.ids for x in encoder.encode_batch_fast([escape(text) for text in batch.column("text").to_pylist()], add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "path", "role")), pa.array([a + b + end for a, b in zip(heads, bodies)], pa.list_(pa.int32())),
                 pa.array([len(a) for a in heads], pa.int32()), pa.array([len(a) + len(b) for a, b in zip(heads, bodies)], pa.int32())],
                names=["node", "path", "role", "token_ids", "text_from", "text_to"])
    return work


def _walk(nodes: DataFrame) -> DataFrame:
    """``(node, path, n_tokens, tree, start)``; ``start`` counts the tokens of the same tree that come before in depth-first order.

    Paths sort depth first.  A tree may hold a large share of all nodes, so it
    is laid over several range partitions; each sums up its own piece, and the
    pieces' totals give where each begins.
    """
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = written(nodes.select("node", "path", F.element_at("path", 1).alias("tree"), F.size("token_ids").alias("n_tokens"))
                    .repartitionByRange(partitions, "path").withColumn("piece", F.spark_partition_id()), "chat-order")
    before = lambda *by: F.coalesce(F.sum("n_tokens").over(by[0].rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = (sizes.groupBy("tree", "piece").agg(F.sum("n_tokens").alias("n_tokens"))
              .select("tree", "piece", before(Window.partitionBy("tree").orderBy("piece")).alias("piece_start")))
    return (sizes.withColumn("own_start", before(Window.partitionBy("tree", "piece").orderBy("path"))).join(pieces, ["tree", "piece"])
            .select("node", "path", "n_tokens", "tree", (F.col("piece_start") + F.col("own_start")).alias("start")))


def build_trees(turns: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """Format conversations as trees; returns the nodes and the conversations.

    Nodes: ``tree``, ``node``, ``start``, ``position``, ``token_ids``,
    ``loss_from`` and ``loss_to`` (the part of ``token_ids`` to train on: an
    assistant's text, else empty) and ``attends`` (intervals of the tree's
    walk, outermost first).  Conversations: ``conv_id`` and ``path``, the nodes
    of its turns.  ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``;
    other columns are ignored, and an empty table gives empty trees.
    ``tokenizer`` is the content of a byte-level tokenizer file.
    """
    talks = written(conversation_paths(turns), "conversations")
    each = talks.select("path", F.posexplode("turns").alias("depth", "turn")).select(
        F.element_at("path", F.col("depth") + 1).alias("node"), F.slice("path", 1, F.col("depth") + 1).alias("path"), "turn.role", "turn.text")
    schema = StructType([*(each.schema[c] for c in ("node", "path", "role")), StructField("token_ids", ArrayType(IntegerType())),
                         StructField("text_from", IntegerType()), StructField("text_to", IntegerType())])
    encoded = written(each.dropDuplicates(["node"]).mapInArrow(_encode_nodes(tokenizer), schema), "chat-nodes")
    walk = written(_walk(encoded), "chat-walk")

    above = (walk.select("node", F.explode(F.slice("path", 1, F.size("path") - 1)).alias("ancestor"))
             .join(walk.select(F.col("node").alias("ancestor"), "start", F.col("n_tokens").alias("size")), "ancestor")
             .groupBy("node").agg(F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("attends"),
                                  F.sum("size").alias("position")))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    trained = F.col("role") == "assistant"
    nodes = encoded.drop("path").join(walk.select("node", "tree", "start"), "node")
    return (nodes.join(above, "node", "left").select(
        "tree", "node", "start", F.coalesce("position", F.lit(0)).alias("position"), "token_ids",
        F.when(trained, F.col("text_from")).otherwise(0).alias("loss_from"), F.when(trained, F.col("text_to")).otherwise(0).alias("loss_to"),
        F.coalesce("attends", none).alias("attends")), talks.select("conv_id", "path"))


def read_conversations(nodes: DataFrame, talks: DataFrame, tokenizer: str) -> DataFrame:
    """``(conv_id, formatted, loss_texts)`` of each conversation, decoded from the nodes on its path."""
    steps = talks.select("conv_id", F.posexplode("path").alias("depth", "node")).join(nodes.select("node", "token_ids", "loss_from", "loss_to"), "node")
    paths = steps.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "token_ids", "loss_from", "loss_to"))).alias("nodes"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = vocabulary(tokenizer).tokenizer.decode_batch
        for batch in (batch.slice(k, 500) for batch in batches for k in range(0, len(batch), 500)):
            formatted, losses = [], []
            for row in batch.column("nodes"):
                path = row.as_py()
                formatted.append("".join(decode([n["token_ids"] for n in path], skip_special_tokens=False)))
                losses.append([unescape(t) for t in decode([n["token_ids"][n["loss_from"]:n["loss_to"]] for n in path if n["loss_to"]], skip_special_tokens=False)])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(formatted, pa.string()), pa.array(losses, pa.list_(pa.string()))],
                                             names=["conv_id", "formatted", "loss_texts"])

    return paths.mapInArrow(work, StructType([talks.schema["conv_id"], *StructType.fromDDL("formatted string, loss_texts array<string>").fields]))


def conversation_digests(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Build the trees of all conversations and return a digest of what they hold of each."""
    tokenizer = tokenizer or tokenizer_file(BYTE_BPE)
    read = read_conversations(*build_trees(turns, tokenizer), tokenizer)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            talks = [turns_of(x) for x in batch.column("formatted").to_pylist()]
            digests = [sha256("".join(f"{role}\n{text}\n" for role, text in talk).encode()).hexdigest() for talk in talks]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array([len(t) for t in talks], pa.int64()), pa.array(digests, pa.string()),
                                              batch.column("formatted"), batch.column("loss_texts")], names=["conv_id", "n_turns", "turns_sha256", "formatted", "loss_texts"])

    schema = StructType([read.schema["conv_id"], StructField("n_turns", LongType()), *StructType.fromDDL("turns_sha256 string, formatted string, loss_texts array<string>").fields])
    loss = F.array_join("loss_texts", "")
    return read.mapInArrow(work, schema).select("conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"),
                                                F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
