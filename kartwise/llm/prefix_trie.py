"""The trie of conversations' beginnings, by peeling off last turns.

A node is a sequence of turns with which at least one conversation begins. From the greatest depth downwards, the
conversations that end at a depth are merged with the nodes that survive from the depth below; then each node loses its
last turn, and nodes that have become equal are grouped. So every node is found and summed up at once.

Long conversations are few, so the deepest levels are peeled together in one task; all others take one grouping each.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwise.config import new_run_dir
from kartwise.sinks.files import materialize

# The deepest levels are peeled together as long as their conversations have this many turns in all.
TAIL_TURNS = 20_000
# Ids that are written into one piece of the list of a node's conversations.
ID_SPAN = 1000
# What is known of a node. ``keys`` and ``chars`` tell each of its beginnings, itself included, and the characters of that one's last turn.
NODE = "depth int, key binary, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved bigint, parent binary, keys array<binary>, chars array<int>"


def coded_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, keys, chars) for each conversation: a key of 16 bytes for each of its beginnings, the empty one first."""

    @F.arrow_udf("array<binary>")
    def beginnings(codes: pa.Array) -> pa.Array:
        out = []
        for conversation in codes.to_pylist():
            keys = [b""]
            for code in conversation:
                keys.append(hashlib.blake2b(keys[-1] + code, digest_size=16).digest())
            out.append(keys)
        return pa.array(out, pa.list_(pa.binary()))

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.when(F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull(), F.struct("turn", code.alias("code"), F.length(text).alias("chars")))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    rows = rows.select("conv_id", F.size("turns").alias("depth"), beginnings("turns.code").alias("keys"), F.concat(F.array(F.lit(0)), F.col("turns.chars")).alias("chars"))
    return rows.select("conv_id", "depth", F.element_at("keys", -1).alias("key"), "keys", "chars")


def _peel_tail(floor: int):
    """Conversations of more than ``floor`` turns to their nodes below that depth."""

    def peeled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ended = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                ended[row["depth"]].append(row)
        above: dict[bytes, dict] = {}
        for depth in range(max(ended, default=0), floor, -1):
            nodes: dict[bytes, dict] = {}
            for row in [*ended.pop(depth, []), *above.values()]:
                child = row["depth"] > depth
                node = nodes.setdefault(row["keys"][depth], dict(row, depth=depth, key=row["keys"][depth], n_convs=0, n_children=0, n_leaves=0, saved=0))
                node["conv_id"] = min((node["conv_id"], row["conv_id"]), key=lambda i: (i is None, i))
                node["n_convs"] += row["n_convs"]
                if child:
                    node["n_children"] += 1
                    node["n_leaves"] += row["n_leaves"]
                    node["saved"] += row["saved"]
            for node in nodes.values():
                node["n_leaves"] = node["n_leaves"] or 1
                node["saved"] += (node["n_convs"] - 1) * node["chars"][depth]
                node["parent"] = node["keys"][depth - 1] if depth else None
            kept = {} if depth == floor + 1 else {"keys": None, "chars": None}  # only the last level goes on
            yield pa.RecordBatch.from_pylist([node | kept for node in nodes.values()], _ARROW_NODE)
            above = nodes

    return peeled


_ARROW_NODE = pa.schema([
    ("depth", pa.int32()), ("key", pa.binary()), *((c, pa.int64()) for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved")),
    ("parent", pa.binary()), ("keys", pa.list_(pa.binary())), ("chars", pa.list_(pa.int32())),
])


def _peel(ended: DataFrame, above: DataFrame, depth: int) -> DataFrame:
    """The nodes of one depth from the conversations that end there and the nodes one turn longer."""
    no, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    ended = ended.where(F.col("depth") == depth).select("conv_id", "n_convs", no.alias("n_children"), no.alias("n_leaves"), no.alias("saved"), "keys", "chars")
    stripped = above.where(F.col("depth") == depth + 1).select("conv_id", "n_convs", one.alias("n_children"), "n_leaves", "saved", "keys", "chars")
    known = F.any_value(F.struct(F.slice("keys", 1, depth + 1).alias("keys"), F.slice("chars", 1, depth + 1).alias("chars")))
    nodes = ended.union(stripped).groupBy(F.element_at("keys", depth + 1).alias("key")).agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")), known.alias("known")
    )
    return nodes.select(
        F.lit(depth).alias("depth"), "key", "conv_id", "n_convs", "n_children", F.greatest("n_leaves", one).alias("n_leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * F.element_at("known.chars", -1)).alias("saved"),
        (F.element_at("known.keys", depth) if depth else F.lit(None).cast("binary")).alias("parent"), "known.keys", "known.chars",
    )


def trie_nodes(conversations: DataFrame, path: str, tail_turns: int = TAIL_TURNS) -> DataFrame:
    """Every node of the ``coded_conversations``, with the columns of ``NODE``. Levels are written below ``path``.

    ``conv_id`` is the smallest member's; ``saved`` sums up, over the node and all below it, the characters of the last turn times
    the members but one.
    """
    spark = conversations.sparkSession
    same = conversations.groupBy("depth", "key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value(F.struct("keys", "chars")).alias("known"))
    ended = materialize(spark, same.select("depth", "conv_id", "n_convs", "known.*").sortWithinPartitions("depth"), f"{path}/ended")
    lengths = ended.groupBy("depth").agg(F.sum("depth").alias("turns")).orderBy(F.desc("depth")).collect()  # a row for each different length
    floor, turns = -1, 0
    for length in lengths:
        turns += length.turns
        if turns > tail_turns:
            floor = length.depth
            break
    tail = ended.where(F.col("depth") > floor).repartition(1).mapInArrow(_peel_tail(floor), NODE)
    above, written = materialize(spark, tail, f"{path}/tail"), [f"{path}/tail"]
    for depth in range(floor, -1, -1):
        written.append(f"{path}/depth-{depth}")
        above = materialize(spark, _peel(ended, above, depth), written[-1])
    return spark.read.schema(NODE).parquet(*written)


def id_digests(conversations: DataFrame) -> DataFrame:
    """(key, ends_sha256): for each node where conversations end, the SHA-256 of their ids in order, joined by commas.

    The digest of a long list can't be split, so it is fed piece by piece. Null ids are left out.
    """
    start = F.col("conv_id") - F.pmod("conv_id", F.lit(ID_SPAN))
    pieces = conversations.where("conv_id IS NOT NULL").groupBy("key", start.alias("start")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if key == node:
                    digest.update(b"," + ids.encode())
                else:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
            yield found(done)
        yield found([(node, digest.hexdigest())] if digest else [])

    def found(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.binary()), pa.array([d for _, d in rows], pa.string())], ["key", "ends_sha256"])

    return pieces.repartition("key").sortWithinPartitions("key", "start").select("key", "ids").mapInArrow(digested, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, tail_turns: int = TAIL_TURNS) -> DataFrame:
    """The nodes of the trie of conversations (conv_id, turn, role, text), with what sharing them would save.

    Turns are ordered by number, null first; a null role or text is empty. A row with neither turn, role nor text only names its
    conversation, so that it counts even without turns. No rows give no nodes. Each conversation's turns are gathered as digests, without
    their texts.
    """
    path = new_run_dir(turns.sparkSession, "prefix-trie")
    conversations = materialize(turns.sparkSession, coded_conversations(turns), f"{path}/conversations")
    nodes = trie_nodes(conversations, path, tail_turns)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = id_digests(conversations)
    return nodes.join(parents, "parent", "left").join(ends, "key", "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
