"""A prefix trie over conversations, built as a burst trie.

Conversations that begin with the same turns share the nodes of those turns,
which shows how much a prefix cache would save. Equal conversations are first
brought together. All sequences then lie in one container under the root. A
container with too many sequences bursts: its top becomes a node of the upper
trie, and each sequence moves, without the turns it has passed, to the container
of its next turn. Turns that all sequences of a container share are passed at
once. Containers that are small enough are dealt out to the tasks, sorted and
swept into nodes, and their totals are added up through the upper trie.

A turn is known by a digest of its role and text, so texts never leave the first
scan. A conversation's turn ids (about 40 bytes a turn) must fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise.llm.digests import joined_sha256
from settlewise.sources.bundles import shared_dir

# Most sequences of a container that does not burst.
CONTAINER_SIZE = 200
# Conversation ids per block when the members of a node are listed.
IDS_PER_BLOCK = 1000

WORD = r"[^\x20\x09-\x0D]+"

TOTALS = "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``: the id and number of words of every turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
            F.regexp_count(text, F.lit(WORD)).alias("words"),
        ).alias("turn"),
    )
    in_order = F.sort_array(F.collect_list("turn"))
    paths = rows.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t.id.alias("id"), t.words.alias("words"))).alias("path"))
    if conversations is None:
        return paths
    silent = conversations.select("conv_id").distinct().join(paths, "conv_id", "left_anti")
    return paths.unionByName(silent.select("conv_id", F.slice(F.array(F.struct(F.lit("").alias("id"), F.lit(0).alias("words"))), 1, 0).alias("path")))


def distinct_sequences(paths: DataFrame) -> DataFrame:
    """One row per distinct path: its least conversation, how many have it and a digest of their ids."""
    named = paths.withColumn("sequence", F.md5(F.array_join(F.transform("path", lambda t: t.id), "")))
    blocks = named.groupBy("sequence", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    ends = joined_sha256(blocks, "sequence", ["block"], "ids", ",").withColumnRenamed("sha256", "ends_sha256")
    grouped = named.groupBy("sequence").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.any_value("path").alias("rest")
    )
    return grouped.join(ends, "sequence").drop("sequence")


def _shared_turns(a: Column, b: Column) -> Column:
    """Number of turns with which both paths begin."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _burst(members: DataFrame, size: int) -> DataFrame:
    """The containers of ``members`` with more than ``size`` sequences, and the turns that all of these share."""
    sizes = members.groupBy("container", "parent_conv_id", "depth", "words").agg(
        F.count(F.lit(1)).alias("sequences"),
        F.sum("n").alias("n_convs"),
        F.min("conv_id").alias("first"),
        F.min(F.struct("rest", "ends_sha256")).alias("least"),
        F.max("rest").alias("last"),
    )
    large = sizes.filter(F.col("sequences") > size).withColumn("shared", _shared_turns(F.col("least.rest"), F.col("last")))
    own = F.array(F.col("words").cast("bigint"))
    passed = F.transform(F.slice("least.rest", F.lit(1), F.col("shared")), lambda t: t.words.cast("bigint"))
    return large.select(
        "container", "parent_conv_id", "depth", "first", "n_convs", "shared", F.concat(own, passed).alias("node_words"),
        # A sequence that ends where the others part is a prefix of them all, so it comes first.
        F.when(F.size("least.rest") == F.col("shared"), F.col("least.ends_sha256")).alias("ends_sha256"),
    )


def _sweep(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The nodes of containers whose sequences come container by container and sorted.

    A node is given out once its parent is complete, as only then the parent's
    least conversation is known.
    """
    container, above, ids, open_nodes = None, None, [], []

    def close() -> Iterator[tuple]:
        node = open_nodes.pop()
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["n"] - 1) * node["words"]
        yield from ((conv, depth, node["conv"], *rest) for conv, depth, *rest in node["children"])
        done = (node["conv"], node["depth"], node["n"], len(node["children"]), node["leaves"], node["saved"], node["ends"])
        if not open_nodes:
            yield (*done[:2], above, *done[2:], True)
            return
        parent = open_nodes[-1]
        parent["children"].append((*done, False))
        parent["conv"] = node["conv"] if parent["conv"] is None else min(parent["conv"], node["conv"])
        for total in ("n", "leaves", "saved"):
            parent[total] += node[total]

    def enter(depth: int, words: int) -> None:
        open_nodes.append({"depth": depth, "words": words, "conv": None, "n": 0, "leaves": 0, "saved": 0, "ends": None, "children": []})

    for key, parent, depth, words, conv, n, ends, rest in rows:
        path = [t["id"] for t in rest]
        if key != container:
            while open_nodes:
                yield from close()
            container, above, ids = key, parent, []
            enter(depth, words)
        common = next((i for i, (a, b) in enumerate(zip(ids, path)) if a != b), min(len(ids), len(path)))
        while len(open_nodes) > common + 1:
            yield from close()
        for turn in rest[common:]:
            enter(depth + len(open_nodes), turn["words"])
        ids, last = path, open_nodes[-1]
        last["n"] += n
        last["conv"] = conv if last["conv"] is None else min(last["conv"], conv)
        last["ends"] = ends
    while open_nodes:
        yield from close()


def _swept_nodes(members: DataFrame) -> DataFrame:
    """Every node of the containers; ``top`` marks the one that a container hangs on."""
    names = ("container", "parent_conv_id", "depth", "words", "conv_id", "n", "ends_sha256", "rest")
    kind = members.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, depth bigint, parent_conv_id {kind}, {TOTALS}, ends_sha256 string, top boolean"

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names)))
        held: list[tuple] = []
        for node in _sweep(rows):
            held.append(node)
            if len(held) == 10_000:
                yield as_batch(held)
                held = []
        if held:
            yield as_batch(held)

    id_type = {"bigint": pa.int64(), "int": pa.int32()}[kind]
    types = (id_type, pa.int64(), id_type, *[pa.int64()] * 4, pa.string(), pa.bool_())
    labels = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "top")

    def as_batch(nodes: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes), types)], names=labels)

    return members.select(*names).repartition("container").sortWithinPartitions("container", "rest").mapInArrow(sweep, schema)


def _upper_nodes(heads: DataFrame) -> DataFrame:
    """The nodes that burst containers have become: each container's top and the turns that its sequences share."""
    nodes = heads.select("*", F.posexplode("node_words").alias("step", "own_words"))
    below = Window.partitionBy("container").orderBy(F.desc("step"))
    last = F.col("step") == F.col("shared")
    return nodes.select(
        F.col("first").alias("conv_id"),
        (F.col("depth") + F.col("step")).alias("depth"),
        F.when(F.col("step") == 0, F.col("parent_conv_id")).otherwise(F.col("first")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).alias("n_children"),
        "n_leaves",
        (F.col("saved_below") + (F.col("n_convs") - 1) * F.sum("own_words").over(below)).alias("saved_tokens"),
        F.when(last, F.col("ends_sha256")).alias("ends_sha256"),
        (F.col("step") == 0).alias("top"),
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, container_size: int = CONTAINER_SIZE) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node stands for a distinct sequence of first turns and is named by
    ``conv_id``, the least conversation that begins with it, and ``depth``, its
    number of turns; the root has none. ``parent_conv_id`` names the node above.
    ``n_convs`` conversations begin with the sequence; ``n_children`` nodes follow
    it and ``n_leaves`` of its subtree, itself included, have none below.
    ``saved_tokens`` are the words that its subtree holds once instead of once per
    conversation. ``ends_sha256`` is the digest of the ids, in ascending order and
    joined by commas, of the conversations that end here.

    Turns stand in order of ``turn``, nulls first, and those of equal number in
    order of a digest of role and text; repeated rows count as often as they
    occur. Null roles and texts are empty. ``conversations`` may list ids that
    have no turns. ``conv_id`` is an integer and never null. Other columns are
    ignored. Without any conversation there is no node.
    """
    shared_dir(turns.sparkSession)
    root = {"container": F.lit(""), "parent_conv_id": F.lit(None).cast(turns.schema["conv_id"].dataType), "depth": F.lit(0), "words": F.lit(0)}
    members = distinct_sequences(conversation_paths(turns, conversations)).withColumns(root).checkpoint()
    settled, bursts = [], []
    while True:
        large = _burst(members, container_size).checkpoint()
        if large.isEmpty():
            settled.append(members)
            break
        bursts.append(large)
        settled.append(members.join(large, "container", "left_anti"))
        moved = members.select("container", "conv_id", "n", "ends_sha256", "rest").join(
            large.select("container", "first", (F.col("depth") + F.col("shared")).alias("branch"), "shared"), "container"
        )
        turn = F.get("rest", F.col("shared"))
        members = moved.filter(F.size("rest") > F.col("shared")).select(
            F.concat_ws("/", "first", "branch", turn.id).alias("container"),
            F.col("first").alias("parent_conv_id"),
            (F.col("branch") + 1).alias("depth"),
            turn.words.alias("words"),
            "conv_id", "n", "ends_sha256",
            F.slice("rest", F.col("shared") + 2, F.size("rest")).alias("rest"),
        ).checkpoint()
    rows = settled[0].select(*members.columns)
    for part in settled[1:]:
        rows = rows.unionByName(part)
    nodes = _swept_nodes(rows)
    if bursts:
        nodes = nodes.checkpoint()
    for large in reversed(bursts):
        below = nodes.filter("top").groupBy(F.col("parent_conv_id").alias("first"), (F.col("depth") - 1).alias("branch")).agg(
            F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_below")
        )
        heads = large.withColumn("branch", (F.col("depth") + F.col("shared")).cast("bigint")).join(below, ["first", "branch"])
        nodes = nodes.unionByName(_upper_nodes(heads).checkpoint())
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)).drop("top")
