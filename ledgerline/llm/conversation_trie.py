"""Shared beginnings of conversations, as a burst trie.

Every distinct beginning, a sequence of first turns, is a node. Turns are
known by 128-bit ids. Equal conversations are first put together, however many
they are. Then all sequences start in one container under the root. A
container with too many turns bursts: its sequences' common beginning becomes
trie nodes, and the turn in which they first differ deals them out to new
containers. Containers of bounded size remain. They are dealt to shards, where
their sequences lie sorted, and each is swept into its nodes in one pass.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import join_apart
from ledgerline.workspace import cut_lineage

#: Turns in a container, beyond which it bursts.
MOST_TURNS = 20_000
#: Conversation ids whose digits are joined at a time.
IDS_TOGETHER = 4096
NOTHING = hashlib.sha256(b"").hexdigest()

NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends_sha256 string"
)


def turn_id(role: Column, text: Column) -> Column:
    """A 128-bit id of a turn; equal only for equal roles and texts."""
    written = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.substring(F.sha2(written.cast("binary"), 256), 1, 32))


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``ids`` and ``lengths``: each conversation's turns in order, after a textless root turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", turn_id(role, text).alias("id"), F.length(text).alias("length"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        without = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(without, allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))
    return (
        rows.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(ordered.alias("turns"))
        .select(
            "conv_id",
            F.concat(F.array(F.lit(b"")), F.col("turns.id")).alias("ids"),
            F.concat(F.array(F.lit(0)), F.col("turns.length")).alias("lengths"),
        )
    )


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the parts of each sequence together, hashing the conversations' ids as they come."""
    last, digest = None, None

    def ended() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([last | {"ends": digest.hexdigest()}], schema=_SEQUENCES)

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            written = row.pop("written").encode()
            if last is not None and row["ids"] == last["ids"]:
                digest.update(b"," + written)
                last["n"] += row["n"]
                last["conv"] = min(last["conv"], row["conv"])
                continue
            if last is not None:
                done.append(ended())
            last, digest = row, hashlib.sha256(written)
        yield from done
    if last is not None:
        yield ended()


_SEQUENCES = pa.schema([
    ("ids", pa.list_(pa.binary())), ("lengths", pa.list_(pa.int32())), ("n", pa.int64()), ("conv", pa.int64()), ("ends", pa.string()),
])


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """Each distinct sequence once: how many conversations it is (``n``), the smallest (``conv``), and all as a digest.

    A digest runs over the ids in order, so one task has to read the ids of
    equal conversations; it reads them as text, thousands at a time, and keeps none.
    """
    together = F.floor(F.col("conv_id") / F.lit(IDS_TOGETHER)).alias("part")
    parts = conversations.groupBy("ids", together).agg(
        F.first("lengths").alias("lengths"),
        F.count(F.lit(1)).alias("n"),
        F.min("conv_id").alias("conv"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("written"),
    )
    in_order = parts.repartition("ids").sortWithinPartitions("ids", "part")
    return in_order.select("ids", "lengths", "n", "conv", "written").mapInArrow(
        _hashed_ends, "ids array<binary>, lengths array<int>, n long, conv long, ends string"
    )


def _large_containers(rows: DataFrame, most: int) -> DataFrame:
    """The heads of containers with more than ``most`` turns, and what all their sequences share."""
    first = F.min("ids")
    # The place of the first turn that differs is the length of what all share.
    differs = F.array_position(F.zip_with(first, F.max("ids"), lambda a, b: a.eqNullSafe(b)), F.lit(False))
    sizes = rows.groupBy("head").agg(
        *[F.first(c).alias(c) for c in ("above", "parent", "depth")],
        F.sum("n").alias("n_all"),
        F.min("conv").alias("smallest"),
        (differs - 1).cast("int").alias("shared"),
        F.min_by("lengths", "ids").alias("lengths"),
        # If a sequence ends where the others go on, it is the first in order.
        F.when(F.size(first) == differs - 1, F.min_by("ends", "ids")).alias("ends"),
        F.sum(F.size("ids")).alias("turns"),
        F.count(F.lit(1)).alias("sequences"),
    )
    large = sizes.where((F.col("turns") > most) & (F.col("sequences") > 1)).drop("turns", "sequences")
    return cut_lineage(large.withColumn("lengths", F.slice("lengths", 1, F.col("shared"))))


def _burst(rows: DataFrame, heads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Burst the containers under ``heads``: the rows of all others, and those of the new containers."""
    marked = cut_lineage(join_apart(rows, heads.select("head", "smallest", "shared"), "head", "left"))
    rest = lambda c: F.slice(c, F.col("shared") + 1, F.size(c)).alias(c)
    further = F.sha2(F.concat("head", F.element_at("ids", F.col("shared") + 1)), 256)
    dealt = marked.where(F.size("ids") > F.col("shared")).select(
        F.unhex(F.substring(further, 1, 32)).alias("head"),
        F.concat("above", F.array("head")).alias("above"),
        F.col("smallest").alias("parent"),
        (F.col("depth") + F.col("shared")).alias("depth"),
        rest("ids"), rest("lengths"), "n", "conv", "ends",
    )
    return marked.where(F.col("shared").isNull()).select(*rows.columns), dealt


def swept(rows: list[dict]) -> list[list]:
    """The nodes of one container, from its sequences in order; each is a list of the columns of ``NODES``.

    A node comes before those below it, so sums are passed up from the last to the first.
    """
    top = rows[0]
    nodes, above, path, before = [], [], [], []
    for row in rows:
        shared = 0
        for a, b in zip(before, row["ids"]):
            if a != b:
                break
            shared += 1
        del path[shared:]
        for at in range(shared, len(row["ids"])):
            above.append(path[-1] if path else None)
            path.append(len(nodes))
            # Until the end, the last text's length stands in the place of the saved tokens.
            nodes.append([row["conv"], top["depth"] + at, top["parent"], 0, 0, 0, row["lengths"][at], NOTHING])
        end = nodes[path[-1]]
        end[0], end[3], end[7] = min(end[0], row["conv"]), row["n"], row["ends"]
        before = row["ids"]
    saved = [0] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        node[5] = node[5] or 1
        node[6] = saved[i] + (node[3] - 1) * node[6]
        if above[i] is not None:
            parent = nodes[above[i]]
            parent[0] = min(parent[0], node[0])
            parent[3] += node[3]
            parent[4] += 1
            parent[5] += node[5]
            saved[above[i]] += node[6]
    for node, i in zip(nodes, above):
        if i is not None:
            node[2] = nodes[i][0]
    return nodes


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of containers that lie one after another; the top one of each also names the burst heads above it."""
    names = [c.split()[0] for c in NODES.split(",")]
    kinds = pa.schema([
        *[(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in names], ("above", pa.list_(pa.binary())),
    ])

    def nodes(container: list[dict]) -> pa.RecordBatch:
        found = swept(container)
        heads = [container[0]["above"], *[None] * (len(found) - 1)]
        return pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip([*zip(*found), heads], kinds)], schema=kinds)

    container = []
    for batch in batches:
        for row in batch.to_pylist():
            if container and row["head"] != container[0]["head"]:
                yield nodes(container)
                container = []
            container.append(row)
    if container:
        yield nodes(container)


def _burst_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes on the common beginnings of burst containers, from what lies below them.

    ``tops`` has a row for each container or burst head below another one:
    the heads ``above`` it, and its ``n_leaves`` and ``saved_tokens``.
    """
    below = (
        tops.select(F.posexplode("above").alias("at", "head"), F.size("above").alias("levels"), "n_leaves", "saved_tokens")
        .groupBy("head")
        .agg(
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_tokens"),
            F.count_if(F.col("at") == F.col("levels") - 1).alias("branches"),
        )
    )
    nodes = heads.join(below, "head").select("*", F.posexplode("lengths").alias("at", "length"))
    is_last = F.col("at") == F.col("shared") - 1
    return nodes.select(
        F.col("smallest").alias("conv_id"),
        (F.col("depth") + F.col("at")).alias("depth"),
        F.when(F.col("at") == 0, F.col("parent")).otherwise(F.col("smallest")).alias("parent_conv_id"),
        F.col("n_all").alias("n_convs"),
        F.when(is_last, F.col("branches")).otherwise(F.lit(1)).alias("n_children"),
        "n_leaves",
        (F.col("saved_tokens") + _saved(F.slice("lengths", F.col("at") + 1, F.col("shared")))).alias("saved_tokens"),
        F.when(is_last & F.col("ends").isNotNull(), F.col("ends")).otherwise(F.lit(NOTHING)).alias("ends_sha256"),
    )


def _saved(lengths: Column) -> Column:
    """What the nodes of a common beginning save by themselves."""
    return (F.col("n_all") - 1) * F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_turns: int = MOST_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. A conversation's turns follow ``turn``, null first, and of
    equal ones an order of their contents. Null roles and texts count as
    empty; rows without a ``conv_id`` are left out. ``conversations`` names
    further ``conv_id``s, which may have no turns. A conversation's turn ids
    are held together in one task.

    Returns ``conv_id``, the smallest conversation that begins so, ``depth``,
    the number of turns, ``parent_conv_id``, that of the beginning one turn
    shorter (null for the root), ``n_convs``, the conversations that begin
    so, ``n_children``, ``n_leaves``, the nodes without children from here
    on, ``saved_tokens``, what sharing saves from here on (for each node, its
    last text's length for all conversations but one), and ``ends_sha256``, a
    digest of the ids of the conversations that end here. An empty table has
    no beginnings.
    """
    sequences = distinct_sequences(turn_sequences(turns, conversations))
    rows = cut_lineage(sequences.select(
        F.lit(b"").alias("head"),
        F.array().cast("array<binary>").alias("above"),
        F.lit(None).cast("long").alias("parent"),
        F.lit(0).alias("depth"),
        "ids", "lengths", "n", "conv", "ends",
    ))
    containers, bursts = [], []
    while not (heads := _large_containers(rows, most_turns)).isEmpty():
        small, rows = _burst(rows, heads)
        containers.append(small)
        bursts.append(heads)
    containers.append(rows)
    together = containers[0]
    for more in containers[1:]:
        together = together.unionByName(more)
    found = cut_lineage(
        together.repartition("head").sortWithinPartitions("head", "ids").mapInArrow(_sweep, NODES + ", above array<binary>")
    )
    nodes = found.drop("above")
    if not bursts:
        return nodes
    heads = bursts[0]
    for more in bursts[1:]:
        heads = heads.unionByName(more)
    own = heads.select("above", F.lit(0).cast("long").alias("n_leaves"), _saved(F.col("lengths")).alias("saved_tokens"))
    tops = found.where(F.col("above").isNotNull()).select("above", "n_leaves", "saved_tokens").unionByName(own)
    return nodes.unionByName(_burst_nodes(heads, tops))
