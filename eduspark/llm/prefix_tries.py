"""Prefix trie of conversations: what many conversations share from their start.

A turn becomes a record of fixed size, so a conversation is the string of its
records and sorts next to those that start alike. Equal conversations collapse
first. The sorted ones are cut into shards, runs of neighbours wherever they lie;
each shard numbers its turns densely, packs its trie into the BASE and CHECK arrays
of a double-array trie, walks its conversations through them and sums up every node.
Only the nodes above a cut lie in several shards. Their sums are merged
afterwards; each conversation and node is counted in one shard alone, so that
they add up."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .stored import stored

#: Bytes of a turn's record: a digest of role and text, then the size of the text.
DIGEST, RECORD = 16, 24
NO_ENDS = hashlib.sha256(b"").hexdigest()

SORTED = "part int, at long, before int, after int, path binary, n long, least long, ends string"
NODE = T.StructType().add("node", "binary").add("parent", "binary").add("conv_id", "long").add(
    "depth", "long").add("parent_conv_id", "long").add("n_convs", "long").add("n_children", "long").add(
    "n_leaves", "long").add("saved_bytes", "long").add("ends_sha256", "string")
OUT = NODE.names[2:]


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id and path, its turns' records in order, of every conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    record = F.concat(F.md5(F.concat_ws(":", F.octet_length(role), F.concat(role, text))),
                      F.lpad(F.hex(F.octet_length(text)), 2 * (RECORD - DIGEST), "0"))
    said = turns.select("conv_id", F.struct("turn", record.alias("record")).alias("t"))
    all_ids = conversations.select("conv_id", F.lit(None).cast(said.schema["t"].dataType).alias("t"))
    return (said.unionByName(all_ids).where("conv_id is not null")
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.record", "")).alias("path")))


def _ends(paths: DataFrame) -> DataFrame:
    """path_id, n, least and ends: for each distinct path its conversations, the
    smallest, and the digest of all in order. Ids are sorted and joined in many
    tasks; only the joined text of a path passes through a single one, piece by piece."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                path, ids = batch["path_id"], batch["conv_id"]
                starts = np.flatnonzero(np.concatenate([[True], pc.not_equal(path[1:], path[:-1]).to_numpy(False)]))
                lists = pa.ListArray.from_arrays(pa.array([*starts, len(ids)], pa.int32()), ids.cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [path.take(pa.array(starts)), pa.array(np.diff(starts, append=len(ids))),
                     ids.take(pa.array(starts)), pc.binary_join(lists, ",")], ["path_id", "n", "least", "ids"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for path, n, least, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now and now[0] == path:
                    now[1] += n
                    now[3].update(f",{ids}".encode())
                else:
                    done += [now] if now else []
                    now = [path, n, least, hashlib.sha256(ids.encode())]
            yield rows(done)
            done = []
        yield rows([now] if now else [])

    def rows(done: list) -> pa.RecordBatch:
        path, n, least, sha = zip(*done, strict=True) if done else ((),) * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(path, pa.binary()), pa.array(n, pa.int64()), pa.array(least, pa.int64()),
             pa.array([x.hexdigest() for x in sha], pa.string())], ["path_id", "n", "least", "ends"])

    order = ["path_id", "conv_id"]
    pieces = (paths.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(joined, "path_id binary, n long, least long, ids string"))
    return (pieces.repartition("path_id").sortWithinPartitions("path_id", "least")
            .mapInArrow(digested, "path_id binary, n long, least long, ends string"))


def _records(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Records of all paths as three numbers each, and where each path begins."""
    _, offsets, data = paths.buffers()
    offsets = np.frombuffer(offsets, "i4", len(paths) + 1, paths.offset * 4)
    records = np.frombuffer(data or b"", "u8", int(offsets[-1] - offsets[0]) // 8, int(offsets[0]))
    return records.reshape(-1, RECORD // 8), (offsets - offsets[0]) // RECORD


def common_turns(paths: pa.Array) -> np.ndarray:
    """Turns that each path but the first has in common with the one before it."""
    records, starts = _records(paths)
    sizes = np.minimum(np.diff(starts)[1:], np.diff(starts)[:-1])
    # One more place for each pair, at which it counts as different.
    begin = np.cumsum(sizes + 1) - sizes - 1
    place = np.arange((sizes + 1).sum()) - np.repeat(begin, sizes + 1)
    inside = place < np.repeat(sizes, sizes + 1)
    a, b = (np.repeat(at, sizes + 1)[inside] + place[inside] for at in (starts[:-2], starts[1:-1]))
    same = np.zeros(len(place), bool)
    same[inside] = (records[a] == records[b]).all(1)
    return np.minimum.reduceat(np.where(same, len(place), place), begin) if len(begin) else sizes


def _sorted_paths(paths: DataFrame) -> DataFrame:
    """Distinct paths in order, each with the turns it shares with its neighbours
    within the same part (null at the ends of a part)."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, before, held = TaskContext.get().partitionId(), 0, None, None

        def rows(batch: pa.RecordBatch, shared: list) -> pa.RecordBatch:
            n = len(batch)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part, "i4")), pa.array(np.arange(at, at + n)), pa.array(shared[:-1], pa.int32()),
                 pa.array(shared[1:], pa.int32()), *batch.columns],
                ["part", "at", "before", "after", *batch.schema.names])

        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if len(batch) > 1:
                shared = common_turns(batch["path"]).tolist()
                yield rows(batch[:-1], [before, *shared])
                at, before = at + len(batch) - 1, shared[-1]
            held = batch[-1:] if len(batch) else held
        if held is not None:
            yield rows(held, [before, None])

    return stored(paths.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(compared, SORTED), "paths")


@F.arrow_udf(T.IntegerType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([int(common_turns(pa.array([a.as_py(), b.as_py()], pa.binary()))[0]) if a.is_valid else -1
                     for a, b in zip(left, right, strict=True)], pa.int32())


def _part_edges(paths: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """For each part the turns that its first path shares with the part before, and
    its last one with the part after; -1 where there is none. There are as many
    parts as tasks that sorted the paths."""
    ends = paths.where("before is null or after is null").select("part", "at", "before", "path")
    edges = (ends.withColumn("last", F.lag("path").over(Window.orderBy("part", "at"))).where("before is null")
             .select("part", _common("last", "path").alias("n")).orderBy("part").collect())
    before = {r.part: r.n for r in edges}
    return before, dict(zip(before, [*list(before.values())[1:], -1], strict=False))


def pack(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BASE and CHECK of the trie of sorted sequences of numbers.

    ``ids`` holds all sequences, ``starts`` where each begins, and the end. Node 0 is
    the root. The child of node s by number c is t = BASE[s] + c, if CHECK[t] = s.
    Level by level, nodes with several children take the first place where all fit;
    single children fill the gaps. BASE may be negative."""
    room = 2 * (len(ids) + int(ids.max(initial=0)) + 2)
    base, check = np.zeros(room, "i8"), np.full(room, -1, "i8")
    free = np.ones(room, bool)
    free[0], low, depth = False, 1, 0
    length = np.diff(starts)
    active = np.flatnonzero(length > 0)
    node = np.zeros(len(length), "i8")
    while len(active):
        parent, number = node[active], ids[starts[active] + depth]
        new = np.concatenate([[True], (parent[1:] != parent[:-1]) | (number[1:] != number[:-1])])
        child = np.flatnonzero(new)
        first = np.flatnonzero(np.concatenate([[True], np.diff(parent[child]) != 0]))
        count = np.diff(first, append=len(child))
        for k in np.flatnonzero(count > 1).tolist():
            numbers = number[child[first[k]:first[k] + count[k]]]
            base[parent[child[first[k]]]] = at = _fit(free, low, numbers)
            free[at + numbers] = False
            if at + 2 * int(ids.max()) + 2 * len(ids) >= len(free):
                more = len(free)
                base, check = np.concatenate([base, np.zeros(more, "i8")]), np.concatenate([check, np.full(more, -1, "i8")])
                free = np.concatenate([free, np.ones(more, bool)])
        single = child[first[count == 1]]
        gaps = low + np.flatnonzero(free[low:])[:len(single)]
        base[parent[single]] = gaps - number[single]
        free[gaps] = False
        low += int(np.argmax(free[low:]))
        node[active] = base[parent] + number
        check[node[active]] = parent
        depth += 1
        active = active[length[active] > depth]
    return base, check


def _fit(free: np.ndarray, low: int, numbers: np.ndarray) -> int:
    """The least BASE that puts all ``numbers`` (ascending) on free places."""
    gaps = low + np.flatnonzero(free[low:len(free) - int(numbers[-1] - numbers[0])])
    step = max(1, (1 << 14) // len(numbers))
    for at in range(0, len(gaps), step):
        fits = free[gaps[at:at + step, None] + (numbers - numbers[0])].all(1)
        if fits.any():
            return int(gaps[at + np.argmax(fits)] - numbers[0])
    raise AssertionError("the arrays always have room behind the last node")


def _prefix_keys(path: bytes, turns: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``turns`` turns."""
    digest, keys = hashlib.md5(), []
    for k in range(turns + 1):
        keys.append(digest.digest())
        digest.update(path[k * RECORD:(k + 1) * RECORD])
    return keys


def shard_nodes(rows: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
    """Every node of a shard with its sums over the shard's conversations.

    ``rows`` (path, n, least, ends) are neighbours in the order of all paths;
    ``before`` and ``after`` are the turns shared with the paths around them, -1 where
    there is none. Nodes above a cut have a key in ``node``, and children of such
    nodes name them in ``parent``. A node above the first cut is counted as a child
    and as text said once by an earlier shard."""
    records, starts = _records(rows["path"])
    digests = np.ascontiguousarray(records[:, :2]).view(f"S{DIGEST}").ravel()
    ids = np.unique(digests, return_inverse=True)[1] + 1
    base, check = pack(ids, starts)
    length, size = np.diff(starts), records[:, 2].byteswap().astype("i8")

    n, least = rows["n"].to_numpy(), rows["least"].to_numpy()
    convs, conv_id = np.zeros(len(base), "i8"), np.full(len(base), np.iinfo("i8").max)
    text, node = np.zeros(len(base), "i8"), np.zeros(len(length), "i8")
    levels, active, cut_first, cut_last = [], np.arange(len(length)), [0], [0]
    while True:
        at = node[active]
        np.add.at(convs, at, n[active])
        np.minimum.at(conv_id, at, least[active])
        levels.append(at[np.concatenate([[True], at[1:] != at[:-1]])])
        depth = len(levels)
        active = active[length[active] >= depth]
        if not len(active):
            break
        turn = starts[active] + depth - 1
        step = base[node[active]] + ids[turn]
        assert (check[step] == node[active]).all()
        node[active], text[step] = step, size[turn]
        if length[0] >= depth:
            cut_first.append(int(node[0]))
        if length[-1] >= depth:
            cut_last.append(int(node[-1]))

    owned = np.ones(len(base), bool)
    owned[cut_first[:before + 1]] = False
    children, ends = np.zeros(len(base), "i8"), np.zeros(len(base), "i8")
    within = np.zeros(len(base), bool)
    for level in levels[1:]:
        np.add.at(children, check[level], owned[level])
        within[check[level]] = True
    leaves = np.zeros(len(base), "i8")
    leaves[node] = ~within[node]
    if after == length[-1]:
        leaves[node[-1]] = 0
    saved = text * (convs - owned)
    for level in levels[:0:-1]:
        np.add.at(leaves, check[level], leaves[level])
        np.add.at(saved, check[level], saved[level])

    keys = {}
    for cut, turns, row in ((cut_first, before, 0), (cut_last, after, -1)):
        if turns >= 0:
            keys |= zip(cut, _prefix_keys(rows["path"][row].as_py(), turns))
    ends[node] = np.arange(len(node)) + 1
    nodes = np.concatenate(levels)
    depth = np.repeat(np.arange(len(levels)), [len(x) for x in levels])
    parent = check[nodes]
    cut = np.isin(parent, list(keys))
    found = pa.array(ends[nodes] - 1, mask=ends[nodes] == 0)
    return pa.RecordBatch.from_arrays([
        pa.array([keys.get(x) for x in nodes.tolist()], pa.binary()),
        pa.array([keys.get(x) for x in parent.tolist()], pa.binary()),
        pa.array(conv_id[nodes]), pa.array(depth), pa.array(conv_id[parent], mask=cut | (depth == 0)),
        *(pa.array(x[nodes]) for x in (convs, children, leaves, saved)), rows["ends"].take(found)], NODE.names)


def _nodes(paths: DataFrame) -> DataFrame:
    first, last = _part_edges(paths)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, at = batch["part"].to_numpy(), batch["at"].to_numpy()
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(at) != 1)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if b > a:
                    rows = batch[a:b]
                    before, after = rows["before"][0].as_py(), rows["after"][-1].as_py()
                    yield shard_nodes(rows, first[int(part[a])] if before is None else before,
                                      last[int(part[a])] if after is None else after)

    return stored(paths.mapInArrow(scan, NODE), "nodes")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``
    (conv_id, turn, role, text), from the empty one at depth 0 to whole ones.

    A beginning of d turns is a node of depth d; its members are the conversations
    that begin so. Returned are, as numbers, conv_id (the smallest member), depth,
    parent_conv_id (conv_id of the node one turn shorter; null at depth 0), n_convs
    (members), n_children, n_leaves (nodes at or below it that no conversation goes
    beyond), saved_bytes (UTF-8 bytes of text not repeated if the turns at or below
    it are kept once for all members), and ends_sha256, the digest of the ids of
    members that end there, ascending and joined by commas.

    Turns follow their number, null first; turns of one number have a fixed order.
    Null role or text is empty. ``conversations`` (conv_id) may name conversations
    without turns, which end at depth 0. Rows without a conv_id belong to no
    conversation. Repeated rows are repeated turns. Without any conversation the
    result is empty."""
    named = turns if conversations is None else conversations
    paths = stored(conversation_paths(turns, named).withColumn("path_id", F.unhex(F.md5("path"))), "conversations")
    distinct = paths.select("path_id", "path").dropDuplicates(["path_id"]).join(_ends(paths), "path_id")
    nodes = _nodes(_sorted_paths(distinct.select("path", "n", "least", "ends")))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    upper = stored(nodes.where("node is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
        .select(NODE.names), "upper-nodes")
    merged = nodes.where("node is null").unionByName(upper)
    parents = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper_id"))
    below = (merged.where("parent is not null").drop("parent_conv_id").join(parents, "parent")
             .withColumnRenamed("upper_id", "parent_conv_id"))
    return (merged.where("parent is null").select(OUT).unionByName(below.select(OUT))
            .fillna({"ends_sha256": NO_ENDS}))
