"""Joining documents whose sets of five-word shingles are similar.

Documents with the same set are one node.  Nodes that share one of sixteen min-hashes
meet in a tile, sorted by set size.  Where a common phrase brings too many together,
those that share two such min-hashes meet instead.  Short signatures of the sets, 64
bytes whatever their size, tell pairs that have little in common.  All others form
candidate groups, for which alone the shingles themselves are gathered and intersected.
Only links that join what isn't joined yet are looked for, so a group of copies takes
about one comparison per member, not one per pair.

Two sets of similarity 0.8 share no min-hash with a chance of 0.2 ** 16 (7e-12), and
no more than one with a chance of 4e-10; the candidate groups are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoframe.llm.bloom import split_by_list
from odoframe.llm.components import connect
from odoframe.llm.scratch import Scratch
from odoframe.llm.tokens import member, scramble, shingle_hashes, word_hashes

LEAST_PERCENT = 80
SALTS = scramble(np.arange(1, 17, dtype=np.uint64)[:, None])
#: Where the quarters of the range of shingle hashes start; a signature has one byte per salt and quarter.
QUARTERS = np.arange(4, dtype=np.uint64) << np.uint64(62)
#: Nodes with one min-hash that a task compares by signature; more meet by pairs of min-hashes.
TILE_NODES = 2_000
#: So many times more nodes with the same two min-hashes are compared by signature; still more are one candidate group as they are.
PAIRED = 10
#: Shingles of one candidate group that a task holds; larger groups are dealt to several tasks.
TASK_SHINGLES = 4_000_000


def shingle_set(text: str | None) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text)))


def _node(shingles: np.ndarray) -> int:
    """The set's own hash, as a signed number."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _min_hashes(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The least of the shingles in each salt's order, and a signature: a byte of the least of each quarter, 0 for an empty one."""
    least = np.full((len(SALTS), len(QUARTERS)), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1 << 16):  # a stretch of a long text at a time
        stretch = shingles[start:start + (1 << 16)]
        cuts = [*stretch.searchsorted(QUARTERS).tolist(), len(stretch)]
        mixed = scramble(stretch[None, :] ^ SALTS)
        for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
            if low < high:
                least[:, k] = np.minimum(least[:, k], mixed[:, low:high].min(1))
    marks = np.where(least == np.iinfo(np.uint64).max, 0, scramble(least) % np.uint64(255) + np.uint64(1))
    return scramble(least.min(1), 1 << 40).astype(np.int64), marks.astype(np.uint8).tobytes()


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch.id, batch.text, strict=True):
            found = shingle_set(text)
            rows.append((doc, len(found), _node(found), *_min_hashes(found)) if len(found) else (doc, 0, None, None, None))
        # a column of whole numbers and nulls would else go through floating point
        yield pd.DataFrame(rows, columns=["id", "n", "node", "hashes", "signature"], dtype=object)


def spanning_labels(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Labels each of ``count`` members with the first member of its component.

    ``linked`` tells which of the given members one is linked to; it is only asked
    about members that no component has reached yet.
    """
    labels, left = np.arange(count), np.arange(count)
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            hits = linked(reached.pop(), left)
            labels[left[hits]] = first
            reached.extend(left[hits])
            left = left[~hits]
    return labels


def _needed(a: int, b: np.ndarray) -> np.ndarray:
    """Least overlap that makes sets of these sizes similar enough."""
    return -(-LEAST_PERCENT * (a + b) // (100 + LEAST_PERCENT))


def _alike(n: np.ndarray, marks: np.ndarray, other_n: np.ndarray, other_marks: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes and signatures may be similar.

    Two sets agree in about as many bytes as their similarity says.  Half of what a similar pair is
    expected to have is asked for, and less of small sets, as these may fill quarters unevenly.
    """
    either = np.count_nonzero(marks | other_marks, axis=1)
    same = np.count_nonzero((marks == other_marks) & (marks > 0), axis=1)
    return (_needed(n, other_n) <= np.minimum(n, other_n)) & (8 * same >= np.where(np.minimum(n, other_n) < 64, 2, 3) * either)


def _link_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges of the tiles in rows sorted by ``hash``.  Most tiles have two nodes; those of a batch are compared at once."""
    for batch in _whole_groups(batches, "hash", together=True):
        keys, nodes, sizes = batch.hash.to_numpy(), batch.node.to_numpy(), batch.n.to_numpy()
        marks = np.frombuffer(b"".join(batch.signature), np.uint8).reshape(len(batch), -1)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.diff(starts, append=len(batch))
        one = starts[counts == 2]
        one = one[_alike(sizes[one], marks[one], sizes[one + 1], marks[one + 1])]
        first, other = [nodes[one]], [nodes[one + 1]]
        for start, count in zip(starts[counts > 2], counts[counts > 2], strict=True):
            n, m, tile = sizes[start:start + count], marks[start:start + count], nodes[start:start + count]
            labels = spanning_labels(count, lambda i, others, n=n, m=m: _alike(n[i], m[i], n[others], m[others]))
            joined = labels != np.arange(count)
            first.append(tile[labels[joined]])
            other.append(tile[joined])
        yield pd.DataFrame({"a": np.concatenate(first), "b": np.concatenate(other)})


def _link_shingles(group: pd.DataFrame) -> np.ndarray:
    sets = [np.frombuffer(s, np.uint64) for s in group.shingles]
    sizes = group.n.to_numpy()

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        need = _needed(sizes[i], sizes[others])
        hits = need <= np.minimum(sizes[i], sizes[others])
        hits[hits] = [member(sets[k], sets[i]).sum() >= least for k, least in zip(others[hits], need[hits], strict=True)]
        return hits

    return spanning_labels(len(group), linked)


def _whole_groups(batches: Iterator[pd.DataFrame], key: str, together: bool = False) -> Iterator[pd.DataFrame]:
    """The groups of rows sorted by ``key``, also those that go over several batches; ``together`` gives a batch's groups as one."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if together:
            cuts = np.unique([*cuts[:1], *cuts[-1:]])
        for part in np.split(np.arange(len(batch)), cuts):
            if not len(part):
                continue
            if held and held[0][key].iat[0] != keys[part[0]]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[part[0]:part[-1] + 1])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def _links(rows: DataFrame, key: str, label: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Edges (``a``, ``b``) from the first member of each component to the others, in every group of ``key``."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(batches, key):
            if len(group) > 1:
                nodes, labels = group.node.to_numpy(), label(group)
                other = labels != np.arange(len(labels))
                yield pd.DataFrame({"a": nodes[labels[other]], "b": nodes[other]})

    return rows.repartition(key).sortWithinPartitions(key, "n").mapInPandas(link, "a long, b long")


def _meetings(met: DataFrame) -> DataFrame:
    """The rows (``hash``, ``node``) whose hash others have too, with the number of ``nodes`` that do and the ``first`` of them."""
    return met.join(met.groupBy("hash").agg(F.count("*").alias("nodes"), F.min("node").alias("first")).where("nodes > 1"), "hash")


def _candidate_links(nodes: DataFrame, scratch: Scratch, tile_nodes: int) -> DataFrame:
    """Edges between nodes that may be similar.

    Whoever shares a min-hash with few others meets them by it.  So nodes that a crowded
    min-hash alone brings together need not meet, unless they share another crowded one.
    """
    met = scratch.write(_meetings(nodes.select("node", F.explode("hashes").alias("hash"))), "meetings")
    tiles = met.where(F.col("nodes") <= tile_nodes).select("hash", "node")
    crowded = met.where(F.col("nodes") > tile_nodes).groupBy("node").agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
    pairs = F.flatten(F.transform("hashes", lambda one, at: F.transform(F.slice("hashes", at + 2, F.size("hashes")), lambda other: F.xxhash64(one, other))))
    paired = scratch.write(_meetings(crowded.select("node", F.explode(pairs).alias("hash"))), "paired-meetings")
    tiles = tiles.unionByName(paired.where(F.col("nodes") <= PAIRED * tile_nodes).select("hash", "node"))
    crowds = paired.where(F.col("nodes") > PAIRED * tile_nodes).select(F.col("first").alias("a"), F.col("node").alias("b"))
    tiles = tiles.join(nodes.select("node", "n", "signature"), "node")
    return crowds.unionByName(tiles.repartition("hash").sortWithinPartitions("hash", "n").mapInPandas(_link_tiles, "a long, b long"))


def _exact_links(small: DataFrame, large: DataFrame | None, scratch: Scratch) -> DataFrame:
    """Edges between similar members of each ``group`` that suffice to connect what is linked.

    ``large`` has the groups that are too large for one task; they are cut into ``parts``.
    All parts also get the same few members, the hubs, which connect what is alike.
    Whatever is still apart from the group's largest component then meets every part.
    """
    small = _links(small, "group", _link_shingles)
    if large is None:
        return small
    large = large.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))

    def meet(rows: DataFrame) -> DataFrame:
        return _links(rows.withColumn("meeting", F.xxhash64("group", "part", "block")).select("meeting", "node", "n", "shingles"), "meeting", _link_shingles)

    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    hubs = large.where(F.pmod(F.xxhash64("node", F.lit(1)), 2 * F.col("parts")) == 0).withColumn("part", everywhere)
    near = scratch.write(meet(large.unionByName(hubs).withColumn("block", F.lit(0))), "links-by-hubs")
    labels = large.select("group", "node", "parts").join(connect(near, scratch, "hubs"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = labels.groupBy("group", "component").agg(F.count("*").alias("nodes"))
    largest = counts.groupBy("group").agg(F.max_by("component", F.struct("nodes", "component")).alias("largest"))
    apart = scratch.write(labels.join(largest, "group").where("component != largest").select("node").distinct(), "apart")
    if apart.isEmpty():
        return small.unionByName(near)
    rest = large.join(apart, "node").withColumn("block", F.pmod(F.xxhash64("node", F.lit(2)), F.col("parts")))
    blocks = rest.select("group", "block").distinct()
    meetings = large.join(blocks, "group").unionByName(rest.withColumn("part", everywhere))
    return small.unionByName(near).unionByName(meet(meetings))


def join_similar(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", tile_nodes: int = TILE_NODES, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if their shingles in common are 80% or more of all their
    shingles; ``component_id`` is the smallest id reachable by links.  A text of one to
    four words has one shingle, all its words; null and blank texts have none and are
    linked with nothing.  Repeated rows are linked like any copies.
    """
    scratch = Scratch(docs.sparkSession, "jaccard-join")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    summaries = scratch.write(texts.mapInPandas(_summaries, f"id {id_type}, n long, node long, hashes array<long>, signature binary"), "summaries")
    sets = summaries.where("node is not null")
    firsts = scratch.write(sets.groupBy("node").agg(F.min("id").alias("first_id"), F.first("n").alias("n")), "firsts")
    nodes = scratch.write(sets.select("node", "n", "hashes", "signature").dropDuplicates(["node"]), "nodes")
    groups = connect(_candidate_links(nodes, scratch, tile_nodes), scratch, "candidates").withColumnRenamed("component", "group")
    scratch.drop("nodes", "meetings", "paired-meetings")

    chosen = groups.join(firsts, "node")
    sizes = chosen.groupBy("group").agg(F.ceil(F.sum("n") / task_shingles).alias("parts"))
    wanted = scratch.write(chosen.join(sizes, "group").select("node", "group", "parts", F.col("first_id").alias("id")), "wanted")

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = batch.text.map(shingle_set)
            same = batch.node.to_numpy() == sets.map(_node).to_numpy()  # ids may be repeated with other texts
            yield pd.DataFrame({"group": batch.group, "parts": batch.parts, "node": batch.node, "n": sets.map(len), "shingles": sets.map(np.ndarray.tobytes)})[same]

    def members(listed: DataFrame) -> DataFrame:
        _, possible = split_by_list(texts, F.col("id"), listed, "id")
        return possible.join(listed, "id").mapInPandas(gather, "group long, parts long, node long, n long, shingles binary")

    oversized = wanted.where("parts > 1")
    large = None if oversized.isEmpty() else scratch.write(members(oversized), "members")
    labels = connect(_exact_links(members(wanted.where("parts = 1")), large, scratch), scratch, "links")

    reached = labels.join(firsts, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = labels.join(reached, "component").select("node", "component_id")
    named = scratch.write(firsts.join(linked, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id")), "named")
    result = scratch.write(summaries.select("id", F.col("n").alias("n_shingles"), "node").join(named, "node", "left")
                           .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")), "result")
    scratch.drop("summaries", "firsts", "wanted", "members", "named")
    return result
