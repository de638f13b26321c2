"""Near-duplicate groups by an exact Jaccard join on word shingles.

Two texts are linked if their sets of word shingles have a Jaccard
similarity of at least a threshold; groups are what links connect. The join
loses no link and never lists all pairs of a group:

1. Shingles are put in a global order, the rarest first. Linked sets share one
   of the first few: so few that the rest alone is too small for a link.
   Shingles that no other text has need not be looked at.
2. Equal sets are one node, however many texts have them; nodes that share one
   of those first shingles form a cluster.
3. Clusters are cut into blocks of bounded size, and every two blocks of a
   cluster are joined with a prefix tree: sets are stored with the most common
   shingles first, sets with a common beginning share the overlap counted so
   far, and a branch is left as soon as the remaining lengths cannot reach the
   threshold. Each join returns links that connect its groups, not all links.

Defined results for odd input: a text without words, or null, has no shingles
and is alone; a text shorter than a shingle has one shingle; equal texts are in
one group; an empty table gives an empty result; other columns are not
returned. Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.session import materialize, ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Bounds of a block: sets, and shingles in all of them.
BLOCK_SETS = 256
BLOCK_SHINGLES = 200_000
# Characters of the texts whose shingles are counted together, and characters of
# all texts for each range of shingle hashes that is summed up in one step.
CHUNK_CHARS = 2_000_000
RANGE_CHARS = 8_000_000

# Odd constants that spread the bits of word hashes.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class WordHashes(dict):
    """64-bit hash of every word met, within a bound."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) > 300_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(31))
    values = values * MIX[0]
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, hashes: WordHashes, shingle_words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text.

    A text with fewer words than a shingle has one, of all its words.
    """
    # Lower-casing bytes changes the letters A to Z only.
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))
    if not words:
        return np.zeros(0, np.uint64)
    width = min(len(words), shingle_words)
    words = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for i in range(width):
        mixed = _mixed(mixed + words[i : i + count])
    return np.unique(mixed)


def node_of(shingles: np.ndarray) -> int | None:
    """Hash of a set; none for the empty one."""
    if not len(shingles):
        return None
    total = _mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles))
    return int(_mixed(total).view(np.int64)[0])


def first_shingles(shingles: np.ndarray, n_texts: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set, one of which every linked set has.

    A linked set shares at least ``percent`` of the shingles, so it cannot miss
    more than the rest. ``n_texts`` orders them; those of one text are left out.
    """
    alone = int((n_texts == 1).sum())
    n = len(shingles) - -(-len(shingles) * percent // 100) + 1 - alone
    order = np.lexsort((shingles, n_texts))
    return shingles[order[alone : alone + max(n, 0)]]


def enough_overlap(n_a, n_b, percent: int):
    """Smallest overlap of linked sets of these sizes."""
    return -(-(n_a + n_b) * percent // (100 + percent))


def tree_links(sets: list[np.ndarray], probes: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between ``sets`` and ``probes`` by a prefix tree over the sets.

    Returns the positions (set, probe) of all links. Pass the same list twice to
    link its sets with each other; each set is then also met by itself.
    """
    # Only shingles that two sets share can add to an overlap.
    distinct = sets if probes is sets else [np.unique(np.concatenate(side)) for side in (sets, probes)]
    shared, seen = np.unique(np.concatenate(distinct), return_counts=True)
    shared = shared[seen > 1]
    if not len(shared):
        return []
    inside = [_positions(shared, s) for s in sets]
    common = np.bincount(np.concatenate(inside), minlength=len(shared))
    order = np.empty(len(shared), np.int64)
    order[np.lexsort((shared, -common))] = np.arange(len(shared))
    paths = [np.sort(order[i]) for i in inside]
    sizes = np.array([len(s) for s in sets])
    tree = sorted(range(len(sets)), key=lambda i: paths[i].tolist())
    links = []
    step = max(1, 32_000_000 // len(shared))
    for first in range(0, len(probes), step):
        part = probes[first : first + step]
        # One row per shingle, so that a step down the tree reads one row.
        holds = np.zeros((len(shared), len(part)), np.uint8)
        for j, probe in enumerate(part):
            holds[order[_positions(shared, probe)], j] = 1
        lengths = np.array([len(p) for p in part])
        able = holds.sum(axis=0, dtype=np.int64)
        links += _walk(tree, paths, sizes, holds, lengths, able, first, percent)
    return links


def _positions(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return at[table[at] == values]


def _walk(tree, paths, sizes, holds, lengths, able, first, percent) -> list[tuple[int, int]]:
    """Visit all branches; a branch is a run of sets with a common beginning."""
    links, reach = [], np.array([len(path) for path in paths])
    stack = [(0, len(tree), 0, np.arange(len(lengths)), np.zeros(len(lengths), np.int64))]
    while stack:
        low, high, depth, alive, overlap = stack.pop()
        members = tree[low:high]
        rest = reach[members] - depth
        # The overlap can still grow by what is left of the longest path and of
        # the probe; the smallest set asks for the least.
        needed = enough_overlap(sizes[members].min(), lengths[alive], percent)
        keep = (overlap + rest.max() >= needed) & (able[alive] >= needed)
        alive, overlap = alive[keep], overlap[keep]
        if not len(alive):
            continue
        if len(members) == 1:
            path = paths[members[0]][depth:]
            total = overlap + holds[np.ix_(path, alive)].sum(axis=0, dtype=np.int64)
            linked = alive[total >= enough_overlap(sizes[members[0]], lengths[alive], percent)]
            links += [(members[0], first + int(j)) for j in linked]
            continue
        # Common beginning of the run: that of its first and last path.
        a, b = paths[members[0]][depth:], paths[members[-1]][depth:]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        same = int(differ[0]) if len(differ) else n
        if same:
            overlap = overlap + holds[np.ix_(a[:same], alive)].sum(axis=0, dtype=np.int64)
            depth += same
        start = low
        while start < high and reach[tree[start]] == depth:
            stack.append((start, start + 1, depth, alive, overlap))
            start += 1
        while start < high:
            value, end = paths[tree[start]][depth], start + 1
            while end < high and paths[tree[end]][depth] == value:
                end += 1
            stack.append((start, end, depth, alive, overlap))
            start = end
    return links


def spanning(links: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that connect what the ones before them do not."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for a, b in links:
        root_a, root_b = root(a), root(b)
        if root_a != root_b:
            parent[max(root_a, root_b)] = min(root_a, root_b)
            kept.append((a, b))
    return kept


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of the edges (a, b); the smallest node names it.

    Every round hangs the neighbours of each node under the smallest one, first
    the larger neighbours, then the smaller; a few rounds leave only stars.
    Each step is stored in the shared folder, which cuts the lineage and lets
    Spark split the join of a node with very many neighbours.
    """
    spark = edges.sparkSession
    larger = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    larger, before = materialize(spark, larger, "edges"), None
    while True:
        both = larger.union(larger.select("b", "a"))
        lowest = materialize(spark, both.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        down = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        down = materialize(spark, down.distinct(), "edges")
        lowest = materialize(spark, down.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        up = down.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = materialize(spark, up.union(lowest).distinct(), "edges")
        now = larger.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    names = larger.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return larger.select(F.col("a").alias("node"), F.col("b").alias("component")).union(names)


def _described(texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Per text: number of shingles, hash of the set, and its first shingles.

    The text comes along where it may have a link: with its smallest key in the
    chunk, if some of its first shingles are in other texts.

    Texts are dealt to chunks. A chunk sends each of its shingles once to the
    range of its hash, where the texts that have it are summed up over all
    chunks; what more than one text has is sent back to the chunks. A very
    common shingle is thus one number per chunk. Only the leading bits of the
    hashes are sent; where they are equal, shingles count as one.
    """
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = (chars // RANGE_CHARS).bit_length()
    short = lambda shingles: shingles >> np.uint64(32 - bits)
    chunks = F.pmod(F.xxhash64("key", F.length("text")), F.lit(1 + chars // CHUNK_CHARS))
    dealt = texts.select(chunks.alias("chunk"), "key", "text").groupBy("chunk")

    def count(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        sets = [short(shingle_set(text, hashes, shingle_words)) for text in group["text"]]
        values, n_texts = np.unique(np.concatenate(sets), return_counts=True)
        ranges, starts = np.unique(values >> np.uint64(32), return_index=True)
        parts = zip(np.split(values.astype(np.uint32), starts[1:]), np.split(n_texts.astype(np.uint32), starts[1:]))
        rows = [(key[0], int(r), v.tobytes(), n.tobytes()) for r, (v, n) in zip(ranges, parts)]
        return pd.DataFrame(rows, columns=["chunk", "range", "shingles", "n_texts"])

    def repeated(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(group["shingles"]), np.uint32)
        counts = np.frombuffer(b"".join(group["n_texts"]), np.uint32)
        distinct, place = np.unique(values, return_inverse=True)
        totals = np.bincount(place, counts, len(distinct)).clip(max=2**32 - 1).astype(np.uint32)[place]
        ends = np.cumsum([len(v) // 4 for v in group["shingles"]])[:-1]
        rows = []
        for chunk, part, total in zip(group["chunk"], np.split(values, ends), np.split(totals, ends)):
            rows.append((chunk, key[0], part[total > 1].tobytes(), total[total > 1].tobytes()))
        return pd.DataFrame(rows, columns=["chunk", "range", "shingles", "n_texts"])

    def describe(_: tuple, group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known, group = known.sort_values("range"), group.sort_values("key")
        ranges = np.repeat(known["range"].to_numpy(np.uint64), [len(v) // 4 for v in known["shingles"]])
        values = np.frombuffer(b"".join(known["shingles"]), np.uint32) | (ranges << np.uint64(32))
        totals = np.frombuffer(b"".join(known["n_texts"]), np.uint32).astype(np.int64)
        hashes, listed, sizes, nodes, firsts, kept = WordHashes(), set(), [], [], [], []
        for text in group["text"]:
            shingles, found = shingle_set(text, hashes, shingle_words), None
            node = node_of(shingles)
            if node is not None and node not in listed:
                listed.add(node)
                n_texts = np.ones(len(shingles), np.int64)
                if len(values):
                    at = np.minimum(np.searchsorted(values, short(shingles)), len(values) - 1)
                    n_texts = np.where(values[at] == short(shingles), totals[at], 1)
                found = first_shingles(shingles, n_texts, percent).view(np.int64)
            sizes.append(len(shingles))
            nodes.append(node)
            firsts.append(found)
            kept.append(text if found is not None and len(found) else None)
        numbers = pd.array(nodes, dtype="Int64")
        columns = {"key": group["key"].array, "n_shingles": sizes, "node": numbers, "firsts": firsts, "text": kept}
        return pd.DataFrame(columns)

    counts = dealt.applyInPandas(count, "chunk long, range long, shingles binary, n_texts binary")
    known = counts.groupBy("range").applyInPandas(repeated, "chunk long, range long, shingles binary, n_texts binary")
    return dealt.cogroup(known.groupBy("chunk")).applyInPandas(
        describe, "key long, n_shingles long, node long, firsts array<long>, text string"
    )


def _links(nodes: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links within clusters from (cluster, block, blocks, node, text)."""

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                sets = [shingle_set(text, hashes, shingle_words).tobytes() for text in part["text"]]
                yield part.drop(columns="text").assign(shingles=sets)

    def join(_, group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        own = group["own"].to_numpy()
        # Sets of a lower block meet those of a higher one, or all each other.
        left, right = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        lower = [sets[i] for i in left]
        upper = lower if left[0] == right[0] else [sets[i] for i in right]
        ids = group["node"].tolist()
        kept = spanning((ids[left[i]], ids[right[j]]) for i, j in tree_links(lower, upper, percent))
        return pd.DataFrame(kept, columns=["a", "b"], dtype=np.int64)

    sized = nodes.mapInPandas(shingles, "cluster long, block long, blocks long, node long, shingles binary")
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = sized.withColumn("partner", partner).select(
        "cluster",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        F.col("block").alias("own"),
        "node",
        "shingles",
    )
    return met.groupBy("cluster", "low", "high").applyInPandas(join, "a long, b long")


def near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_shingles, component_id) for every text.

    ``percent`` is the least similarity of a link, by shingles of
    ``shingle_words`` words; the smallest key of a group names it. The key must
    be a whole number.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    described = materialize(spark, _described(texts, percent, shingle_words), "shingle-sets")
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min("key").alias("first_key"), F.max("n_shingles").alias("n")
    )
    nodes = materialize(spark, nodes, "shingle-nodes")

    firsts = described.where("firsts is not null").select(F.explode("firsts").alias("shingle"), "node")
    lowest = firsts.groupBy("shingle").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b")
    lowest = materialize(spark, lowest.select("shingle", "a"), "shared-shingles")
    clusters = connected(firsts.join(lowest, "shingle").select("a", F.col("node").alias("b")))
    clusters = materialize(spark, clusters, "clusters")

    # Large clusters are cut into blocks; small ones share a block, as sets of
    # different clusters cannot be linked and leave the tree early.
    members = clusters.withColumnRenamed("component", "cluster").join(nodes, "node")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"))
    sizes = materialize(spark, sizes, "cluster-sizes")
    blocks = F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    totals = sizes.agg(F.sum("sets"), F.sum("shingles")).first()
    bins = 1 + max((totals[0] or 0) // (BLOCK_SETS // 2), (totals[1] or 0) // (BLOCK_SHINGLES // 2))
    placed = members.join(sizes.select("cluster", blocks.alias("blocks")), "cluster").select(
        F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bins))).alias("cluster"),
        F.pmod(F.xxhash64("node"), "blocks").alias("block"),
        "blocks",
        "node",
        F.col("first_key").alias("key"),
    )
    linkable = described.where("text is not null").select("node", "key", "text")
    links = materialize(spark, _links(placed.join(linkable, ["node", "key"]).select("cluster", "block", "blocks", "node", "text"), percent, shingle_words), "links")

    groups = connected(links).join(nodes, "node")
    names = materialize(spark, groups.groupBy("component").agg(F.min("first_key").alias("name")), "group-names")
    named = groups.join(names, "component").select("node", F.col("name").alias("linked_name"))
    named = nodes.join(named, "node", "left").select("node", F.coalesce("linked_name", "first_key").alias("component_id"))
    named = materialize(spark, named, "group-names")
    return described.join(named, "node", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")
    )
