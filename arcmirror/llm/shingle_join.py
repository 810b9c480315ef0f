"""Near-duplicate documents by the Jaccard similarity of their n-gram sets.

All sets follow one global order of n-grams, frequent ones last.  Few n-grams of
two similar sets are in only one of them, so early in that order there are three
in a row that both share (two, if the sets are very small).  Sets without such a
partner are done; the rest fall into blocks that no similar pair crosses.
Within a block, a prefix tree stores the ordered sets.  Each set walks the tree
once: sets with a common start share the overlap counted so far, and a subtree
goes unvisited when the n-grams left can no longer make up the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcmirror.llm.arrays import mix, slices, window_hashes, words_of
from arcmirror.llm.bitmaps import BITS, bitmap_of, is_set
from arcmirror.llm.components import components
from arcmirror.llm.storage import stored
from arcmirror.sources.tables import read_table

#: N-grams whose frequency is known to every task.  The bound only affects how
#: well the order separates documents, not which pairs are found.
FREQUENT = 50_000
#: N-grams in one prefix tree; larger blocks are split and joined part by part.
TREE_TOKENS = 1_500_000
#: Tokens on one edge of a prefix tree at most.
EDGE = 32
#: The least similarity for which two similar sets surely share a run.
LEAST_PERCENT = 67
ORDINARY = 2**62


def ordered_sets(texts: pa.Array, words: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct n-grams in the global order, and each text's first.

    ``frequent``: n-grams by falling frequency.  A text of fewer words has one
    n-gram, its whole sequence; one without words has none."""
    found = words_of(texts, lower=True)
    starts, tokens, rows = found.windows(words), found.hashes, found.rows
    grams, owner = window_hashes(tokens, words)[starts], rows[starts]
    counts = np.diff(found.first)
    for length in range(1, words):
        at = found.first[:-1][counts == length]
        grams = np.concatenate([grams, mix(window_hashes(tokens, length)[at], 77 + length)])
        owner = np.concatenate([owner, np.flatnonzero(counts == length)])
    keys = (grams >> np.uint64(2)).view(np.int64)
    if len(frequent):
        by_value = np.argsort(frequent)
        near = np.minimum(np.searchsorted(frequent, keys, sorter=by_value), len(frequent) - 1)
        keys = np.where(frequent[by_value[near]] == keys, ORDINARY + len(frequent) - by_value[near], keys)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def frequent_grams(batches, words: int) -> Iterator[pa.RecordBatch]:
    """N-grams of three documents or more of a slice, with their number."""
    for batch in slices(batches):
        keys, _ = ordered_sets(batch.column("text"), words, np.zeros(0, np.int64))
        values, counts = np.unique(keys, return_counts=True)
        often = counts > 2
        yield pa.record_batch({"gram": values[often], "n": counts[often]})


def run_heads(sizes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Lengths of runs, and how many runs of each length, from the start of a
    set on, hold one that every similar set has too.

    Two similar sets differ in at most d = n (100 - percent) / percent n-grams,
    n being the size of either.  The first r d + r n-grams of their union hold at
    least (r - 1) d + r common ones in at most d + 1 runs: one run has r.  Unions
    too small for that with r = 3 are large enough with r = 2.  Without a
    difference the sets are equal and need no run."""
    differences = sizes * (100 - percent) // percent
    unions = np.arange(3 * 100 // max(3 * percent - 200, 1) + 1)
    small = unions[3 * (unions * (100 - percent) // 100) + 3 > unions]
    small = small[small * (100 - percent) >= 100]
    for length, needed in ((3, differences > 0), (2, (differences > 0) & (sizes <= small.max(initial=0)))):
        yield length, np.where(needed, np.clip(sizes - length + 1, 0, length * differences + 1), 0)


def describe_sets(batches, words: int, percent: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's set size and set id, and the hashes of all n-gram runs
    among those of which a similar set shares one."""
    for batch in slices(batches):
        keys, first = ordered_sets(batch.column("text"), words, frequent)
        sizes = np.diff(first)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys.view(np.uint64), 3))])
        ids = mix(sums[first[1:]] - sums[first[:-1]], 4).view(np.int64)
        runs, owner = [], []
        for length, heads in run_heads(sizes, percent):
            runs.append(window_hashes(keys.view(np.uint64), length).view(np.int64)[_ranges(first[:-1], heads)])
            owner.append(np.repeat(np.arange(len(sizes)), heads))
        runs, owner = np.concatenate(runs), np.concatenate(owner)
        order = np.argsort(owner, kind="stable")
        bounds = np.searchsorted(owner[order], np.arange(len(sizes) + 1))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "row": batch.column("row"), "n": sizes.astype(np.int64), "set_id": ids,
            "head": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(runs[order]))})


def shared_runs(batches, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each set's runs that another set may have too."""
    for batch in batches:
        runs = batch.column("head").flatten()
        shared = is_set(bitmap, runs.to_numpy().view(np.uint64) >> np.uint64(64 - BITS))
        owner = np.repeat(np.arange(batch.num_rows), batch.column("head").value_lengths().to_numpy())
        yield pa.record_batch({"set_id": batch.column("set_id").take(pa.array(owner[shared])), "gram": runs.filter(pa.array(shared))})


def texts_in_blocks(batches, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows that may be members of a block."""
    for batch in batches:
        yield batch.filter(pa.array(is_set(bitmap, batch.column("row").to_numpy().view(np.uint64) >> np.uint64(64 - BITS))))


def full_sets(batches, words: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keys, first = ordered_sets(batch.column("text"), words, frequent)
        yield pa.record_batch({
            "set_id": batch.column("set_id"), "places": batch.column("places"),
            "grams": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(keys))})


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``size`` of them, one after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class PrefixTree:
    """Ordered sets that share the edges of their common starts."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u4").tobytes())
        shared, owner, path = np.zeros(len(order), np.int64), [-1] * len(order), []
        cuts = [{*range(0, len(sets[k]), EDGE), len(sets[k])} for k in order]
        for i, k in enumerate(order):
            if i:
                a, b = sets[order[i - 1]], sets[k]
                m = min(len(a), len(b))
                differs = a[:m] != b[:m]
                shared[i] = int(differs.argmax()) if differs.any() else m
            while path and shared[path[-1]] >= shared[i]:
                path.pop()
            if path and shared[i]:
                owner[i] = path[-1]
                cuts[path[-1]].add(int(shared[i]))
            path.append(i)
        nodes, ends = [], {}
        bases = np.cumsum([0] + [len(sets[k]) for k in order])
        for i, k in enumerate(order):
            depth, parent = int(shared[i]), ends[owner[i], int(shared[i])] if owner[i] >= 0 else -1
            for cut in sorted(c for c in cuts[i] if c > depth):
                nodes.append((parent, bases[i] + depth, cut - depth, cut, k if cut == len(sets[k]) else -1))
                parent = ends[i, cut] = len(nodes) - 1
                depth = cut
        self.parent, self.begin, self.size, self.depth, self.leaf = np.array(nodes, np.int64).T
        self.tokens = np.concatenate([sets[k] for k in order])
        self.lengths = np.array([len(s) for s in sets])
        self.longest = np.where(self.leaf >= 0, self.depth, 0)
        for node in range(len(nodes) - 1, -1, -1):
            if self.parent[node] >= 0:
                self.longest[self.parent[node]] = max(self.longest[self.parent[node]], self.longest[node])
        self.children = np.argsort(self.parent, kind="stable")
        self.first_child = np.searchsorted(self.parent[self.children], np.arange(-1, len(nodes) + 1))

    def similar(self, wanted: np.ndarray, has: np.ndarray, percent: int) -> np.ndarray:
        """Stored sets similar to ``wanted``; ``has`` flags its tokens."""
        size = len(wanted)
        need, spare = -(-percent * size // 100), size * (100 - percent) // percent
        nodes, found = self.children[:self.first_child[1]], []
        overlap = np.zeros(len(nodes), np.int64)
        while len(nodes):
            sizes = self.size[nodes]
            hits = has[self.tokens[_ranges(self.begin[nodes], sizes)]]
            overlap = overlap + np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
            depth = self.depth[nodes]
            passed = np.searchsorted(wanted, self.tokens[self.begin[nodes] + sizes - 1], "right")
            possible = overlap + np.minimum(size - passed, self.longest[nodes] - depth)
            alive = (possible >= need) & (depth - overlap <= spare)
            nodes, overlap = nodes[alive], overlap[alive]
            leaf = self.leaf[nodes]
            full = (leaf >= 0) & (100 * overlap >= percent * (size + self.lengths[leaf] - overlap))
            found.append(leaf[full])
            counts = self.first_child[nodes + 2] - self.first_child[nodes + 1]
            overlap = np.repeat(overlap, counts)
            nodes = self.children[_ranges(self.first_child[nodes + 1], counts)]
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def join_block(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect all similar sets of a block.  A block of two parts
    compares the sets of one part with those of the other."""
    ids, firsts = np.unique(table["set_id"].to_numpy(), return_index=True)
    part = table["part"].to_numpy()[firsts]
    lists = table["grams"].combine_chunks().take(pa.array(firsts))
    grams = lists.flatten().to_numpy()
    dense = np.searchsorted(np.unique(grams), grams).astype(np.int32)
    sets = np.split(dense, np.asarray(lists.offsets)[1:-1])
    stored_sets = np.flatnonzero(part == part.max())
    probes = np.flatnonzero(part == part.min())
    tree = PrefixTree([sets[k] for k in stored_sets])
    has, root, links = np.zeros(int(dense.max()) + 1, bool), list(range(len(ids))), []

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    for k in probes:
        has[sets[k]] = True
        for other in stored_sets[tree.similar(sets[k], has, percent)]:
            a, b = top(int(k)), top(int(other))
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((ids[k], ids[other]))
        has[sets[k]] = False
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def places_of(members: DataFrame) -> DataFrame:
    """The blocks, and the part of each, in which a set is compared.

    ``members`` has ``row``, ``set_id``, ``n`` (size of the set) and ``root`` (what
    only sets that may be similar share)."""
    sizes = members.groupBy("root").agg(F.sum("n").alias("tokens"))
    # Small blocks share a task's memory and are dealt by hash, so their bins are
    # far smaller than the largest tree.
    bins = 1 + 8 * (members.agg(F.sum("n")).first()[0] or 0) // TREE_TOKENS
    parts = F.ceil(F.col("tokens") / TREE_TOKENS)
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts").cast("int") - 1), lambda k: F.struct(
        F.xxhash64("root", F.least(k, own), F.greatest(k, own)).alias("block"), own.alias("part")))
    alone = F.array(F.struct(F.pmod(F.xxhash64("root"), F.lit(bins)).alias("block"), F.lit(0).alias("part")))
    return members.join(sizes.withColumn("parts", parts), "root").select(
        "row", "set_id", F.when(F.col("parts") > 1, pairs).otherwise(alone).alias("places"))


def near_duplicate_groups(documents: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of the set of ``words``-word n-grams) and
    ``component_id`` (the smallest ``doc_id`` reachable over similar pairs).

    Two documents are linked when their sets' intersection has ``percent`` per
    cent of the union or more (``LEAST_PERCENT`` at least).
    A-Z count as a-z.  A null or empty text is linked with nothing.  Repeated
    rows have equal sets and so one component; other columns are left out.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be {LEAST_PERCENT} or more")
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    counted = documents.select("text").mapInArrow(lambda b: frequent_grams(b, words), "gram long, n long")
    top = counted.groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(FREQUENT).collect()
    frequent = np.array([r.gram for r in top], np.int64)
    sets = stored(documents.mapInArrow(lambda b: describe_sets(b, words, percent, frequent),
                                       "doc_id long, row long, n long, set_id long, head array<long>"), "shingle-sets")

    heads = sets.select("set_id", F.explode("head").alias("gram"))
    hubs = stored(heads.groupBy("gram").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("other"))
                  .where("hub < other").drop("other"), "shingle-hubs")
    # Most runs are in one set only.  The bitmap keeps them out of the join.
    bitmap = bitmap_of(hubs.select(F.shiftrightunsigned("gram", 64 - BITS).alias("bit")))
    shared = sets.select("set_id", "head").mapInArrow(lambda b: shared_runs(b, bitmap), "set_id long, gram long")
    blocks = components(shared.join(hubs, "gram").select("set_id", "hub"))

    members = (sets.groupBy("set_id").agg(F.min("row").alias("row"), F.min("n").alias("n"))
               .join(blocks.withColumnRenamed("node", "set_id"), "set_id"))
    members = stored(members, "shingle-members")
    placed = places_of(members)
    # Texts without a partner needn't be moved.
    among = bitmap_of(members.select(F.shiftrightunsigned("row", 64 - BITS).alias("bit")))
    links = (documents.select("row", "text").mapInArrow(lambda b: texts_in_blocks(b, among), "row long, text string").join(placed, "row")
             .mapInArrow(lambda b: full_sets(b, words, frequent),
                         "set_id long, places array<struct<block:long,part:int>>, grams array<long>")
             .select("set_id", "grams", F.inline("places"))
             .groupBy("block").applyInArrow(lambda t: join_block(t, percent), "a long, b long"))

    found = components(links).withColumnRenamed("node", "set_id")
    labelled = stored(sets.drop("head", "row").join(found, "set_id", "left")
                      .withColumn("root", F.coalesce("root", "set_id")), "shingle-labels")
    least = labelled.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return labelled.where("n > 0").join(stored(least, "shingle-groups"), "root").unionByName(
        labelled.where("n = 0").withColumn("component_id", F.col("doc_id"))).select(
            "doc_id", F.col("n").alias("n_shingles"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
