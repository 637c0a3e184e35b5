"""Near-duplicate documents by chosen-path trees over minwise tokens."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.llm.components import components
from ordersync.llm.idfilters import id_filter
from ordersync.llm.storage import Scratch
from ordersync.llm.textarrays import lower_ascii, mix, pieces, prefix_sums, span_hashes, words
from ordersync.llm.workers import lean

#: Minwise tokens of a document.
TOKENS = 64
#: Longest path of chosen tokens.
DEPTH = 12
#: Documents of a node that are compared exhaustively.
NODE = 256
#: Partners that one tree names for a document at first; the rest follow once groups are known.
PARTNERS = 3
#: Standard deviations by which a pair's sketches may be less alike than the threshold.  None of 2.4 million random
#: pairs at 0.8 and 0.85, with 6 to 400 shingles, was further off than 5.4; at 3.5 it was up to 1.2 in 1,000.
MARGIN = 6
#: Shingles of a block of documents that one task compares with another block.
BLOCK = 1 << 20

SKETCH = "doc_id long, n_shingles long, print_a long, print_b long, tokens binary"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's set of `size`-word shingles as sorted 64-bit hashes.

    A-Z count as a-z.  A text with fewer words is one shingle; one without
    words has an empty set.
    """
    for piece in pieces(texts):
        data = lower_ascii(piece.data)
        starts, ends, first = words(piece)
        one = span_hashes(prefix_sums(data), starts, ends)
        runs = np.zeros(max(0, len(one) - size + 1), np.uint64)
        for i in range(size):
            runs = mix(runs + one[i : i + len(runs)], i)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            else:
                yield mix(np.array([_fold(one[a:b])] if b > a else [], np.uint64), size)


def _fold(hashes: np.ndarray) -> int:
    total = 0
    for h in hashes.tolist():
        total = (total * 0x100000001B3 ^ h) & 0xFFFFFFFFFFFFFFFF
    return total


def _tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle of each of `TOKENS` hash ranges; an empty range takes its right neighbour's."""
    edges = np.searchsorted(shingles, np.arange(TOKENS, dtype=np.uint64) << np.uint64(64 - TOKENS.bit_length() + 1))
    full = np.flatnonzero(np.diff(np.append(edges, len(shingles))))
    source = np.searchsorted(full, np.arange(TOKENS)) % len(full)
    step = (full[source] - np.arange(TOKENS)) % TOKENS
    return mix(shingles[edges[full[source]]], 7) + step.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """One row per document: size and fingerprints of its shingle set, and its minwise tokens (16 bits each)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, b, tokens = [], [], [], []
            for s in shingle_sets(batch.column(1), size):
                n.append(len(s))
                a.append(int(mix(s, 1).sum(dtype=np.uint64)) - 2**63)
                b.append(int(mix(s, 2).sum(dtype=np.uint64)) - 2**63)
                tokens.append(_tokens(s).astype(">u2").tobytes() if len(s) else b"")
            yield pa.record_batch([batch.column(0), n, a, b, pa.array(tokens, pa.binary())], ["doc_id", "n_shingles", "print_a", "print_b", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lean(run), SKETCH)


def _nodes(path: np.ndarray) -> np.ndarray:
    """End of the node of each row of sorted paths: branch by one more token until a node is small.

    In a node that is still large at the end of the paths, each row has a window
    of the next ones; `crowded_links` compares the others.
    """
    n, depth = path.shape
    end = np.full(n, n)
    differ = np.full(n, depth)  # tokens that a row shares with the one before
    if n > 1:
        other = path[1:] != path[:-1]
        differ[1:] = np.where(other.any(axis=1), other.argmax(axis=1), depth)
    differ[0] = -1
    todo = np.arange(n)
    for level in range(depth):
        starts = np.flatnonzero(differ <= level)
        stops = np.append(starts[1:], n)
        end[todo] = stops[np.searchsorted(starts, todo, "right") - 1]
        size = (stops - starts)[np.searchsorted(starts, todo, "right") - 1]
        todo = todo[size > NODE]
        if not len(todo):
            break
    return np.minimum(end, np.arange(n) + NODE)


def candidates(sets: DataFrame, trees: int, similarity: float, partners: int) -> DataFrame:
    """Pairs (a, b, likeness) of documents that share a small node of some tree and have like sketches.

    Every tree chooses its own order of the minwise tokens.  Documents sorted by
    that path are branched token by token; small nodes are compared
    exhaustively, by sketch, and each document names its likest partners, so
    many in each tree.
    """

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), ">u2").reshape(-1, TOKENS)
            for tree in range(trees):
                chosen = np.random.default_rng(tree).permutation(TOKENS)[:DEPTH]
                paths = np.ascontiguousarray(tokens[:, chosen])
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(batch), tree), pa.int32()),
                        pa.array([x.tobytes() for x in paths], pa.binary()),
                        batch.column("doc_id"),
                        batch.column("n_shingles"),
                        pa.array([x.tobytes() for x in tokens.astype(np.uint8)], pa.binary()),
                    ],
                    ["tree", "path", "doc_id", "n_shingles", "sketch"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            path = np.frombuffer(b"".join(batch.column("path").to_pylist()), ">u2").reshape(-1, DEPTH)
            tree = batch.column("tree").to_numpy()
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
            ids, n = (batch.column(c).to_numpy() for c in ("doc_id", "n_shingles"))
            end = np.concatenate([i[0] + _nodes(path[i]) for i in np.split(np.arange(len(tree)), np.flatnonzero(np.diff(tree)) + 1)])
            found = []
            rows, lag = np.arange(len(ids)), 0
            while len(rows):
                lag += 1
                rows = rows[rows + lag < end[rows]]
                one, two = rows, rows + lag
                less, more = np.minimum(n[one], n[two]), np.maximum(n[one], n[two])
                near = less >= similarity * more
                one, two, less = one[near], two[near], less[near]
                like = (sketch[one] == sketch[two]).mean(axis=1)
                near = like >= np.maximum(similarity - MARGIN * np.sqrt(similarity * (1 - similarity) / np.minimum(less, TOKENS)), 1 / TOKENS)
                found.append((one[near], two[near], like[near]))
            one, two, like = (np.concatenate(x) for x in zip(*found)) if found else (rows, rows, rows)
            # Each document names its likest partners, of equals the smallest ids.
            me, partner, like = np.append(one, two), np.append(two, one), np.append(like, like)
            order = np.lexsort([ids[partner], -like, me])
            me, partner, like = me[order], partner[order], like[order]
            named = np.arange(len(me)) - np.searchsorted(me, me) < partners
            a, b = ids[me[named]], ids[partner[named]]
            yield pa.record_batch([np.minimum(a, b), np.maximum(a, b), like[named].astype(np.float64)], ["a", "b", "likeness"])

    spread = sets.mapInArrow(branch, "tree int, path binary, doc_id long, n_shingles long, sketch binary")
    spread = spread.repartitionByRange("tree", "path", "doc_id").sortWithinPartitions("tree", "path", "doc_id")
    pairs = spread.mapInArrow(compare, "a long, b long, likeness double")
    return pairs.groupBy("a", "b").agg(F.max("likeness").alias("likeness"))


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    share = round(similarity * 100)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= share * (len(both) - common))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    sets = sets.select("doc_id", "shingles")
    left = pairs.select("a", "b").join(sets.toDF("a", "x"), "a")
    return left.join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(confirm, "a long, b long")


def _joining(table: pa.Table, share: int) -> pa.Table:
    """Links (a, b) that join the groups of two blocks' documents, or of one block's, found on full sets."""
    ids, group, block = (table.column(c).to_numpy().copy() for c in ("doc_id", "component_id", "own"))
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    n = np.array([len(x) for x in sets])
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(codes, np.cumsum(n)[:-1])
    two, mine, links = len(np.unique(block)) > 1, np.zeros(len(names), bool), []
    for i in range(len(ids) - 1):
        other = (group[i + 1 :] != group[i]) & (100 * np.minimum(n[i + 1 :], n[i]) >= share * np.maximum(n[i + 1 :], n[i]))
        if two:
            other &= block[i + 1 :] != block[i]
        other = i + 1 + np.flatnonzero(other)
        if not len(other):
            continue
        mine[sets[i]] = True
        common = np.add.reduceat(mine[np.concatenate([sets[j] for j in other])], np.cumsum(n[other]) - n[other], dtype=np.int64)
        mine[sets[i]] = False
        linked = other[100 * common >= share * (n[i] + n[other] - common)]
        joined, first = np.unique(group[linked], return_index=True)
        links += [(ids[i], ids[j]) for j in linked[first]]
        group[np.isin(group, joined)] = group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table([a, b], ["a", "b"])


def crowded_links(nodes: DataFrame, sets: Callable[[DataFrame], DataFrame], trees: int, similarity: float, scratch: Scratch) -> DataFrame:
    """Links (a, b) between different groups in nodes where not every partner has been looked at.

    These are large nodes, and those of documents marked `crowded`.  Paths are
    only as long as a pair at the threshold shares in some tree all but once in
    10^6 times.  A node's documents are cut into blocks; every pair of blocks is
    compared on full sets, in a task of its own.  `sets` gives the shingles of ids.
    """
    depth = max([1, *(d for d in range(1, DEPTH) if (1 - similarity**d) ** trees <= 1e-6)])
    share = round(similarity * 100)

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), ">u2").reshape(-1, TOKENS).astype(np.uint64)
            for tree in range(trees):
                node = np.zeros(len(batch), np.uint64)
                for token in np.random.default_rng(tree).permutation(TOKENS)[:depth]:
                    node = mix(node + tokens[:, token], tree)
                rest = ["doc_id", "n_shingles", "component_id", "crowded"]
                yield pa.record_batch([node.view(np.int64), *(batch.column(c) for c in rest)], ["node", *rest])

    spread = nodes.mapInArrow(branch, "node long, doc_id long, n_shingles long, component_id long, crowded boolean")
    sizes = spread.groupBy("node").agg(
        F.count("*").alias("n"), F.max("crowded").alias("crowded"), F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"),
        F.min("component_id").alias("low"), F.max("component_id").alias("high"),
    )
    sizes = sizes.where(f"low < high and (crowded or n > {NODE})").select("node", "blocks")
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = spread.join(sizes, "node").select("node", "doc_id", "component_id", own.alias("own"), other.alias("other"))
    placed = scratch.keep(placed, "crowds")
    blocks = placed.join(sets(placed.select("doc_id").distinct()), "doc_id")
    blocks = blocks.groupBy("node", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    return blocks.applyInArrow(lambda table: _joining(table, share), "a long, b long")


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5, trees: int = 16, scratch: Scratch | None = None
) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of at least `similarity`.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (whether it is the document's own), one row per input row.
    Texts that are NULL or have no words have an empty set and link with
    nothing; a NULL doc_id links with nothing either.  Equal sets are one node,
    so copies cost nothing.  Other columns are ignored.

    `similarity` is used in whole hundredths.  Links are confirmed on full sets;
    which pairs are looked at is up to the trees: with 16 of them, a pair that
    shares its minwise tokens as often as shingles is missed by all about once in
    10^6 times, also among thousands of near copies.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    all_sets = scratch.keep(sketches(docs, shingle_words), "sketches")
    print_ = ["n_shingles", "print_a", "print_b"]
    usable = all_sets.where("n_shingles > 0 and doc_id is not null")
    groups = usable.groupBy(*print_).agg(F.min("doc_id").alias("first"), F.min_by("tokens", "doc_id").alias("tokens"))
    groups = scratch.keep(groups, "groups")
    nodes = groups.select(F.col("first").alias("doc_id"), "n_shingles", "tokens")
    pairs = candidates(nodes, trees, similarity, PARTNERS)
    pairs = scratch.keep(pairs, "pairs")

    def sets_of(ids: DataFrame) -> DataFrame:
        """The shingles of these documents, and of a few others.  Texts are not shuffled."""
        may_hold = id_filter(ids)

        def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pc.is_valid(batch.column(0)))
                batch = batch.filter(pa.array(may_hold(batch.column(0).to_numpy())))
                found = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), shingle_words)], pa.binary())
                yield pa.record_batch([batch.column(0), found], ["doc_id", "shingles"])

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return texts.mapInArrow(lean(shingles), "doc_id long, shingles binary").where("length(shingles) > 0")

    def links_of(pairs: DataFrame, name: str) -> DataFrame:
        sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        return scratch.keep(confirmed(pairs, sets, similarity), name)

    # First every document's likest partner; then what could still join two groups.
    ends = pairs.select("a", "b", "likeness", F.explode(F.array("a", "b")).alias("me"))
    best = ends.groupBy("me").agg(F.max_by(F.struct("a", "b"), F.struct("likeness", -(F.col("a") + F.col("b")))).alias("p"))
    links = links_of(best.select("p.a", "p.b").distinct(), "links1")
    group = scratch.keep(components(links, scratch), "group1")
    of = lambda side: group.toDF(side, f"of_{side}")
    rest = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
    rest = rest.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    links = links.unionAll(links_of(scratch.keep(rest, "rest"), "links2"))
    # Last, partners that no tree named: a side had enough others, or the node was large.
    group = scratch.keep(components(links, scratch), "group2")
    crowded = ends.groupBy(F.col("me").alias("doc_id")).count().where(F.col("count") >= PARTNERS).select("doc_id", F.lit(True).alias("crowded"))
    grouped = nodes.join(crowded, "doc_id", "left").join(of("doc_id"), "doc_id", "left")
    grouped = grouped.select("doc_id", "n_shingles", "tokens", F.coalesce("of_doc_id", "doc_id").alias("component_id"), F.coalesce("crowded", F.lit(False)).alias("crowded"))
    links = links.unionAll(scratch.keep(crowded_links(scratch.keep(grouped, "grouped"), sets_of, trees, similarity, scratch), "links3"))
    group = components(links, scratch)

    by_print = groups.join(group.withColumnRenamed("id", "first"), "first", "left")
    by_print = by_print.select(*print_, F.coalesce("component_id", "first").alias("component_id"))
    found = all_sets.drop("tokens").join(by_print, print_, "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    found = found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of `documents` by 3-word shingles, similar at 0.85 and more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), similarity=0.85, shingle_words=3)
