"""Near-duplicate documents by an inverted join over the coordinates of MinHash signatures.

A document is the set of its distinct five-word shingles. Documents with equal sets are one
node. A node's signature has COORDINATES values, each the hash of MINIMA minima, so that two
nodes of Jaccard similarity J agree on a coordinate with probability J ** MINIMA. Nodes that
are similar enough agree on MATCHES coordinates or more (all but about one in ten thousand of
those exactly at the threshold), hence on at least one of the first COORDINATES - MATCHES + 1.
Only this prefix is posted, under each pair of coordinate and value. Lists with a single node
are skipped, and so are nodes that share fewer than LISTS lists with anyone.

A list is never expanded into its pairs. Each of its nodes meets a few hubs of the list, and
only if the two are not yet known to be connected and agree on enough coordinates, which a
sketch of four bits a coordinate tells within the join. Each node is compared with the hub most
like it, on the full shingle sets and with the same one only once. The confirmed links merge
components, lists within one component are done, and the others meet with other hubs while
enough of the comparisons bring a link. So the work of a round is linear in the number of
postings, however large a group of copies is.

Lists that then still span several components are finished: all their nodes from different
components are compared, so hubs only save work and the groups do not depend on them. Most of
these nodes are copies edited too heavily to be linked. For them alone a sketch of SHARP_BITS
one-bit minima is made, which tells such pairs from similar ones within the join (one link in
thirty thousand is missed at the threshold, none in practice above it), and a pair leaves the join
from its first common list only. Long lists are compared block by block, so that no task has a
whole list.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.components import components
from bankpulse.llm.frames import read_table, stored
from bankpulse.llm.words import hash_windows, hash_words, mix, text_slices
from bankpulse.session import saved

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in hundredths.
SIMILARITY = 85
COORDINATES = 32
MINIMA = 3
MATCHES = 10
POSTED = COORDINATES - MATCHES + 1
# Four bits also agree by chance, on one or two coordinates of a pair, so a sketch must show more than MATCHES.
#: Lists that a node must share: similar nodes have about 14 of the 23 in common.
LISTS = 4
#: Hubs that each posting list gets in the rounds after the first.
HUBS = 3
#: Least links in a hundred comparisons for another round of hubs.
YIELD = 10
#: Nodes of a list that meet the nodes of another such block in one group of the exact comparison.
BLOCK_NODES = 1024
#: Bits of the sharp sketch. Two sets of similarity J agree on a bit with probability (1 + J) / 2.
SHARP_BITS = 1024
_AGREE = (1 + SIMILARITY / 100) / 2
#: Bits on which linked nodes agree: the expected number less four standard deviations.
SHARP_MATCHES = int(SHARP_BITS * _AGREE - 4 * (SHARP_BITS * _AGREE * (1 - _AGREE)) ** 0.5)

_FACTORS = mix(np.arange(1, COORDINATES * MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_SHARP_FACTORS = mix(np.arange(1 << 20, (1 << 20) + SHARP_BITS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, and where each text's set begins."""
    words, begins = hash_words(texts)
    lengths = np.diff(begins)
    counts = np.where(lengths >= SHINGLE_WORDS, lengths - SHINGLE_WORDS + 1, np.minimum(lengths, 1))
    starts = np.concatenate(([0], np.cumsum(counts)))
    windows = hash_windows(words, SHINGLE_WORDS)
    flat = np.zeros(starts[-1], np.uint64)
    for i in np.flatnonzero(counts):
        if lengths[i] >= SHINGLE_WORDS:
            flat[starts[i] : starts[i + 1]] = np.sort(windows[begins[i] : begins[i] + counts[i]])
        else:
            flat[starts[i]] = hash_windows(words[begins[i] : begins[i + 1]], int(lengths[i]))[0]
    new = np.ones(len(flat), bool)
    new[1:] = flat[1:] != flat[:-1]
    new[starts[:-1][counts > 0]] = True
    return flat[new], np.concatenate(([0], np.cumsum(new)))[starts]


def _set_ids(flat: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One 64-bit number for each non-empty set, equal for equal sets."""
    return mix(np.add.reduceat(mix(flat), begins) if len(begins) else begins.astype(np.uint64)).view(np.int64)


def _signatures(flat: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """COORDINATES values for each non-empty set."""
    out = np.zeros((len(begins), COORDINATES), np.uint64)
    for k, factor in enumerate(_FACTORS if len(begins) else ()):
        out[:, k // MINIMA] = mix(out[:, k // MINIMA] + np.minimum.reduceat(flat * factor, begins))
    return out.view(np.int64)


def _sketches(signatures: np.ndarray) -> np.ndarray:
    """Four bits of each coordinate, sixteen coordinates to a number."""
    out = np.zeros((len(signatures), COORDINATES // 16), np.uint64)
    for k in range(COORDINATES):
        out[:, k // 16] |= (signatures[:, k].view(np.uint64) & np.uint64(15)) << np.uint64(4 * (k % 16))
    return out.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            flat, begins = shingle_sets(part.column("text"))
            sizes = np.diff(begins)
            full = sizes > 0
            signatures = np.ascontiguousarray(_signatures(flat, begins[:-1][full]))
            sketches = np.zeros((len(sizes), COORDINATES // 16), np.int64)
            sketches[full] = _sketches(signatures)
            ids = np.zeros(len(sizes), np.int64)
            ids[full] = _set_ids(flat, begins[:-1][full])
            lists = mix(signatures[:, :POSTED].view(np.uint64) + np.arange(POSTED, dtype=np.uint64)).view(np.int64)
            offsets = np.concatenate(([0], np.cumsum(full * POSTED))).astype(np.int32)
            columns = {
                "doc_id": part.column("doc_id"),
                "n_shingles": pa.array(sizes),
                "set_id": pa.array(ids, mask=~full),
                "low": pa.array(sketches[:, 0]),
                "high": pa.array(sketches[:, 1]),
                "lists": pa.ListArray.from_arrays(pa.array(offsets), pa.array(lists.ravel())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their set's number, compressed for the way through the shuffle."""
    for batch in batches:
        for part in text_slices(batch):
            flat, begins = shingle_sets(part.column("text"))
            full = np.diff(begins) > 0
            texts = [zlib.compress(part.column("text")[int(k)].as_py().encode(), 1) for k in np.flatnonzero(full)]
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(flat, begins[:-1][full])), pa.array(texts, pa.binary())], ["node", "packed"])


def _unpack(column: pa.Array) -> pa.Array:
    return pa.array([zlib.decompress(x.as_py()).decode() for x in column], pa.large_string())


def _sharpen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sharp sketch of each packed text, 64 bits to a number."""
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            flat, begins = shingle_sets(_unpack(part.column("packed")))
            bits = np.stack([mix(np.minimum.reduceat(flat * factor, begins[:-1])) >> np.uint64(63) for factor in _SHARP_FACTORS], axis=1)
            numbers = np.packbits(bits.astype(np.uint8), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(list(numbers), pa.list_(pa.int64()))], ["node", "sharp"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components to merge: those of the pairs whose full sets are similar enough."""
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            (one, first), (two, second) = shingle_sets(_unpack(part.column("text_a"))), shingle_sets(_unpack(part.column("text_b")))
            linked = np.zeros(part.num_rows, bool)
            for i in range(part.num_rows):
                x, y = one[first[i] : first[i + 1]], two[second[i] : second[i + 1]]
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked[i] = 100 * shared >= SIMILARITY * (len(x) + len(y) - shared)
            yield part.select(["x", "y"]).filter(pa.array(linked))


def _agreeing(one: Column, two: Column) -> Column:
    """Coordinates on which two sketch numbers agree."""
    bits = one.bitwiseXOR(two)
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
    return 16 - F.bit_count(bits.bitwiseAND(0x1111111111111111))


def _agreement(other: str) -> Column:
    """Coordinates on which the sketches of a node and another one agree."""
    return _agreeing(F.col("low"), F.col(f"{other}.low")) + _agreeing(F.col("high"), F.col(f"{other}.high"))


def _meetings(postings: DataFrame, round_no: int) -> DataFrame:
    """Pairs a, b of a node and the hub of its lists most alike in sketch, with their different components x, y; each pair once."""
    seeds = [F.xxhash64("node")] if not round_no else [F.xxhash64("node", "list", F.lit(round_no * HUBS + k)) for k in range(HUBS)]
    node = F.struct("node", "component", "n_shingles", "low", "high")
    best = [F.min_by(node, seed).alias(f"hub{k}") for k, seed in enumerate(seeds)]
    hubs = postings.groupBy("list").agg(*best).select(F.col("list").alias("of"), F.explode(F.array_distinct(F.array(*[f"hub{k}" for k in range(len(seeds))]))).alias("hub"))
    met = postings.join(hubs, (F.col("list") == F.col("of")) & _alike("hub"))
    closest = F.max_by("hub", F.struct(_agreement("hub"), "hub.node")).alias("hub")
    return _ends(met.groupBy("node", "component").agg(closest), "hub")


def _remaining_pairs(postings: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """As `_meetings`, with all nodes of a list instead of hubs, and alike in their sharp sketch too."""
    still_open = texts.join(postings.select("node").distinct(), "node", "left_semi")
    sharp = still_open.mapInArrow(_sharpen, "node long, sharp array<long>").join(nodes.select("node", "lists"), "node")
    blocks = postings.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    dealt = stored(postings.join(blocks, "list").join(sharp, "node").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))
    node = F.struct("node", "component", "n_shingles", "low", "high", "block", "sharp", "lists")
    # Every two blocks meet once, under the lower and the higher number.
    lower = dealt.withColumn("higher", F.explode(F.sequence("block", F.col("blocks") - 1)))
    higher = dealt.select(F.col("list").alias("of"), F.explode(F.sequence(F.lit(0), "block")).alias("lower"), node.alias("other"))
    meet = (F.col("list") == F.col("of")) & (F.col("block") == F.col("lower")) & (F.col("higher") == F.col("other.block"))
    once = (F.col("block") != F.col("higher")) | (F.col("node") < F.col("other.node"))
    differing = sum(F.bit_count(F.col("sharp")[i].bitwiseXOR(F.col("other.sharp")[i])) for i in range(SHARP_BITS // 64))
    # Both have their lists in the order of the coordinates, and a common list of two components is open.
    first_common = F.array_intersect("lists", "other.lists")[0] == F.col("list")
    return _ends(lower.join(higher, meet & once & _alike("other") & (differing <= SHARP_BITS - SHARP_MATCHES) & first_common), "other")


def _alike(other: str) -> Column:
    """Whether a node and another one are in different components and similar by size and sketch."""
    return (
        (F.col("component") != F.col(f"{other}.component"))
        & (100 * F.least("n_shingles", f"{other}.n_shingles") >= SIMILARITY * F.greatest("n_shingles", f"{other}.n_shingles"))
        & (_agreement(other) > MATCHES)
    )


def _ends(pairs: DataFrame, other: str) -> DataFrame:
    """Each pair of a node and another one once: the nodes a, b and their components x, y."""
    ends = F.array_sort(F.array(F.struct("node", "component"), F.struct(f"{other}.node", f"{other}.component")))
    met = pairs.select(ends.alias("ends")).distinct()
    return met.select(*[F.col("ends")[k][of].alias(name) for k, of, name in ((0, "node", "a"), (1, "node", "b"), (0, "component", "x"), (1, "component", "y"))])


def _open_lists(postings: DataFrame, merged: DataFrame) -> DataFrame:
    """The postings with their nodes' new components, without the lists that lie within one component."""
    known = merged.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    now = postings.join(known, "component", "left").withColumn("component", F.coalesce("merged", "component")).drop("merged")
    apart = now.groupBy("list").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("list")
    return now.join(apart, "list")


def link_documents(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents: doc_id, n_shingles, component_id and kept, one row per input row.

    `docs` needs doc_id and text. component_id is the smallest doc_id that a document reaches over
    links, and kept marks the document that has it. A text without words (or NULL) has no
    shingles and is linked with nothing; a text of fewer than five words is one shingle. Rows
    that repeat a doc_id are in its component each by its own text. A NULL doc_id is never the
    smallest, unless all of the component are NULL; kept is then true.
    """
    signed = "doc_id long, n_shingles long, set_id long, low long, high long, lists array<long>"
    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sign, signed))
    first = [F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("n_shingles", "low", "high", "lists")]]
    nodes = stored(rows.where("n_shingles > 0").groupBy(F.col("set_id").alias("node")).agg(*first))
    every = nodes.select("node", F.explode("lists").alias("list"))
    shared = every.join(every.groupBy("list").count().where("count > 1").select("list"), "list")
    wanted = stored(shared.groupBy("node").count().where(F.col("count") >= LISTS).select("node"))
    posted = nodes.join(wanted, "node").select("node", F.col("node").alias("component"), "n_shingles", "low", "high", F.explode("lists").alias("list"))
    texts = docs.select("text").mapInArrow(_pack, "node long, packed binary").join(wanted, "node", "left_semi")
    texts = stored(texts.groupBy("node").agg(F.first("packed").alias("packed")))
    text = lambda s: texts.select(F.col("node").alias(s), F.col("packed").alias(f"text_{s}"))
    postings = stored(posted.join(posted.groupBy("list").count().where("count > 1").select("list"), "list"))
    merges, compared, round_no, last = None, None, 0, False
    while True:
        pairs = _remaining_pairs(postings, nodes, texts) if last else _meetings(postings, round_no)
        pairs = saved(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"))
        compared = pairs.select("a", "b") if compared is None else compared.unionByName(pairs.select("a", "b"))
        found = saved(pairs.join(text("a"), "a").join(text("b"), "b").mapInArrow(_confirm, "x long, y long"))
        merges = found if merges is None else merges.unionByName(found)
        if last:
            break
        postings = saved(_open_lists(postings, components(found)))
        last = round_no > 0 and 100 * found.count() <= YIELD * pairs.count()
        round_no += 1
    labels = components(merges)
    named = nodes.select("node", "first_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_node = named.join(smallest, "component").select(F.col("node").alias("set_id"), "component_id")
    out = rows.select("doc_id", "n_shingles", "set_id").join(of_node, "set_id", "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return link_documents(read_table(spark, data_dir, "documents"))
