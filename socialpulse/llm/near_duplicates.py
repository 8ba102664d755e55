"""Groups of near-duplicate documents by the similarity of their word shingles.

MinHash signatures are banded; documents that share a band are candidates.
Candidate signatures are compared a few hashes at a time, and a pair is dropped
once the posterior chance that it is similar enough falls under a chosen miss
probability. What is left is verified on the full shingle sets.

Groups are never expanded into all pairs: documents with equal sets stand for
one another, each band's members are first compared with one leader, and only
members that stay apart from it are compared with the rest of its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.components import connected
from socialpulse.llm.marks import BITS, is_marked, marked
from socialpulse.llm.staging import staged
from socialpulse.llm.textarrays import BLANK, LOWER, slices, split_words, text_bytes

SHINGLE = 5
PERCENT = 80
MISS = 1e-6
BAND_ROWS = 4
#: Hashes compared before each look at the posterior.
STEP = 12
BATCH_BYTES = 8 << 20
#: Sets compared with one another at once, and shingles in one matrix.
BLOCK, COLUMNS = 512, 8192

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def band_count(percent: int = PERCENT, miss: float = MISS) -> int:
    """Bands for which a pair at the threshold shares none with chance miss."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** BAND_ROWS))


def least_matches(hashes: int, percent: int, miss: float) -> int:
    """Fewest equal hashes of so many that keep a pair.

    With a uniform prior, the posterior chance of a similarity over t after m of
    n equal hashes is that of at most m successes in n + 1 draws of chance t.
    """
    t, below = percent / 100, 0.0
    for m in range(hashes + 1):
        below += math.comb(hashes + 1, m) * t**m * (1 - t) ** (hashes + 1 - m)
        if below >= miss:
            return m
    return hashes


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and their n + 1 bounds.

    A text with fewer words than a shingle has one, its whole sequence; a text
    without words has none.
    """
    data, offsets = text_bytes(column)
    words, bounds = split_words(LOWER[data], offsets, BLANK)
    coded = words.dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64)
    hashes = hashes[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.uint64)
    chained = _mixed(hashes + np.uint64(size))
    for i in range(1, size):
        chained = chained[: max(len(hashes) - i, 0)]
        chained = _mixed(chained * np.uint64(31) + hashes[i:])
    sets = []
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(chained[start : end - size + 1]))
        elif end > start:
            whole = np.uint64(xxhash.xxh3_64_intdigest(hashes[start:end].tobytes()))
            sets.append(np.array([whole]))
        else:
            sets.append(hashes[:0])
    edges = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=edges[1:])
    return np.concatenate([*sets, hashes[:0]]), edges


def signatures(values: np.ndarray, bounds: np.ndarray, hashes: int) -> np.ndarray:
    """Least value of each set under every hash function; (n, hashes), uint32."""
    factors = np.random.default_rng(11).integers(1 << 62, size=hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    full = np.flatnonzero(np.diff(bounds))
    found = np.zeros((len(bounds) - 1, hashes), np.uint32)
    if len(full):
        for i, factor in enumerate(factors):
            hashed = ((values * factor) >> np.uint64(32)).astype(np.uint32)
            found[full, i] = np.minimum.reduceat(hashed, bounds[full])
    return found


def _sign(documents: DataFrame, size: int, hashes: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            values, bounds = shingle_sets(batch.column("text"), size)
            rows = signatures(values, bounds, hashes)
            counts = np.diff(bounds)
            alike = [
                xxhash.xxh3_128_digest(values[a:b].tobytes()) if b > a else None
                for a, b in zip(bounds.tolist(), bounds[1:].tolist())
            ]
            signed = [r.tobytes() if n else None for r, n in zip(rows, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(alike, pa.binary()), pa.array(signed, pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "signature"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, set_hash binary, signature binary"
    )


def _prune(pairs: DataFrame, nodes: DataFrame, hashes: int, percent: int, miss: float) -> DataFrame:
    """Pairs whose signatures leave similarity over the threshold possible."""
    looks = [(n, least_matches(n, percent, miss)) for n in range(STEP, hashes + 1, STEP)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(text_bytes(batch.column(c))[0].tobytes(), np.uint32).reshape(-1, hashes)
                for c in ("sign_a", "sign_b")
            )
            alive, equal, done = np.arange(len(left)), np.zeros(len(left), np.int64), 0
            for upto, least in looks:
                equal = equal + (left[alive, done:upto] == right[alive, done:upto]).sum(1)
                alive, equal, done = alive[equal >= least], equal[equal >= least], upto
            yield batch.select(["a", "b"]).take(pa.array(alive))

    signed = lambda c: nodes.select(F.col("node").alias(c), F.col("signature").alias(f"sign_{c}"))
    return pairs.join(signed("a"), "a").join(signed("b"), "b").select("a", "b", "sign_a", "sign_b").mapInArrow(
        compare, "a bigint, b bigint"
    )


def _full_sets(documents: DataFrame, needed: DataFrame, size: int) -> DataFrame:
    """(node, set) of at least the documents in needed (id)."""
    sent = marked(needed, F.pmod("id", F.lit(BITS)))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False) % BITS
            wanted = batch.filter(pa.array(is_marked(sent.value, slots)))
            for part in slices(iter([wanted]), "text", BATCH_BYTES):
                values, bounds = shingle_sets(part.column("text"), size)
                rows = [values[a:b].tobytes() for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.binary())], ["node", "set"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return staged(texts.mapInArrow(collect, "node bigint, set binary"), "shingle-sets")


def _verify(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for i, (x, y) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    good.append(i)
            yield batch.select(["a", "b"]).take(pa.array(good, pa.int64()))

    sets = _full_sets(documents, pairs.select(F.explode(F.array("a", "b")).alias("id")), size)
    named = lambda c: sets.select(F.col("node").alias(c), F.col("set").alias(f"set_{c}"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(
        confirm, "a bigint, b bigint"
    )


def joined_up(nodes: tuple[np.ndarray, np.ndarray], sets: tuple[list, list], percent: int) -> np.ndarray:
    """Compare all sets of two lists; rows of (node, least node it is linked to)."""
    columns = np.unique(np.concatenate(sets[0]))
    sizes = [np.array([len(s) for s in part]) for part in sets]
    places = []
    for part, size in zip(sets, sizes):
        values, rows = np.concatenate(part), np.repeat(np.arange(len(part)), size)
        column = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
        known = columns[column] == values
        places.append((rows[known], column[known]))
    common = np.zeros((len(sets[0]), len(sets[1])), np.float32)
    for start in range(0, len(columns), COLUMNS):
        left, right = (np.zeros((len(part), COLUMNS), np.float32) for part in sets)
        for matrix, (rows, column) in zip((left, right), places):
            own = (column >= start) & (column < start + COLUMNS)
            matrix[rows[own], column[own] - start] = 1
        common += left @ right.T
    linked = 100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)
    first, second = (n.copy() for n in nodes)
    top = np.iinfo(np.int64).max
    while True:
        to_first = np.minimum(first, np.where(linked, second, top).min(1))
        to_second = np.minimum(second, np.where(linked, to_first[:, None], top).min(0))
        if (to_first == first).all() and (to_second == second).all():
            break
        first, second = to_first, to_second
    found = np.column_stack([np.concatenate(nodes), np.concatenate([first, second])])
    return found[found[:, 0] != found[:, 1]]


def _close_groups(
    stars: DataFrame, component: DataFrame, documents: DataFrame, size: int, percent: int
) -> DataFrame:
    """Links (a, b) that comparing with leaders alone has missed.

    Any two candidates follow a common leader. In each leader's group, members
    outside the leader's component are compared with all others, in blocks of
    bounded size; only what joins components leaves a block, never its pairs.
    """
    placed = stars.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = staged(placed, "placed")
    homes = placed.where("node = leader").select("leader", F.col("component").alias("home"))
    members = placed.join(homes, "leader").withColumn("apart", F.col("component") != F.col("home"))
    groups = members.groupBy("leader").agg(F.count("*").alias("n"), F.count_if("apart").alias("n_apart"))
    groups = groups.where("n > 2 and n_apart > 0").withColumn("blocks", F.ceil(F.col("n_apart") / BLOCK).cast("int"))
    members = staged(members.join(groups, "leader").select("leader", "node", "apart", "blocks"), "open-groups")
    sets = _full_sets(documents, members.select(F.col("node").alias("id")), size)
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    seekers = members.where("apart").select("leader", block.alias("block"), F.lit(0).alias("role"), "node")
    others = members.select(
        "leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("role"), "node"
    )
    dealt = seekers.unionByName(others).join(sets, "node").select("leader", "block", "role", "node", "set")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(rows, key=lambda r: r[:2]):
            seeking = None
            for role, part in groupby(group, key=lambda r: r[2]):
                while chunk := list(islice(part, BLOCK if role else None)):
                    nodes = np.array([r[3] for r in chunk], np.int64)
                    own = (nodes, [np.frombuffer(r[4], np.uint64) for r in chunk])
                    if not role:
                        seeking = own
                    elif seeking:
                        found = joined_up((seeking[0], own[0]), (seeking[1], own[1]), percent)
                        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    together = dealt.repartition("leader", "block").sortWithinPartitions("leader", "block", "role")
    return together.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    documents: DataFrame, size: int = SHINGLE, percent: int = PERCENT, miss: float = MISS
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when at least percent of all shingles in either set are
    in both; component_id is the least doc_id that links lead to, and that
    document is kept. Documents without words are linked with nothing. Reads
    doc_id (whole numbers, each once) and text; other columns are ignored.
    """
    bands = band_count(percent, miss)
    hashes = bands * BAND_ROWS
    signed = staged(_sign(documents, size, hashes), "signatures")
    nodes = staged(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("node"), F.any_value("signature").alias("signature")),
        "distinct-sets",
    )
    band = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.xxhash64(i, F.substr("signature", i * (4 * BAND_ROWS) + 1, F.lit(4 * BAND_ROWS))),
    )
    banded = nodes.select("node", F.explode(band).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = _with_leaders(staged(banded.join(shared, "band"), "shared-bands"))

    stars = members.select("leader", "node").distinct()
    stars = staged(stars.unionByName(stars.select("leader", F.col("leader").alias("node"))).distinct(), "stars")
    pairs = stars.where("node <> leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
    pairs = staged(_prune(pairs.distinct(), nodes, hashes, percent, miss), "similar-signatures")
    links = staged(_verify(pairs, documents, size, percent), "verified")
    missed = staged(_close_groups(stars, connected(links), documents, size, percent), "verified")
    component = connected(links.unionByName(missed))

    labels = nodes.select("set_hash", "node")
    labels = labels.join(component, "node", "left").select(
        "set_hash", F.coalesce("component", "node").alias("node")
    )
    return signed.join(labels, "set_hash", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("node", "doc_id").alias("component_id"),
        F.coalesce(F.col("node") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _with_leaders(banded: DataFrame) -> DataFrame:
    """Adds how central each member is, and the most central member of each band.

    A text that others were copied from shares more bands with them than they
    share with one another, so comparing with it links most of a group at once.
    """
    central = banded.groupBy("node").agg(F.sum("n").alias("central"))
    members = banded.join(central, "node")
    leaders = members.groupBy("band").agg(F.max(F.struct("central", (-F.col("node")).alias("node"))).alias("top"))
    return staged(members.join(leaders, "band").withColumn("leader", -F.col("top.node")).drop("top"), "candidates")
