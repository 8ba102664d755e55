"""Hard negatives for contrastive training: rows of another label that score close
to an anchor's positives, found exactly.

All vectors go to buckets of similar length, longest first. A bucket keeps, for each
coordinate, its rows in the order of that coordinate's value. A row can only reach a
score with an anchor if each coordinate of its direction lies in a range that
follows from the score, the anchor and the bucket's greatest length. Each anchor
looks at its largest coordinates: the narrowest range names candidates, the others
thin them out, and those left are scored exactly. While an anchor meets bucket
after bucket, the least score that still counts rises. Where ranges hold most of a
bucket, its scores come from one matrix product instead.

Anchors and rows meet in blocks: blocks of anchors go to every group of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.llm.staging import staged

#: Rows of a bucket, anchors of a block, and buckets that one task holds together.
BUCKET_ROWS, BLOCK_ANCHORS, GROUP_BUCKETS = 8192, 512, 16
#: Coordinates that an anchor looks at, and the share of a bucket up to which
#: candidates are scored one by one.
FOCUS, FEW = 4, 0.1
#: Components are scored as whole numbers of this fraction.
SCALE = 256
#: Slack for rounding in ranges, which only choose candidates.
SLACK = 1e-6
#: Stands for the length of a vector of zeros.
TINY = 1e-300
LEAST, MOST = -(1 << 63), (1 << 63) - 1

BUCKETS = "bucket long, longest double, n int, ids binary, labels binary, vectors binary, orders binary"


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite numbers: vec_id, label, vector, length."""
    vector = F.col("embedding").cast("array<float>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    squares = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return embeddings.where(
        F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
    ).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        vector.alias("vector"),
        F.sqrt(squares).alias("length"),
    )


def _matrix(vectors: pa.Array) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.float32)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * SCALE)


def _directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((rows**2).sum(axis=1))
    return rows / np.maximum(lengths, TINY)[:, None], lengths


def build_buckets(rows: DataFrame) -> DataFrame:
    """Pack usable rows into buckets of similar length (a written table)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _regrouped(batches, BUCKET_ROWS):
            vectors = _matrix(batch.column("vector"))
            directions, lengths = _directions(_whole(vectors))
            orders = np.argsort(directions, axis=0, kind="stable").T.astype(np.uint16)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "bucket": int(batch.column("vec_id")[0].as_py()),
                        "longest": float(lengths.max()),
                        "n": batch.num_rows,
                        "ids": batch.column("vec_id").to_numpy().tobytes(),
                        "labels": batch.column("label").to_numpy().tobytes(),
                        "vectors": vectors.tobytes(),
                        "orders": np.ascontiguousarray(orders).tobytes(),
                    }
                ],
                _arrow(BUCKETS),
            )

    ordered = rows.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    return staged(ordered.mapInArrow(pack, BUCKETS), "length-buckets")


def _arrow(fields: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in fields.split(", "))])


def _regrouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of `size`; the last may have fewer."""
    held, n = [], 0
    for batch in batches:
        while n + batch.num_rows >= size:
            held.append(batch.slice(0, size - n))
            batch = batch.slice(size - n)
            yield pa.concat_batches(held)
            held, n = [], 0
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
    if n:
        yield pa.concat_batches(held)


class Bucket:
    """Rows of similar length, with a sorted list for each coordinate."""

    def __init__(self, n: int, longest: float, ids: bytes, labels: bytes, vectors: bytes, orders: bytes) -> None:
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.rows = _whole(np.frombuffer(vectors, np.float32).reshape(n, -1))
        self.orders = np.frombuffer(orders, np.uint16).reshape(-1, n)
        self.longest = longest
        self.directions = np.ascontiguousarray(_directions(self.rows)[0].T)
        self.reach = np.abs(self.rows).max(initial=0)

    def candidates(self, anchor: np.ndarray, size: float, least: float) -> np.ndarray | None:
        """Rows that may score `least` or more; None if these are not few."""
        share = least / max(size * self.longest, TINY)
        if share > 1 + SLACK:
            return np.zeros(0, np.int64)
        if share <= 0 or not len(self.orders):
            return None
        focus = np.argsort(-np.abs(anchor[: len(self.orders)]))[:FOCUS]
        direction = np.clip(anchor[focus] / size, -1, 1)
        wide = np.sqrt(max(1 - share * share, 0) * (1 - direction**2))
        # The nearest row in direction may itself be the axis of a coordinate.
        low = np.where(-direction >= share, -1, share * direction - wide) - SLACK
        high = np.where(direction >= share, 1, share * direction + wide) + SLACK
        spans = []
        for f, a, b in zip(focus.tolist(), low, high):
            order = self.orders[f]
            values = self.directions[f]
            begin = _first(values, order, a)
            spans.append((_first(values, order, np.nextafter(b, 2)) - begin, begin, f))
        count, begin, f = min(spans)
        if count > FEW * len(self.ids):
            return None
        found = self.orders[f][begin : begin + count].astype(np.int64)
        for f, a, b in zip(focus.tolist(), low, high):
            values = self.directions[f][found]
            found = found[(values >= a) & (values <= b)]
        return found


def _first(values: np.ndarray, order: np.ndarray, wanted: float) -> int:
    """How many values are smaller, given their sorted order."""
    return int(np.searchsorted(values, wanted, sorter=order))


def scores(rows: np.ndarray, anchors: np.ndarray, reach: float) -> np.ndarray:
    """Exact inner products of whole numbers, within the range of 64 bits."""
    d = min(rows.shape[1], anchors.shape[1])
    rows, anchors = rows[:, :d], anchors[:, :d]
    if d * reach < 2**53:
        return (rows @ anchors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = whole(rows).dot(whole(anchors).T)
    return np.frompyfunc(lambda s: min(max(s, LEAST), MOST), 1, 1)(exact).astype(np.int64)


class Wanted(NamedTuple):
    """What is looked for: the k best rows per window, with or without the anchor's label."""

    k: int
    same_label: bool


class _Search:
    """The best rows so far of a block of anchors, each with some score windows."""

    def __init__(self, anchors: dict, wanted: Wanted) -> None:
        n, self.wanted = anchors["n"], wanted
        self.ids = np.frombuffer(anchors["ids"], np.int64)
        self.labels = np.frombuffer(anchors["labels"], np.int64)
        self.rows = _whole(np.frombuffer(anchors["vectors"], np.float32).reshape(n, -1))
        self.sizes = np.sqrt((self.rows**2).sum(axis=1))
        self.lows = np.frombuffer(anchors["lows"], np.int64).reshape(n, -1).copy()
        self.highs = np.frombuffer(anchors["highs"], np.int64).reshape(n, -1)
        self.best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def meet(self, bucket: Bucket) -> None:
        reach = bucket.reach * np.abs(self.rows).max(initial=0)
        many = []
        for i in range(len(self.ids)):
            open_windows = self.lows[i] <= self.highs[i]
            if not open_windows.any():
                continue
            found = bucket.candidates(self.rows[i], self.sizes[i], float(self.lows[i][open_windows].min()))
            if found is None:
                many.append(i)
            elif len(found):
                self._take(i, bucket, found, scores(bucket.rows[found], self.rows[i : i + 1], reach)[:, 0])
        for start in range(0, len(many), 64):
            part = many[start : start + 64]
            product = scores(bucket.rows, self.rows[part], reach).T
            for i, own in zip(part, product):
                at = np.flatnonzero(own >= self.lows[i][self.lows[i] <= self.highs[i]].min())
                self._take(i, bucket, at, own[at])

    def _take(self, i: int, bucket: Bucket, at: np.ndarray, score: np.ndarray) -> None:
        fits = (bucket.labels[at] == self.labels[i]) == self.wanted.same_label
        fits &= bucket.ids[at] != self.ids[i]
        ids, score = bucket.ids[at[fits]], score[fits]
        for w, (low, high) in enumerate(zip(self.lows[i], self.highs[i])):
            inside = (score >= low) & (score <= high)
            if not inside.any():
                continue
            own_ids, own = ids[inside], score[inside]
            if (i, w) in self.best:
                own_ids = np.concatenate([self.best[i, w][0], own_ids])
                own = np.concatenate([self.best[i, w][1], own])
            if len(own) >= self.wanted.k:
                kth = np.partition(own, len(own) - self.wanted.k)[len(own) - self.wanted.k]
                self.lows[i, w] = max(low, kth)
                own_ids, own = own_ids[own >= kth], own[own >= kth]
                order = np.lexsort((own_ids, -own))[: self.wanted.k]
                own_ids, own = own_ids[order], own[order]
            self.best[i, w] = own_ids, own

    def rows_found(self) -> pa.RecordBatch:
        items = list(self.best.items())
        sizes = [len(ids) for _, (ids, _) in items]
        columns = [
            np.repeat(np.array([self.ids[i] for (i, _), _ in items], np.int64), sizes),
            np.repeat(np.array([w for (_, w), _ in items], np.int64), sizes),
            np.concatenate([ids for _, (ids, _) in items] or [np.zeros(0, np.int64)]),
            np.concatenate([own for _, (_, own) in items] or [np.zeros(0, np.int64)]),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _arrow(FOUND).names)


FOUND = "anchor_id long, window long, found_id long, score long"
ANCHORS = "block long, n int, ids binary, labels binary, vectors binary, lows binary, highs binary"


def _anchor_blocks(anchors: DataFrame) -> DataFrame:
    """Anchors (vec_id, label, vector, lows, highs) in blocks; all have equally many windows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _regrouped(batches, BLOCK_ANCHORS):
            flat = lambda c: batch.column(c).flatten().to_numpy().astype(np.int64).tobytes()
            row = {
                "block": batch.column("vec_id")[0].as_py(),
                "n": batch.num_rows,
                "ids": batch.column("vec_id").to_numpy().tobytes(),
                "labels": batch.column("label").to_numpy().tobytes(),
                "vectors": _matrix(batch.column("vector")).tobytes(),
                "lows": flat("lows"),
                "highs": flat("highs"),
            }
            yield pa.RecordBatch.from_pylist([row], _arrow(ANCHORS))

    near = anchors.select("vec_id", "label", "vector", "lows", "highs").repartitionByRange("vec_id")
    return staged(near.mapInArrow(pack, ANCHORS), "anchor-blocks")


def best_matches(anchors: DataFrame, buckets: DataFrame, wanted: Wanted) -> DataFrame:
    """(anchor_id, window, found_id, score, rank) of each anchor's best rows per window.

    A window i admits scores from lows[i] to highs[i]. Higher scores come first, ties
    by smaller id.
    """
    spark = anchors.sparkSession
    n = buckets.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(min(n, tasks), -(-n // GROUP_BUCKETS), 1)
    own = buckets.withColumn("group", F.pmod(F.xxhash64("bucket", "longest"), F.lit(groups)))
    blocks = _anchor_blocks(anchors).select(
        *[F.col(c.split()[0]).alias(f"a_{c.split()[0]}") for c in ANCHORS.split(", ")],
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"),
    )
    # A merge join hands each block of anchors all buckets of its group in turn.
    met = blocks.repartition(groups, "group").join(own.repartition(groups, "group").hint("merge"), "group")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, current, opened = None, None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda c: batch.column(c)[i].as_py()
                if get("a_block") != block:
                    if current:
                        yield current.rows_found()
                    names = ("n", "ids", "labels", "vectors", "lows", "highs")
                    block, current = get("a_block"), _Search({c: get(f"a_{c}") for c in names}, wanted)
                number = get("bucket"), get("longest")
                if number not in opened:
                    if len(opened) >= GROUP_BUCKETS:
                        opened.clear()
                    opened[number] = Bucket(*(get(c) for c in ("n", "longest", "ids", "labels", "vectors", "orders")))
                current.meet(opened[number])
        if current:
            yield current.rows_found()

    found = met.mapInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.k)


def _anchors(rows: DataFrame, lows: Column, highs: Column) -> DataFrame:
    return rows.select("vec_id", "label", "vector", lows.alias("lows"), highs.alias("highs"))


def _raised(anchors: DataFrame, buckets: DataFrame, wanted: Wanted) -> DataFrame:
    """Raise each window's low to the k-th best score that some of the rows reach.

    What is left for a search of all rows to find then hardly grows with them.
    """
    kth = best_matches(anchors, buckets, wanted).where(F.col("rank") == wanted.k)
    found = kth.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("kth"))
    raised = F.transform("lows", lambda low, w: F.greatest(low, F.try_element_at("kth", w.cast("long"))))
    joined = anchors.join(found.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left")
    return _anchors(joined, F.when(F.col("kth").isNull(), F.col("lows")).otherwise(raised), F.col("highs"))


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    embeddings has vec_id, label and embedding; is_anchor chooses the anchors by any
    of its columns. Rows without a label or vec_id, or whose vector is null or has a
    component that is null or not finite, take no part. A score is the inner product
    of both vectors in whole 256ths, rounded down; a shorter vector counts as followed
    by zeros. An anchor's positives are its best rows of the same label; for each, its
    negatives are the best rows of another label that score between the given percents
    of the positive's score. Higher scores come first, ties by smaller vec_id.

    Gives anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. Rows that share a vec_id are never matched with each other; as
    anchors only the least of them (by label and vector) counts, as candidates each one.
    """
    rows = staged(usable(embeddings), "usable-vectors")
    chosen = usable(embeddings.where(is_anchor)).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "length")).alias("a"))
    chosen = staged(chosen.select("vec_id", "a.*"), "anchors")
    buckets, first = build_buckets(rows), build_buckets(chosen)

    alike = Wanted(positives, same_label=True)
    anchors = _anchors(chosen, F.array(F.lit(LEAST)), F.array(F.lit(MOST)))
    best = staged(best_matches(_raised(anchors, first, alike), buckets, alike), "positives")

    score = F.col("score")
    part, rest = F.expr("score div 100"), score % 100
    low = part * percent[0] + F.ceil(rest * percent[0] / 100)
    high = part * percent[1] + F.floor(rest * percent[1] / 100)
    limits = best.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        *[F.max(F.when(F.col("rank") == r, c)).alias(f"{name}_{r}")
          for r in range(1, positives + 1) for name, c in (("low", low), ("high", high))]
    )
    windows = [F.array(*[F.coalesce(f"{name}_{r}", F.lit(closed).cast("long")) for r in range(1, positives + 1)])
               for name, closed in (("low", 1), ("high", 0))]
    others = Wanted(negatives, same_label=False)
    anchors = staged(_anchors(chosen.join(limits, "vec_id"), *windows), "negative-windows")
    found = best_matches(_raised(anchors, first, others), buckets, others)
    named = best.select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("window"),
        F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
    )
    return found.join(named, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
