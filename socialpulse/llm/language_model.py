"""A log-bilinear language model of a corpus, and the probability of each text.

The model has a fixed size. The most frequent words are classes of their own; every
other word has a code of two symbols, made from its letters, whose first symbol is
its class. One part of the model predicts the class of the next word from the classes
of the two words before it, a second part the second symbol from the class and the
code of the word before it. Exact counts of all words, however many, share the probability
of a code among its words. Both parts are trained in numpy by noise-contrastive
estimation over all training texts: every task starts from the same weights, and the
results are averaged by tokens. Scores are normalised with matrix products over blocks
of contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.staging import staged
from socialpulse.llm.textarrays import BLANK, LOWER, slices, split_words, text_bytes

#: Classes: the end of a text, the most frequent words, then first symbols of codes.
END = 0
OWN_WORDS = 500
SYMBOLS = 128
#: Every task holds the counts of so many frequent words, none longer than this. All
#: others are looked up with a join, which gives the same scores.
HELD_WORDS = 20_000
HELD_BYTES = 64

DIMENSIONS = 16
NOISE = 64
BATCH = 512
RATE = 0.1
BATCH_BYTES = 8 << 20
#: Results that one task adds up on the way to the average.
FAN_IN = 32

#: Powers of an odd number, one for each place in a word.
_PLACES = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


class Words(NamedTuple):
    """What every task knows about words: counts of frequent ones, totals of codes."""

    names: pa.Array  # the first `own` have classes of their own
    counts: np.ndarray
    own: int
    ends: int
    codes: np.ndarray  # (symbols, symbols): smoothed tokens of the other words


class Part(NamedTuple):
    """Predicts a symbol from features, each a row of `before`."""

    before: np.ndarray  # (features, dimensions)
    scale: np.ndarray  # (features of one token, dimensions)
    target: np.ndarray  # (symbols, dimensions)


class Asked(NamedTuple):
    """Symbols to predict, and what their prediction starts from."""

    target: np.ndarray
    features: np.ndarray  # (features of one token, tokens)
    row: np.ndarray  # row of the shares that hold without context


def tokens(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = text_bytes(column)
    return split_words(LOWER[data], offsets, BLANK)


def word_codes(words: pa.Array) -> np.ndarray:
    """0 to SYMBOLS**2 - 1, by all letters of a word."""
    if not len(words):
        return np.zeros(0, np.int64)
    data, offsets = text_bytes(words)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    sums = np.add.reduceat((data + np.uint64(1)) * _PLACES[place % len(_PLACES)], offsets[:-1])
    mixed = (sums ^ (sums >> np.uint64(32))) * _PLACES[1]
    return (mixed >> np.uint64(40)).astype(np.int64) % SYMBOLS**2


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, code, n) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 * BATCH_BYTES):
            coded = tokens(batch.column("text"))[0].dictionary_encode()
            n = np.bincount(coded.indices.to_numpy(zero_copy_only=False), minlength=len(coded.dictionary))
            codes = word_codes(coded.dictionary)
            yield pa.RecordBatch.from_arrays(
                [coded.dictionary.cast(pa.string()), pa.array(codes, pa.int32()), pa.array(n, pa.int64())],
                ["word", "code", "n"],
            )

    found = documents.select("text").mapInArrow(count, "word string, code int, n bigint")
    return found.groupBy("word").agg(F.first("code").alias("code"), F.sum("n").alias("n"))


def known_words(counts: DataFrame, ends: int, held: int = HELD_WORDS) -> Words:
    """The most frequent words, about `held` at most, and the totals of all codes."""
    short = counts.where(F.octet_length("word") <= HELD_BYTES)
    own = short.orderBy(F.desc("n"), "word").limit(OWN_WORDS).collect()
    names = {row["word"]: row["n"] for row in own}
    # Words by steps of frequency, a few hundred at most; the upper steps that fit are held.
    step = F.floor(8 * F.log2("n"))
    room, least = held, None
    for row in sorted(short.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    if least is not None:
        for row in short.where(step >= least).collect():
            names.setdefault(row["word"], row["n"])
    codes = np.ones(SYMBOLS**2)
    for row in counts.groupBy("code").agg(F.sum(F.col("n") + 1).alias("n")).collect():  # one for each code at most
        codes[row["code"]] += row["n"]
    listed = pa.array(names, pa.string()).cast(pa.large_binary())
    numbers = np.array(list(names.values()), np.int64)
    codes -= np.bincount(word_codes(listed[: len(own)]), numbers[: len(own)] + 1, SYMBOLS**2)
    return Words(listed, numbers, len(own), ends, codes.reshape(SYMBOLS, SYMBOLS))


def numbered(words: pa.Array, known: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class and second symbol of each word, and its place among held words or -1.

    Words with a class of their own have the symbol SYMBOLS.
    """
    coded = words.dictionary_encode()
    place = pc.fill_null(pc.index_in(coded.dictionary, value_set=known.names), -1).to_numpy(zero_copy_only=False)
    own = (place >= 0) & (place < known.own)
    first, second = np.divmod(word_codes(coded.dictionary), SYMBOLS)
    at = coded.indices.to_numpy(zero_copy_only=False)
    kinds = np.where(own, place + 1, 1 + known.own + first)
    return kinds[at].astype(np.int64), np.where(own, SYMBOLS, second)[at], place[at].astype(np.int64)


def class_shares(known: Words) -> np.ndarray:
    """Share of each class among all training tokens, never nothing."""
    masses = np.concatenate([[known.ends + 1.0], known.counts[: known.own] + 1.0, known.codes.sum(1)])
    return masses / masses.sum()


def code_shares(known: Words) -> np.ndarray:
    """Share of each second symbol after each first one."""
    return known.codes / known.codes.sum(1, keepdims=True)


def sequences(kinds: np.ndarray, bounds: np.ndarray, end: int = END) -> np.ndarray:
    """(symbol, symbol before, symbol before that) of all tokens, ends included.

    Before a text's first word stand ends.
    """
    n = len(bounds) - 1
    stops = bounds[1:] + np.arange(n)
    inside = np.ones(len(kinds) + n, bool)
    inside[stops] = False
    line = np.full(len(inside), end, np.int64)
    line[inside] = kinds
    first = np.append(end, line[:-1])
    second = np.append(end, first[:-1])
    second[np.append(0, stops[:-1] + 1)] = end
    return np.stack([line, first, second])


def questions(kinds: np.ndarray, symbols: np.ndarray, bounds: np.ndarray, own: int) -> tuple[Asked, Asked, np.ndarray]:
    """What both parts have to predict; last, which tokens the second part is asked for."""
    line = sequences(kinds, bounds)
    marks = sequences(symbols, bounds, SYMBOLS)
    coded = np.flatnonzero(marks[0] < SYMBOLS)
    size = 1 + own + SYMBOLS
    given = line[0, coded]
    inner = np.stack([line[1, coded], marks[1, coded] + size, size + SYMBOLS + given - own])
    return (
        Asked(line[0], line[1:], np.zeros(line.shape[1], np.int64)),
        Asked(marks[0, coded], inner, given - 1 - own),
        coded,
    )


def new_model(own: int) -> tuple[Part, Part]:
    """For classes, from two words; for second symbols, from the code of one and the class."""
    size = 1 + own + SYMBOLS
    dice = np.random.default_rng(1)
    draw = lambda spread, *shape: dice.normal(0, spread, shape).astype(np.float32)
    level = lambda *scales: np.repeat(np.array(scales, np.float32)[:, None], DIMENSIONS, 1)
    return (
        Part(draw(0.3, size, DIMENSIONS), level(1, 0.5), draw(0.03, size, DIMENSIONS)),
        Part(draw(0.3, size + 2 * SYMBOLS + 1, DIMENSIONS), level(1, 1, 1), draw(0.03, SYMBOLS, DIMENSIONS)),
    )


def _rows_sum(rows: np.ndarray, gradient: np.ndarray, size: int) -> np.ndarray:
    """Sums of gradient rows that belong to the same weight row."""
    flat = (rows[:, None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel()
    return np.bincount(flat, gradient.ravel(), size * DIMENSIONS).reshape(size, DIMENSIONS).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place; very small values may overflow on the way to 0."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(x, out=x), out=x)
        x += 1
        return np.reciprocal(x, out=x)


def _context(part: Part, features: np.ndarray) -> np.ndarray:
    return sum(scale * part.before.take(rows, 0) for scale, rows in zip(part.scale, features))


def train(part: Part, squares: list[np.ndarray], asked: Asked, shares: np.ndarray, seed: int) -> None:
    """One pass of noise-contrastive estimation, in place.

    shares has the probability of each symbol without context, in one or more rows.
    Each step tells its true symbols from noise that the whole step shares, drawn by
    frequency; steps shrink with the squared gradients seen so far.
    """
    dice = np.random.default_rng(seed)
    drawn = shares.mean(0)
    edges = np.cumsum(drawn)
    edges[-1] = 1.0
    lean = np.log(shares / (NOISE * drawn)).astype(np.float32)
    for at in range(0, len(asked.target), BATCH):
        step = slice(at, at + BATCH)
        w, rows, line = asked.target[step], asked.features[:, step], asked.row[step]
        noise = np.searchsorted(edges, dice.random(NOISE))
        context = _context(part, rows)
        goal, other = part.target.take(w, 0), part.target.take(noise, 0)
        up = 1 - _sigmoid(np.einsum("ij,ij->i", context, goal) + lean[line, w])
        down = context @ other.T
        down += lean.take(noise, 1).take(line, 0) if len(lean) > 1 else lean.take(noise, 1)
        down = _sigmoid(down)
        back = up[:, None] * goal - down @ other
        to_target = np.concatenate([up[:, None] * context, -down.T @ context])
        changes = (
            _rows_sum(rows.ravel(), (part.scale[:, None] * back).reshape(-1, DIMENSIONS), len(part.before)),
            np.stack([np.einsum("ij,ij->j", part.before.take(row, 0), back) for row in rows]),
            _rows_sum(np.append(w, noise), to_target, len(part.target)),
        )
        for weight, square, change in zip(part, squares, changes):
            square += change * change
            weight += RATE * change / np.sqrt(square + 1.0)


def fit(documents: DataFrame, known: Words) -> tuple[Part, Part]:
    """Train on all texts; every task refines the same start on its own texts."""
    start = new_model(known.own)
    sent = documents.sparkSession.sparkContext.broadcast((known._replace(names=known.names.to_pylist()), start))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, begun = sent.value
        words = plain._replace(names=pa.array(plain.names, pa.large_binary()))
        model, seen = [Part(*(w.copy() for w in part)) for part in begun], 0
        squares = [[np.zeros_like(w) for w in part] for part in model]
        shares = class_shares(words)[None], code_shares(words)
        for batch in slices(batches, "text", BATCH_BYTES):
            found, bounds = tokens(batch.column("text"))
            kinds, symbols, _ = numbered(found, words)
            for part, square, asked, share in zip(model, squares, questions(kinds, symbols, bounds, words.own), shares):
                train(part, square, asked, share, seen)
            seen += len(kinds) + batch.num_rows
        if seen:
            yield _packed(np.concatenate([w.ravel() for part in model for w in part]).astype(np.float64) * seen, seen)

    parts = staged(documents.select("text").mapInArrow(learn, "weights binary, n bigint"), "trained")
    while (count := parts.count()) > FAN_IN:
        parts = staged(parts.repartition(-(-count // FAN_IN)).mapInArrow(_added, parts.schema), "trained")
    rows = parts.collect()  # at most FAN_IN rows of a fixed size
    if not rows:
        return start
    total = sum(np.frombuffer(r["weights"]) for r in rows) / sum(r["n"] for r in rows)
    shapes = [w.shape for part in start for w in part]
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
    weights = [p.reshape(s).astype(np.float32) for p, s in zip(np.split(total, cuts), shapes)]
    return Part(*weights[:3]), Part(*weights[3:])


def _packed(weights: np.ndarray, n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([n], pa.int64())], ["weights", "n"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = None, 0
    for batch in batches:
        for weights, count in zip(batch.column("weights"), batch.column("n")):
            part = np.frombuffer(weights.as_buffer())
            total, n = part.copy() if total is None else total + part, n + count.as_py()
    if total is not None:
        yield _packed(total, n)


def _log_sums(products: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Natural log of what the unnormalised probabilities of each row add up to."""
    top = products.max(1, keepdims=True) if products.max(initial=0) > 60 else np.float32(0)
    raised = np.exp(products - top)
    sums = raised @ shares[0] if len(shares) == 1 else np.einsum("ij,ij->i", raised, shares)
    return np.log(sums) + np.ravel(top)


def log_probabilities(part: Part, asked: Asked, shares: np.ndarray, block: int = 256) -> np.ndarray:
    """Normalised natural log-probability of each symbol in its context."""
    weights = shares.astype(np.float32)
    found = np.log(shares)[asked.row, asked.target]
    for at in range(0, len(found), block):
        step = slice(at, at + block)
        products = _context(part, asked.features[:, step]) @ part.target.T
        found[step] += products[np.arange(len(products)), asked.target[step]]
        found[step] -= _log_sums(products, weights.take(asked.row[step], 0))
    return found


def class_log_probabilities(part: Part, asked: Asked, shares: np.ndarray, block: int = 256) -> np.ndarray:
    """The same for classes, whose contexts recur: each is worked out once."""
    size = len(part.target)
    contexts, which = np.unique(asked.features[0] * size + asked.features[1], return_inverse=True)
    rows = np.stack(np.divmod(contexts, size))
    sums = np.empty(len(contexts))
    for at in range(0, len(contexts), block):
        step = slice(at, at + block)
        sums[step] = _log_sums(_context(part, rows[:, step]) @ part.target.T, shares.astype(np.float32))
    found = np.log(shares[0])[asked.target] - sums[which]
    for at in range(0, len(found), 256 * block):
        step = slice(at, at + 256 * block)
        found[step] += np.einsum("ij,ij->i", _context(part, asked.features[:, step]), part.target.take(asked.target[step], 0))
    return found


def _score(documents: DataFrame, known: Words, model: tuple[Part, Part]) -> DataFrame:
    """Per document, sums over tokens with held counts, and its other words."""
    sent = documents.sparkSession.sparkContext.broadcast((known._replace(names=known.names.to_pylist()), model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, (outer, inner) = sent.value
        held = plain._replace(names=pa.array(plain.names, pa.large_binary()))
        by_class, by_code = class_shares(held)[None], code_shares(held)
        totals = np.log10(held.codes)
        counts_log = np.append(np.log10(held.counts + 1.0), 0.0)  # the last serves place -1
        for batch in slices(batches, "text", BATCH_BYTES):
            words, bounds = tokens(batch.column("text"))
            kinds, symbols, place = numbered(words, held)
            n = batch.num_rows
            text = np.repeat(np.arange(n), np.diff(bounds))
            classes, codes, coded = questions(kinds, symbols, bounds, held.own)
            logs = class_log_probabilities(outer, classes, by_class) / np.log(10)
            logs[coded] += log_probabilities(inner, codes, by_code) / np.log(10) - totals[codes.row, codes.target]
            shared = (symbols < SYMBOLS) * counts_log[place]  # a word's part of its code
            base = np.bincount(text, counts_log[place], n) + np.log10(held.ends + 1.0)
            rest = np.flatnonzero(place < 0)
            cuts = np.searchsorted(text[rest], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(bounds) + 1, pa.int64()),
                    pa.array(np.bincount(text, place >= 0, n).astype(np.int64) + (held.ends > 0), pa.int64()),
                    pa.array(base),
                    pa.array(np.bincount(np.repeat(np.arange(n), np.diff(bounds) + 1), logs, n) + np.bincount(text, shared, n)),
                    pa.ListArray.from_arrays(pa.array(cuts), words.take(pa.array(rest)).cast(pa.string())),
                ],
                ["doc_id", "n_tokens", "n_known", "base_sum", "score", "rest"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        score,
        f"doc_id {kind}, n_tokens bigint, n_known bigint, base_sum double, score double, rest array<string>",
    )


def score_texts(documents: DataFrame, training: DataFrame, held: int = HELD_WORDS) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words of a text in lower case (A to Z), then its end; null
    texts have only the end. base_score adds up log10 of each token's smoothed
    share in the training texts, score is the model's log10 probability. Reads
    doc_id (each once) and text. `held` only moves work between tasks and a join.
    """
    counts = staged(word_counts(training), "word-counts")
    ends = training.count()
    known = known_words(counts, ends, held)
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, distinct = size[0] + ends, size[1] + (ends > 0)
    scored = staged(_score(documents, known, fit(training, known)), "scored")
    logs = counts.select("word", F.log10(F.col("n") + 1).alias("log"))
    looked_up = (
        scored.select("doc_id", F.explode("rest").alias("word"))
        .join(logs, "word")
        .groupBy("doc_id")
        .agg(F.sum("log").alias("rest_sum"), F.count("*").alias("rest_known"))
    )
    rest_sum = F.coalesce("rest_sum", F.lit(0.0))
    smoothing = float(np.log10(train_tokens + distinct + 1))
    return scored.join(looked_up, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_sum") + rest_sum - F.col("n_tokens") * smoothing).alias("base_score"),
        (F.col("score") + rest_sum).alias("score"),
    )
