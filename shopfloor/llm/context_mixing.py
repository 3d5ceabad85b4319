"""Language-model scores by logistic context mixing over running text.

A text is read as its words in order and one end.  Each is written as a few bytes: a frequent word
as a code of one to three bytes, any other as a mark and its letters.  These bytes are
predicted bit by bit.  Several predictors, each a table of counts hashed by another context
(nothing but the bytes before it in the word, the word before, the two words before, ...),
give log-odds; a mixer adds them with weights learned online by gradient steps, and a last
table corrects the mixture by how often such predictions came true.

Tables, weights and corrections are learned from every word of every training text.  While the
weights are learned, each bit is predicted from the counts of all others, without itself, so that
contexts seen once don't look certain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.words import Words, fold_case, mix, split_words
from shopfloor.session import shared_dir

#: Slots of a predictor's table, and words whose counts travel to every task; the others are joined.
SLOTS_LOG2, FREQUENT = 22, 1 << 19
#: Words with a code of one byte, and of one or two; others have three.  The end of a text is the first.
SHORT, MEDIUM = 127, 127 + 112 * 256
#: Words that occur less often in training are spelled, which teaches how new words are spelled.
LEAST = 3
#: Words that hint at a text's language and subject: the latest of them is a context.
HINTS = 100
#: Letters of history that each predictor sees inside a word that is spelled.
LETTERS = (3, 5, 2, 4, 1)
FARTHEST = max(LETTERS)
#: Bytes that are predicted between two steps of the weights, and the length of these steps.
BLOCK, RATE = 1 << 14, 0.3
#: Weights are chosen by the kind of byte (first of a word, rest of a code, letter) and the bit.
KINDS, STEPS = 3, 33
#: Log-odds in tables are whole multiples of 1 / SCALE.
SCALE = 10
#: Counts that travel as one row when tables are added up.
CHUNK = 1 << 11
#: Hash of the end of a text, a token of its own.
END = 0
#: By predictor: bits to drop from the seven bytes before the last eight's first, by place in a code, then by place in a spelled word.
_HIDDEN = np.array([[56 - 8 * min(i, reach) for reach in (2, letters) for i in range(FARTHEST + 1)] for letters in LETTERS], np.uint64)


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """(hash, total): training occurrences of each word of all texts, and of their ends; 0 for unseen words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column(1).to_numpy(zero_copy_only=False)
            found = [(np.array([END], np.uint64), np.array([learn.sum()], np.int64))]
            for words in split_words(batch.column(0)):
                own = np.repeat(learn[words.first : words.last], words.counts())
                distinct, place = np.unique(words.hashes, return_inverse=True)
                found.append((distinct, np.bincount(place, own, len(distinct)).astype(np.int64)))
            hashes, times = (np.concatenate(x) for x in zip(*found))
            distinct, place = np.unique(hashes, return_inverse=True)
            times = np.bincount(place, times, len(distinct)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(times)], ["hash", "n"])

    learn = F.coalesce(training, F.lit(False)).alias("learn")
    return docs.select("text", learn).mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("total"))


@dataclass(frozen=True)
class Codes:
    """Sorted hashes of the words that have a code, and their ranks by frequency."""

    hashes: np.ndarray
    ranks: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of each hash, -1 without a code; looked up in ascending order, which is kinder to the processor's cache."""
        order = np.argsort(hashes)
        ascending = hashes[order]
        at = np.minimum(np.searchsorted(self.hashes, ascending), len(self.hashes) - 1)
        ranks = np.empty(len(hashes), np.int64)
        ranks[order] = np.where(self.hashes[at] == ascending, self.ranks[at], -1)
        return ranks


def choose_codes(hashes: np.ndarray) -> Codes:
    """Codes for the end of a text and the first of ``hashes``, which come by falling frequency."""
    coded = np.append(np.uint64(END), hashes[hashes != END])
    order = np.argsort(coded)
    return Codes(coded[order], order)


@dataclass(frozen=True)
class Symbols:
    """The bytes that stand for the words of some texts: value, text and kind of each, and a context hash by predictor."""

    data: np.ndarray
    docs: np.ndarray
    kinds: np.ndarray
    contexts: np.ndarray

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        """(kind, places) of all bytes, a block at a time."""
        for kind in range(KINDS):
            places = np.flatnonzero(self.kinds == kind)
            for i in range(0, len(places), BLOCK):
                yield kind, places[i : i + BLOCK]


def _contexts(hashes: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
    """What precedes each word, by predictor; nothing reaches back over the end of a text, whose hash is 0."""
    none = np.zeros(1, np.uint64)
    last = np.append(none, hashes[:-1])
    second = np.where(last == END, none, np.append(none, last[:-1]))
    hints = (ranks >= 0) & (ranks <= HINTS)
    latest = np.append(none, hashes)[np.maximum.accumulate(np.where(hints, np.arange(len(hashes)) + 1, 0))]
    latest = np.where(last == END, none, np.append(np.zeros(2, np.uint64), latest)[: len(hashes)])
    return [np.zeros(len(hashes), np.uint64), last, mix(last + np.uint64(1)) + second, latest, second]


def to_symbols(words: Words, codes: Codes) -> Symbols:
    counts = words.counts() + 1
    n = int(counts.sum())
    word = np.ones(n, bool)
    word[np.cumsum(counts) - 1] = False
    hashes, starts, letters = np.full(n, END, np.uint64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    hashes[word], starts[word], letters[word] = words.hashes, words.starts, words.ends - words.starts
    ranks = codes.find(hashes)
    spelled, medium, long = ranks < 0, (ranks >= SHORT) & (ranks < MEDIUM), ranks >= MEDIUM
    sizes = np.where(spelled, letters + 2, 1 + medium + 2 * long)
    first = np.cumsum(sizes) - sizes
    data = np.full(int(sizes.sum()), 32, np.uint8)  # a space ends a spelled word
    data[first] = np.where(long, 240 + ((ranks - MEDIUM) >> 16), np.where(medium, 128 + ((ranks - SHORT) >> 8), ranks + 1))
    data[first[medium] + 1] = (ranks[medium] - SHORT) & 255
    data[first[long] + 1], data[first[long] + 2] = (ranks[long] - MEDIUM) >> 8 & 255, (ranks[long] - MEDIUM) & 255
    letters = letters[spelled]
    inside = np.arange(letters.sum()) - np.repeat(np.cumsum(letters) - letters, letters)
    data[np.repeat(first[spelled] + 1, letters) + inside] = fold_case(words.data[np.repeat(starts[spelled], letters) + inside])

    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    place = np.arange(len(data), dtype=np.int32) - first.astype(np.int32)[owner]
    kinds = np.where(place == 0, 0, np.where(spelled[owner], 2, 1)).astype(np.uint8)
    past = np.ndarray(len(data), "<u8", np.append(np.zeros(8, np.uint8), data).tobytes(), strides=(1,))
    contexts = np.empty((len(LETTERS), len(data)), np.uint64)
    words_before = [np.append(x, np.uint64(0)) for x in _contexts(hashes, ranks)]
    for i in range(0, len(data), BLOCK):  # what a block needs stays in the processor's cache
        part = slice(i, i + BLOCK)
        own, kind, bytes_before = owner[part], kinds[part], past[part] >> np.uint64(8)
        letter = kind == 2
        alone = np.where(letter, n, own)  # letters follow from letters, and from the hint
        seen = np.minimum(place[part], FARTHEST) + letter * np.int32(FARTHEST + 1)
        for k, before in enumerate(words_before):
            history = bytes_before >> _HIDDEN[k].take(seen)
            contexts[k, part] = mix(before.take(own if k == 3 else alone) + mix(history * np.uint64(KINDS) + kind))
    return Symbols(data, np.repeat(np.repeat(np.arange(len(counts)), counts), sizes), kinds, contexts)


def _halves(symbols: Symbols, places: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first bit, lines by predictor, values) for both halves of some bytes; a half has a line of 16 slots."""
    data, contexts = symbols.data[places].astype(np.int64), symbols.contexts[:, places]
    table = np.arange(len(LETTERS))[:, None] << (SLOTS_LOG2 - 4)
    yield 0, (contexts >> np.uint64(68 - SLOTS_LOG2)).astype(np.int64) + table, data >> 4
    contexts = (contexts ^ (data >> 4).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    yield 4, (contexts >> np.uint64(68 - SLOTS_LOG2)).astype(np.int64) + table, data & 15


def _bits(symbols: Symbols, places: np.ndarray, odds: np.ndarray, known: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(bit number, log-odds by predictor, bits) for the 8 bits of some bytes.

    ``odds`` has a value for each slot, or with ``known`` one for each slot and bit.  Lines are fetched
    whole, once for their four bits.
    """
    width = 32 if known else 16
    rows = np.arange(len(places)) * width
    for first, lines, value in _halves(symbols, places):
        fetched = odds.view(f"V{width}").take(lines).view(np.int8)
        for i in range(4):
            bits = (value >> (3 - i)) & 1
            node = (1 << i) + (value >> (4 - i))
            yield first + i, fetched.take(rows + (2 * node + bits if known else node), 1).astype(np.float32), bits


def _bit_counts(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each slot saw a 0 and a 1, from how often each line saw each of the 16 values."""
    zeros, ones = np.zeros((2, len(halves) // 16, 16), np.int64)
    for i in range(4):
        sums = halves.reshape(-1, 1 << i, 2, 8 >> i).sum(3)
        zeros[:, 1 << i : 2 << i], ones[:, 1 << i : 2 << i] = sums[..., 0], sums[..., 1]
    return zeros.ravel(), ones.ravel()


def _step(mixed: np.ndarray) -> np.ndarray:
    return np.rint((mixed + 12) * ((STEPS - 1) / 24)).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """Log-odds by predictor and slot, mixing weights by kind and bit, and the final correction by kind, bit and step."""

    odds: np.ndarray
    weights: np.ndarray
    correction: np.ndarray


def _odds(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(SCALE * np.log((ones + 0.4) / (zeros + 0.4))), -127, 127).astype(np.int8)


def _tables(texts: DataFrame, codes: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each slot, and (slot, bit) log-odds without one occurrence of that bit."""
    slots = len(LETTERS) << SLOTS_LOG2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(slots, np.int32)
        for batch in batches:
            for words in split_words(batch.column(0)):
                symbols = to_symbols(words, codes.value)
                for _, places in symbols.blocks():
                    for _, lines, value in _halves(symbols, places):
                        np.add.at(seen, (16 * lines + value).ravel(), np.int32(1))  # a plain 1 takes a slow path
                del words, symbols  # before the next ones are made
        chunks = seen.reshape(-1, CHUNK)
        used = np.flatnonzero(chunks.any(1))
        for i in range(0, len(used), 1 << 10):
            part = used[i : i + (1 << 10)]
            planes = chunks[part].view(np.uint8).reshape(len(part), CHUNK, 4).transpose(0, 2, 1)  # high bytes, mostly 0, pack well together
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([x.tobytes() for x in planes], pa.binary())], ["chunk", "seen"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, seen in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen = np.frombuffer(seen.as_buffer(), np.uint8).reshape(4, CHUNK).T.copy().view(np.int32).ravel()
                sums[chunk] = sums[chunk] + seen if chunk in sums else seen.astype(np.int64)
        for chunk, seen in sums.items():
            zeros, ones = _bit_counts(seen)
            others = np.stack([_odds(ones, np.maximum(zeros - 1, 0)), _odds(np.maximum(ones - 1, 0), zeros)], 1)
            row = [[chunk], [_odds(ones, zeros).tobytes()], [others.tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["chunk", "odds", "others"])

    summed = texts.mapInArrow(count, "chunk long, seen binary").repartition("chunk")
    odds, others = np.zeros(slots, np.int8), np.zeros(2 * slots, np.int8)
    for batch in summed.mapInArrow(add_up, "chunk long, odds binary, others binary").toArrow().to_batches():
        for chunk, own, rest in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            odds[chunk * CHUNK :][:CHUNK] = np.frombuffer(own.as_buffer(), np.int8)
            others[2 * chunk * CHUNK :][: 2 * CHUNK] = np.frombuffer(rest.as_buffer(), np.int8)
    return odds, others


def learn(training: DataFrame, codes: Codes) -> Model:
    """Learns from the running text of all rows; each core reads one share, so that few tables are added up.

    The tables reach the tasks as broadcasts, of which a worker holds one copy; what a function refers to
    would be held twice, packed and unpacked.
    """
    context = training.sparkSession.sparkContext
    texts = training.select("text").coalesce(context.defaultParallelism)
    codes = context.broadcast(codes)
    odds, others = _tables(texts, codes)
    others = context.broadcast(others)

    def mixer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.full((KINDS, 8, len(LETTERS)), 0.3, np.float32)
        hits = np.zeros((KINDS, 8, 2 * STEPS))
        for batch in batches:
            for words in split_words(batch.column(0)):
                symbols = to_symbols(words, codes.value)
                for kind, places in symbols.blocks():
                    for i, given, bits in _bits(symbols, places, others.value, known=True):
                        given /= np.float32(SCALE)
                        mixed = np.clip(weights[kind, i] @ given, -12, 12)
                        hits[kind, i] += np.bincount(2 * _step(mixed) + bits, minlength=2 * STEPS)
                        error = bits.astype(np.float32) - 1 / (1 + np.exp(-mixed))
                        weights[kind, i] += RATE * (given @ error) / max(len(places), BLOCK // 16)
                del words, symbols
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([hits.tobytes()])], ["weights", "hits"])

    weights, hits = np.full((KINDS, 8, len(LETTERS)), 0.3e-6), np.zeros((KINDS, 8, STEPS, 2))
    for row in texts.mapInArrow(mixer, "weights binary, hits binary").collect():
        own = np.frombuffer(row.hits).reshape(hits.shape)
        weights += np.frombuffer(row.weights, np.float32).reshape(weights.shape) * own.sum((2, 3))[..., None]
        hits += own
    weights /= hits.sum((2, 3))[..., None] + 1e-6
    centre = 1 / (1 + np.exp(-np.linspace(-12, 12, STEPS)))
    true = (hits[..., 1] + 20 * centre) / (hits.sum(3) + 20)
    return Model(odds, (weights / SCALE).astype(np.float32), np.log(true / (1 - true)).astype(np.float32))


def log_probabilities(words: Words, codes: Codes, model: Model) -> np.ndarray:
    """log10 probability of each text."""
    symbols = to_symbols(words, codes)
    chance = np.empty(len(symbols.data))
    for kind, places in symbols.blocks():
        product = np.ones(len(places))
        for i, given, bits in _bits(symbols, places, model.odds):
            mixed = np.clip(model.weights[kind, i] @ given, -12, 12)
            odds = (mixed + model.correction[kind, i].take(_step(mixed))) / 2
            product /= 1 + np.exp(np.where(bits == 1, -odds, odds))
        chance[places] = product
    return np.bincount(symbols.docs, np.log10(chance), words.last - words.first)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of all texts by a model of those where ``training`` is true.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed word counts) and score
    (log10 probability under this model); one row per row of ``docs`` (doc_id, text).  A null text
    counts as empty.  Without training texts the model knows no word and spells all.
    """
    shared_dir(docs.sparkSession)
    counts = word_counts(docs, training).checkpoint()
    n, distinct = (x or 0 for x in counts.agg(F.sum("total"), F.sum((F.col("total") > 0).cast("long"))).first())
    top = counts.orderBy(F.desc("total"), "hash").limit(FREQUENT).toArrow()
    keys, totals = top["hash"].to_numpy(), top["total"].to_numpy()
    codes = choose_codes(keys[totals >= LEAST].view(np.uint64))
    order = np.argsort(keys)
    keys, totals = keys[order], totals[order]
    learned = docs.sparkSession.sparkContext.broadcast((codes, learn(docs.filter(training), codes)))
    rare = np.log10(n + 0.5 * (distinct + 1))
    base = np.log10(totals + 0.5) - rare

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text")):
                size = words.last - words.first
                found = np.concatenate([words.hashes, np.full(size, END, np.uint64)]).view(np.int64)
                owner = np.concatenate([words.docs(), np.arange(size)])
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                hit = keys[at] == found
                sums = [np.bincount(owner[hit], x[at[hit]], size) for x in (totals > 0, base)]
                rest = np.flatnonzero(~hit)
                rest = rest[np.argsort(owner[rest], kind="stable")]
                ends = np.searchsorted(owner[rest], np.arange(size + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(words.first, size),
                        pa.array(words.counts() + 1),
                        pa.array(sums[0].astype(np.int64)),
                        pa.array(log_probabilities(words, *learned.value)),
                        pa.array(sums[1]),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(found[rest])),
                    ],
                    ["doc_id", "n_tokens", "known", "score", "base", "rest"],
                )

    summed = docs.select("doc_id", "text").mapInArrow(
        add_up, "doc_id long, n_tokens long, known long, score double, base double, rest array<long>"
    )
    parts = summed.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rest = (
        parts.select("row", F.explode("rest").alias("hash"))
        .join(counts, "hash")
        .groupBy("row")
        .agg(F.sum((F.col("total") > 0).cast("long")).alias("more_known"), F.sum(F.log10(F.col("total") + 0.5) - float(rare)).alias("more_base"))
    )
    return parts.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        "score",
    )
