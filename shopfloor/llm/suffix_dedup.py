"""Removal of every passage of ``LENGTH`` bytes or more that occurs more than once in a corpus.

Sorted, suffixes that begin with the same passage stand side by side.  To sort them on
many machines, suffixes are dealt out so that equal passages meet: each passage of
``LENGTH`` bytes goes by its anchor, the inner string of ``INNER`` bytes with the smallest
hash.  Passages in a row mostly have one anchor and travel together as one stretch of text.

Anchors that occur once cannot belong to a repeated passage, and a bit table of fixed size
tells most of them before any text is shuffled.  Equal stretches are then combined
wherever they are read, so a text with thousands of copies counts as one.  Each task sorts the
suffixes of its distinct stretches with the difference-cover algorithm and compares neighbours.

A line or phrase that very many texts share, each with other text around it, gives one anchor
more distinct stretches than a task can sort.  The passages of such an anchor are dealt
out once more, each by the hash of all its bytes, and counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.bit_table import bit_of, bit_table, may_hold
from shopfloor.llm.suffix_array import suffix_ranks
from shopfloor.llm.words import hash_windows, mix, small_batches, text_buffer
from shopfloor.session import shared_dir

LENGTH, INNER = 200, 32
#: Bytes of text that one task sorts at a time, on average.
SORTED_BYTES = 1 << 19
#: Bytes of distinct stretches from which an anchor's passages are dealt out one by one.
CROWDED_BYTES = 8 * SORTED_BYTES
#: Text is scanned in blocks of this many bytes, which overlap by LENGTH - 1.
BLOCK = 1 << 20


def stretches(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor hashes, first starts, last starts) of the passages of a text, block by block."""
    for begin in range(0, len(text) - LENGTH + 1, BLOCK):
        part = text[begin : begin + BLOCK + LENGTH - 1]
        eights = np.ndarray(len(part) - 7, "<u8", part.tobytes(), strides=(1,))
        n = len(part) - INNER + 1
        hashed = eights[:n] * np.uint64(0x9E3779B97F4A7C15)
        for i in range(8, INNER, 8):
            hashed = (hashed ^ (hashed >> np.uint64(29)) ^ eights[i : i + n]) * np.uint64(0xBF58476D1CE4E5B9)
        hashed ^= hashed >> np.uint64(32)
        # the high bits decide; the place in the low bits lets the first of equals win
        low = (hashed << np.uint64(21)) | np.arange(n, dtype=np.uint64)
        span, window = 1, LENGTH - INNER + 1
        while span < window:
            step = min(span, window - span)
            low, span = np.minimum(low[:-step], low[step:]), span + step
        place = (low & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        yield mix(hashed[place[first]]), begin + first, begin + np.append(first[1:], len(place)) - 1


def _each_text(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    data, offsets = text_buffer(column)
    for i in np.flatnonzero(np.diff(offsets) >= LENGTH):
        yield int(i), data[offsets[i] : offsets[i + 1]]


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """A bit table in which every anchor that occurs more than once has its bit set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            found = [np.zeros(0, np.uint64), *(h for _, text in _each_text(batch.column(0)) for h, _, _ in stretches(text))]
            anchors, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(times)], ["anchor", "times"])

    repeated = (
        docs.select("text")
        .mapInArrow(count, "anchor long, times long")
        .groupBy("anchor")
        .agg(F.sum("times").alias("times"))
        .filter("times > 1")
    )
    return bit_table(repeated.select(bit_of(F.col("anchor")).alias("bit")))


def _repeated_starts(texts: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """For each distinct stretch, its starts of passages that also occur elsewhere."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    values = data.astype(np.int64) + len(texts) + 1
    values[ends - 1] = np.arange(len(texts)) + 1  # each stretch ends in a value of its own
    order = np.empty(len(values), np.int64)
    order[suffix_ranks(values)] = np.arange(len(values))
    left = np.repeat(ends - 1, sizes + 1) - np.arange(len(values))
    order = order[left[order] >= LENGTH]
    passages = hash_windows(data, LENGTH)[order]
    equal = passages[1:] == passages[:-1]
    again = np.zeros(len(values), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    out = []
    for end, size, times in zip(ends, sizes, copies):
        out.append(np.arange(size - LENGTH + 1) if times > 1 else np.flatnonzero(again[end - 1 - size : end - LENGTH]))
    return out


def _runs(starts: np.ndarray) -> list[int]:
    """first, last, first, last ... of the runs of consecutive numbers."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    return np.stack([np.append(starts[0], starts[cut + 1]), np.append(starts[cut], starts[-1])], 1).ravel().tolist()


def _repeated_runs(anchors: np.ndarray, texts: list[bytes], copies: np.ndarray) -> list[list[int]]:
    """For each distinct stretch, the runs of its passages that also occur elsewhere.

    Equal passages have their anchor at the same place, so no stretch holds a passage twice.
    One that is alone with its anchor repeats as a whole or not at all, and is not sorted.
    """
    out = [[0, len(text) - LENGTH] if times > 1 else [] for text, times in zip(texts, copies)]
    _, place, sharing = np.unique(anchors, return_inverse=True, return_counts=True)
    met = np.flatnonzero(sharing[place] > 1)
    if len(met):
        for i, starts in zip(met, _repeated_starts([texts[i] for i in met], copies[met])):
            out[i] = _runs(starts)
    return out


def _split_crowded(distinct: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Rows (anchor, digest, piece, copies) to sort, and (anchor, passage, digest, start, copies) for each passage of crowded anchors."""
    sizes = distinct.groupBy("anchor").agg(F.sum(F.length("piece")).alias("bytes"))
    table = bit_table(sizes.filter(F.col("bytes") > CROWDED_BYTES).select(bit_of(F.col("anchor")).alias("bit")))
    if not table.any():
        return distinct, None

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~may_hold(table, batch.column("anchor").to_numpy())))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(table, batch.column("anchor").to_numpy())))
            for i in range(0, batch.num_rows, 1 << 10):
                part = batch.slice(i, 1 << 10)
                pieces = part.column("piece").to_pylist()
                sizes = np.array([len(x) for x in pieces])
                counts, begins = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
                owner = np.repeat(np.arange(len(pieces)), counts)
                start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                passages = hash_windows(np.frombuffer(b"".join(pieces), np.uint8), LENGTH)[begins[owner] + start]
                anchor, digest, copies = (part.column(c).take(pa.array(owner)) for c in ("anchor", "digest", "copies"))
                yield pa.RecordBatch.from_arrays(
                    [anchor, pa.array(passages.view(np.int64)), digest, pa.array(start, pa.int32()), copies],
                    ["anchor", "passage", "digest", "start", "copies"],
                )

    passages = distinct.mapInArrow(spread, "anchor long, passage long, digest binary, start int, copies long")
    return distinct.mapInArrow(keep, distinct.schema), passages


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(row, runs): for rows with repeated passages, (first start, last start) of each run of them.

    ``docs`` has (row, text), with ``row`` a key of the row.  Passages are judged on the
    whole corpus as it is, occurrences in the same text included; none spans two texts.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    table = repeated_anchors(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            at, rows = [[], [], [], []], batch.column(0)
            for i, text in _each_text(batch.column(1)):
                for anchors, first, last in stretches(text):
                    for j in np.flatnonzero(may_hold(table, anchors)):
                        piece = text[first[j] : last[j] + LENGTH].tobytes()
                        for column, value in zip(at, (i, int(first[j]), int(anchors[j] >> np.uint64(1)), piece)):
                            column.append(value)
            yield pa.RecordBatch.from_arrays(
                [rows.take(pa.array(at[0], pa.int64())), pa.array(at[1], pa.int64()), pa.array(at[2], pa.int64()), pa.array(at[3], pa.binary())],
                ["row", "first", "anchor", "piece"],
            )

    pieces = docs.select("row", "text").mapInArrow(cut, "row long, first long, anchor long, piece binary")
    pieces = pieces.withColumn("digest", F.unhex(F.substring(F.sha2("piece", 256), 1, 32)))
    distinct = pieces.groupBy("anchor", "digest", "piece").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    total = distinct.agg(F.sum(F.length("piece"))).first()[0] or 0
    sorted_here, passages = _split_crowded(distinct)

    def compare(group: pa.Table) -> pa.Table:
        found = _repeated_runs(group["anchor"].to_numpy(), group["piece"].to_pylist(), group["copies"].to_numpy())
        return pa.table({"digest": group["digest"], "runs": pa.array(found, pa.list_(pa.int32()))})

    runs = (
        sorted_here.withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(total // SORTED_BYTES + 1)))
        .groupBy("task")
        .applyInArrow(compare, "digest binary, runs array<int>")
        .filter(F.size("runs") > 0)
    )
    if passages:
        again = passages.groupBy("anchor", "passage").agg(F.sum("copies").alias("times")).filter("times > 1").select("anchor", "passage")
        starts = passages.join(again, ["anchor", "passage"]).groupBy("digest").agg(F.collect_list(F.array("start", "start")).alias("runs"))
        runs = runs.unionByName(starts.select("digest", F.flatten("runs").alias("runs")))
    moved = F.transform("runs", lambda x: x + F.col("first"))
    return (
        pieces.select("row", "first", "digest")
        .join(runs, "digest")
        .groupBy("row")
        .agg(F.flatten(F.collect_list(moved)).alias("runs"))
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and the kept bytes' SHA-256 and content.

    Removed is every byte of a passage of LENGTH bytes that also starts elsewhere; a null
    text counts as empty.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
            for text, runs in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                if runs.is_valid:
                    ends = runs.values.to_numpy().reshape(-1, 2)
                    np.add.at(edge, ends[:, 0], 1)
                    np.add.at(edge, ends[:, 1] + LENGTH, -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept = data[~gone].tobytes()
                spans = np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1)
                for column, value in zip(out.values(), (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out.values())], ["doc_id", *out])

    return (
        keyed.join(repeated_passages(keyed), "row", "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )
