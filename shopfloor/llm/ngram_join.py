"""Groups of near-duplicate documents by an exact join on the Jaccard similarity of word n-grams.

Similar sets differ in few shingles.  Dealt by their hashes into more parts than shingles
can differ, such sets have some part entirely in common, so each filled part makes one
mark, and only documents that share marks need a closer look.  A mark stands for several
shingles from all over the text: unlike single shingles or passages, it hardly ever
occurs in two documents by chance, however large the corpus is.

Where it does, a digest of a few bits a shingle turns the documents away before their sets are
sent: two sets differ in at least as many shingles as their parity bits differ in places.

``partners`` then finds the links: it partitions documents that share marks into groups, sends
each document to the groups that it may have a partner in, and opens only those whose union
of shingles has enough of the document's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopfloor.llm.partners import classes, shingle_sets, turn_away
from shopfloor.llm.words import mix
from shopfloor.session import shared_dir

#: First set size of each band.  Sets are dealt into as many parts as the largest of their band
#: needs; those that may have a partner in a higher band are dealt for that one too.
BANDS = [1]
while BANDS[-1] < 1 << 31:
    BANDS.append(max(BANDS[-1] + 1, BANDS[-1] * 5 // 4))
#: Ways of dealing that are tried until a set fills enough parts.
DEALS = 4


def marks(found: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of the filled parts of a set, and how many of them any set that is ``percent`` similar shares.

    ``found`` has the set's sorted distinct hashes.  Equal sets are not looked for.  If two
    similar sets share no filled part, the parts that they share are all empty, so both
    fill too few and both are dealt anew; the last time, empty parts make marks as well.
    """
    out, least = [np.zeros(0, np.uint64)], len(found)
    first, last = np.searchsorted(BANDS, [len(found), len(found) * 100 // percent], "right") if len(found) else (0, -1)
    for band in range(first, last + 1):
        differ = 2 * (BANDS[band] - 1) * (100 - percent) // (100 + percent)
        if not differ:
            continue
        parts = differ + 1 + differ // 10
        for deal in range(DEALS):
            hashes = np.sort(mix(found + np.uint64(deal))) if deal else found
            part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            salt = np.uint64((band * DEALS + deal) << 32)
            out.append(mix(np.add.reduceat(hashes, starts) ^ mix(part[starts] + salt)))
            if len(starts) > differ:
                break
        else:
            out.append(mix(mix(np.setdiff1d(np.arange(parts, dtype=np.uint64), part) + salt)))
        least = min(least, 1 if deal else len(starts) - differ)
    return np.concatenate(out), least


def parities(found: np.ndarray) -> np.ndarray:
    """For each of at least four slots a shingle, whether an odd number of shingles fall into it, eight slots to a byte."""
    slots = max(64, 1 << (4 * len(found) - 1).bit_length())
    return np.packbits(np.bincount((found & np.uint64(slots - 1)).astype(np.int64), minlength=slots).astype(np.uint8) & 1)


def _fold(bits: np.ndarray, width: int) -> np.ndarray:
    """Rows of parities as they are with fewer slots, in words of eight bytes."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), bits.shape[1] // width, width), 1).view(np.uint64)


def may_link(prints: list[bytes], sizes: np.ndarray, member: np.ndarray, percent: int) -> np.ndarray:
    """Whether each row is a member that another row may be similar to, or may be similar to another member.

    False only where the parities prove that no other set is ``percent`` similar.
    """
    widths, kept = np.array([len(p) for p in prints]), np.zeros(len(prints), bool)
    rows = {int(w): np.flatnonzero(widths == w) for w in np.unique(widths)}
    bits = {w: np.frombuffer(b"".join(prints[i] for i in at), np.uint8).reshape(-1, w) for w, at in rows.items()}
    for wide, asking in rows.items():
        for other, at in rows.items():
            inside, width = at[member[at]], min(wide, other)
            held = _fold(bits[other][member[at]], width)
            for i, own in zip(asking, _fold(bits[wide], width)):
                differ = np.maximum(np.bitwise_count(held ^ own).sum(1, np.int64), abs(sizes[inside] - sizes[i]))
                near = inside[(differ * (100 + percent) <= (sizes[inside] + sizes[i]) * (100 - percent)) & (inside != i)]
                kept[near] = True
                kept[i] |= len(near) > 0
    return kept


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, least, marks, parity): the set's size, a 128-bit digest, its ``marks`` and ``parities``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, least, marked, odd = [], [], [], [np.zeros(0, np.uint64)], []
            for found in shingle_sets(batch.column(1), size):
                counts.append(len(found))
                digests.append(np.array([found.sum(), mix(found).sum()], np.uint64).tobytes() if len(found) else None)
                own, shared = marks(found, percent)
                marked.append(own)
                least.append(shared)
                odd.append(parities(found).tobytes() if len(found) else None)
            ends = np.cumsum([*map(len, marked)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(marked).view(np.int64)))
            columns = [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(least, pa.int32()), lists, pa.array(odd, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "digest", "least", "marks", "parity"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, least int, marks array<long>, parity binary"
    )


def similar_classes(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles and component_id.

    Documents are linked when 100 * shared shingles >= ``percent`` * shingles of either;
    component_id is the smallest doc_id that links lead to.  A text of fewer than ``size``
    words has one shingle of all its words; one without words, or null, has none and stays
    alone.  Rows without a doc_id get a null component_id.  Sets hold 64-bit hashes.  Rows that repeat a
    doc_id should repeat its text as well: of several texts under one id, links are only sure to be found for one.
    """
    shared_dir(docs.sparkSession)
    signed = signatures(docs, size, percent).checkpoint()

    def near(table: pa.Table) -> np.ndarray:
        return may_link(table["parity"].to_pylist(), table["n_shingles"].to_numpy(), table["member"].to_numpy(), percent)

    def promising(visits: DataFrame) -> DataFrame:
        return turn_away(visits, signed, ["n_shingles", "parity"], near)

    return classes(docs, signed, size, percent, promising)


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every class of ``similar_classes``: the one with the smallest doc_id.

    Documents without words or without a doc_id have no links, so all of them stay.
    """
    gone = similar_classes(docs, size, percent).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
