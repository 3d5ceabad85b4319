"""Groups of near-duplicate documents by MinHash signatures.

Under a random hash function, the smallest hash of two sets is the same as often as their
Jaccard similarity says.  A document's signature has the minima of 240 universal hash
functions over its word shingles.  They are cut into bands, and documents that agree on a
whole band become candidates: rows a band are as many as leave a pair at the threshold a chance
of one in 100,000 to agree on none.  Candidates whose signatures agree too seldom for the threshold are
turned away; the others are compared by their full sets, so every link is exact.
Groups are the connected components of the links, by alternating large-star and small-star steps.

Documents with equal sets are one candidate, and copies that are linked already are not
compared again (see ``partners``), so no pairs of a large group are ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopfloor.llm.partners import classes, shingle_sets, turn_away
from shopfloor.llm.words import mix
from shopfloor.session import shared_dir

#: Hash functions, and the greatest chance of overlooking a pair at the threshold.
HASHES, OVERLOOKED = 240, 1e-5
#: Shingles that are hashed at once.
BLOCK = 1 << 12

_draw = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
#: Multipliers and summands of the hash functions x -> (a * x + b) mod 2^64, of which the upper half counts.
_A, _B = _draw[:HASHES, None] | np.uint64(1), _draw[HASHES:, None]


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingle hashes; the largest possible for an empty set."""
    low, x = np.full(HASHES, np.iinfo(np.uint64).max), found >> np.uint64(32)
    for i in range(0, len(x), BLOCK):
        np.minimum(low, (_A * x[i : i + BLOCK] + _B).min(1), out=low)
    return low >> np.uint64(32)


def rows_in_band(percent: int) -> int:
    """The most rows a band may have for sets that are ``percent`` similar."""
    alike = percent / 100
    fits = [r for r in range(1, HASHES + 1) if (1 - alike**r) ** (HASHES // r) <= OVERLOOKED]
    return max(fits, default=1)


def least_agreement(percent: int) -> float:
    """The share of equal minima, six standard deviations below what sets that are ``percent`` similar have on average."""
    alike = percent / 100
    return alike - 6 * (alike * (1 - alike) / HASHES) ** 0.5


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, least, marks, signature): one mark a band, and the low byte of each minimum."""
    rows = rows_in_band(percent)
    bands = HASHES // rows

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            out = []
            for found in shingle_sets(batch.column(1), size):
                if len(found):
                    low = minima(found)
                    marks = mix(salt)
                    for row in low[: bands * rows].reshape(bands, rows).T:
                        marks = mix(marks ^ row)
                    digest = np.array([found.sum(), mix(found).sum()], np.uint64).tobytes()
                    out.append((len(found), digest, 1, marks.view(np.int64), low.astype(np.uint8).tobytes()))
                else:
                    out.append((0, None, 1, [], None))
            kinds = [pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "digest", "least", "marks", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, least int, marks array<long>, signature binary"
    )


def agreeing(signed: np.ndarray, member: np.ndarray, least: float) -> np.ndarray:
    """Whether each row of ``signed`` is a member that some other row agrees with, or agrees with some other member."""
    inside, kept = np.flatnonzero(member), np.zeros(len(signed), bool)
    for i, own in enumerate(signed):
        alike = inside[(signed[inside] == own).mean(1) >= least]
        alike = alike[alike != i]
        kept[alike] = True
        kept[i] |= len(alike) > 0
    return kept


def similar_classes(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles and component_id.

    Documents are linked when 100 * shared shingles >= ``percent`` * shingles of either;
    component_id is the smallest doc_id that links lead to.  A text of fewer than ``size``
    words has one shingle of all its words; one without words, or null, has none and stays
    alone.  Rows without a doc_id get a null component_id.  Rows that repeat a doc_id should repeat its
    text as well: of several texts under one id, links are only sure to be found for one.
    """
    shared_dir(docs.sparkSession)
    signed = signatures(docs, size, percent).checkpoint()
    least = least_agreement(percent)

    def alike(table: pa.Table) -> np.ndarray:
        prints = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
        return agreeing(prints, table["member"].to_numpy(), least)

    def promising(visits: DataFrame) -> DataFrame:
        return turn_away(visits, signed, ["signature"], alike)

    return classes(docs, signed, size, percent, promising)
