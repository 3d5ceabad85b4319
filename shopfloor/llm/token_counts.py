"""Token counts under a unigram vocabulary, without producing the tokens.

The best segmentation of a word has the largest sum of piece scores; its forward scores
at a prefix depend on that prefix alone.  A batch's distinct words, read in sorted order,
are a depth-first walk through their trie, so the scores of a shared prefix are computed
once and kept on a stack, and each word's end stores its token count.  A document's count
is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopfloor.llm.words import cut_out, schema_with, split_words

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: Score of each byte of a character that no piece has.
BYTE_SCORE = -30.0
#: Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities that fall with the place in the list, the most frequent piece first."""
    return {p: -float(np.log(i + 2.0)) for i, p in enumerate(pieces)}


def count_words(words: list[str], scores: dict[str, float]) -> list[int]:
    """Tokens in the best segmentation of each word; ``words`` ascend.  Of equal sums the shorter segmentation counts."""
    longest = max(map(len, scores), default=1)
    best, tokens, counts, before = [0.0], [0], [], ""
    for word in words:
        word = WORD_START + word
        shared = len(commonprefix((before, word)))
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            top, least = best[end - 1] + BYTE_SCORE * size, tokens[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or (score == top and tokens[start] + 1 < least):
                        top, least = score, tokens[start] + 1
            best.append(top)
            tokens.append(least)
        counts.append(tokens[-1])
        before = word
    return counts


def add_token_counts(docs: DataFrame, scores: dict[str, float], column: str = "n_tokens") -> DataFrame:
    """``docs`` with the long ``column``: tokens of each whole text, split at white space; 0 for a null or empty text."""
    docs = docs.drop(column)
    at = docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            totals = np.zeros(batch.num_rows, np.int64)
            for words in split_words(batch.column(at), fold=False):
                found, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
                new = ~np.isin(found, known, assume_unique=True)
                spelled = cut_out(words.data, words.starts[first[new]], words.ends[first[new]]).cast(pa.string()).to_pylist()
                order = sorted(range(len(spelled)), key=spelled.__getitem__)
                fresh = np.zeros(len(spelled), np.int64)
                fresh[order] = count_words([spelled[i] for i in order], scores)
                known, counts = np.concatenate([known, found[new]]), np.concatenate([counts, fresh])
                by_hash = np.argsort(known)
                known, counts = known[by_hash], counts[by_hash]
                each = counts[np.searchsorted(known, found)][place]
                sums = np.concatenate([[0], np.cumsum(each)])
                totals[words.first : words.last] = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
                if len(known) > REMEMBERED:
                    known, counts = known[:0], counts[:0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals)], [*batch.schema.names, column])

    return docs.mapInArrow(apply, schema_with(docs, column, "long"))
