"""Links between documents that share marks, by the Jaccard similarity of their word shingles.

Marks are hashes that similar documents are known to have in common; the operators that use
this module differ in how they make them.  Documents with equal sets of shingles form one
class with one representative.  Representatives that share a mark are partitioned into
groups.  A matrix with one row for each mark and group it occurs in sends each document
as a query to the groups that it may have a partner in.  There it is first held against the
union of all the group's shingles, which bounds its overlap with any member; only a group that
passes is opened, and its members compared exactly.  What leaves a group is at most one link for
each query and set of members already linked, never all pairs.

A large group is dealt out over several parts.  Each document is first compared with one part of its
own group, which links most near copies; if there are large groups, scouts then link those with common marks; after that, a
document only visits parts with members that it is not yet linked to.  The queries of a part are dealt into blocks, each with
a copy of the part's members, so that no task grows with the size of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.components import smallest_in_component
from shopfloor.llm.bit_table import BITS_LOG2, bit_of, bit_table, may_hold
from shopfloor.llm.words import shingles, split_words

#: Shingles of the members of one part, on average; the members of a group with more are dealt out over several parts.
PART = 1 << 19
#: Documents with one mark from which on those that are linked already are handled together.
COMMON = 256
#: Queries that are held against one copy of a part's members, on average.
QUERIES = 1024
VISIT = ["group", "part", "block", "doc_id", "member"]


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for words in split_words(column):
        for i in range(words.last - words.first):
            yield shingles(words.hashes[words.bounds[i] : words.bounds[i + 1]], size)


def _shared_marks(signed: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, least, mark) of the document with the smallest id of each distinct set, without most marks that occur once."""
    halves = signed.select(F.explode("marks").alias("mark")).select(F.shiftright("mark", 32).cast("int").alias("half"))
    repeated = halves.groupBy("half").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    table = bit_table(repeated.select(F.shiftrightunsigned("half", 32 - BITS_LOG2).alias("bit")))

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("marks")
            values = lists.flatten()
            kept = may_hold(table, values.to_numpy())
            ends = np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(lists.value_lengths().to_numpy()))]
            shared = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], shared], batch.schema.names)

    columns = signed.select("doc_id", "n_shingles", "digest", "least", "marks")
    thinned = columns.mapInArrow(thin, columns.schema).filter(F.size("marks") >= F.col("least"))
    first = F.min_by(F.struct("doc_id", "n_shingles", "least", "marks"), "doc_id").alias("first")
    return thinned.groupBy("digest").agg(first).select("first.doc_id", "first.n_shingles", "first.least", F.explode("first.marks").alias("mark"))


def _members(marked: DataFrame) -> DataFrame:
    """(doc_id, group, part) from rows (doc_id, n_shingles, mark, docs).

    A document's group is its mark with the most documents, so that near copies meet.
    """
    hub = F.max(F.struct("docs", "mark", "n_shingles")).alias("hub")
    return marked.groupBy("doc_id").agg(hub).select(
        "doc_id",
        F.col("hub.mark").alias("group"),
        F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("hub.docs") * F.col("hub.n_shingles") / PART)).cast("int").alias("part"),
    )


def _owned(marked: DataFrame, members: DataFrame, links: DataFrame) -> DataFrame:
    """``marked`` with the group, part and rank of each document.

    Documents of one rank are connected by ``links`` (src, dst), which lead from a document to
    one with a smaller id.  Most that are connected get one rank: following links twice is
    enough for that, and the rest only means some visits too many.  More documents make a rank higher.
    """
    alone = F.struct(F.lit(1).cast("long").alias("docs"), F.col("doc_id").alias("low"))
    owned = marked.join(members, "doc_id")
    lows = links.unionByName(links.select(F.col("dst").alias("src"), "dst")).groupBy("src").agg(F.min("dst").alias("low"))
    further = lows.select(F.col("src").alias("low"), F.col("low").alias("lowest"))
    labels = lows.join(further, "low").select(F.col("src").alias("node"), "lowest")
    sizes = labels.groupBy("lowest").agg(F.count(F.lit(1)).alias("docs"))
    ranks = labels.join(sizes, "lowest").select("node", F.struct("docs", F.col("lowest").alias("low")).alias("rank"))
    owned = owned.join(ranks, F.col("doc_id") == F.col("node"), "left")
    return owned.withColumn("rank", F.coalesce("rank", alone)).drop("node")


def _scouts(owned: DataFrame) -> DataFrame:
    """(group, part, doc_id): for each common mark, one document of each rank visits the part of the highest.

    What they find connects whole groups, so that their other members need not look for each other.
    """
    common = owned.filter(F.col("docs") > COMMON)
    aims = common.groupBy("mark").agg(F.max("rank").alias("top"), F.max_by(F.struct("group", "part"), "rank").alias("aim"))
    one = common.groupBy("mark", "rank").agg(F.min("doc_id").alias("doc_id"))
    return one.join(aims, "mark").filter("rank < top").select("aim.group", "aim.part", "doc_id").distinct()


def _queries(owned: DataFrame) -> DataFrame:
    """(group, part, doc_id): the parts in which enough of a document's marks belong to members of a higher rank.

    Of two documents that may be similar and aren't linked yet, just the one of lower rank thus visits the other.
    Documents with a common mark that are linked already are passed over together, not pair by pair.
    """
    matrix = owned.groupBy("mark", "group", "part").agg(F.max("rank").alias("top"))
    asked = owned.select("mark", "doc_id", "least", "rank", "docs")
    found = asked.filter(F.col("docs") <= COMMON).join(matrix, "mark").filter("rank < top").select("group", "part", "doc_id", "least")
    common = asked.filter(F.col("docs") > COMMON)
    open_parts = common.select("mark", "rank").distinct().join(matrix, "mark").filter("rank < top").select("mark", "rank", "group", "part")
    found = found.unionByName(common.join(open_parts, ["mark", "rank"]).select("group", "part", "doc_id", "least"))
    return (
        found.groupBy("group", "part", "doc_id")
        .agg(F.count(F.lit(1)).alias("found"), F.max("least").alias("least"))
        .filter("found >= least")
        .select("group", "part", "doc_id")
    )


def _visits(queries: DataFrame, members: DataFrame) -> DataFrame:
    """(group, part, block, doc_id, member): each query in one block of its part, and the part's members in all of them."""
    blocks = queries.groupBy("group", "part").agg(F.ceil(F.count(F.lit(1)) / QUERIES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id", "part"), F.col("blocks")).cast("int").alias("block")
    asked = queries.join(blocks, ["group", "part"]).select("group", "part", block, "doc_id", F.lit(False).alias("member"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    copied = members.join(blocks, ["group", "part"]).select("group", "part", every, "doc_id", F.lit(True).alias("member"))
    return asked.unionByName(copied).groupBy("group", "part", "block", "doc_id").agg(F.max("member").alias("member"))


def turn_away(visits: DataFrame, signed: DataFrame, columns: list[str], keep: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """``visits`` without the rows that ``keep`` rejects, by the ``columns`` of ``signed`` of all that meet in a block."""
    prints = signed.filter("digest is not null").select("doc_id", *columns).dropDuplicates(["doc_id"])

    def hold(table: pa.Table) -> pa.Table:
        return table.select(VISIT).filter(pa.array(keep(table)))

    schema = "group long, part int, block int, doc_id long, member boolean"
    return visits.join(prints, "doc_id").groupBy("group", "part", "block").applyInArrow(hold, schema)


def _link(sets: list[np.ndarray], ids: np.ndarray, member: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the queries and members of one group: from each linked document to the smallest id it leads to."""
    sizes = np.array([len(s) for s in sets])
    inside = np.flatnonzero(member)
    union, place = np.unique(np.concatenate([sets[i] for i in inside]), return_inverse=True)
    owner = np.repeat(np.arange(len(inside)), sizes[inside])
    order = np.argsort(place, kind="stable")
    owners, starts = owner[order], np.searchsorted(place[order], np.arange(len(union) + 1))
    label = np.arange(len(ids))
    for q, own in enumerate(sets):
        at = np.searchsorted(union, own)
        at[at == len(union)] = 0
        at = at[union[at] == own]
        if 100 * len(at) < percent * sizes[q]:
            continue  # not even all members together hold enough of it
        spans = [owners[starts[i] : starts[i + 1]] for i in at]
        both = np.bincount(np.concatenate(spans), minlength=len(inside))
        for m in inside[100 * both >= percent * (sizes[q] + sizes[inside] - both)]:
            if label[m] != label[q]:
                low, high = sorted((label[m], label[q]))
                label[label == high] = low
    return [(int(ids[i]), int(ids[label[i]])) for i in np.flatnonzero(label != np.arange(len(ids)))]


def _links(docs: DataFrame, visits: DataFrame, size: int, percent: int) -> DataFrame:
    """(src, dst): links between the queries and members that meet in a block."""
    visits = visits.checkpoint()
    asked_for = bit_table(visits.select(bit_of(F.xxhash64("doc_id")).alias("bit")).distinct())

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id", "text"]).filter(pa.array(may_hold(asked_for, batch.column("key").to_numpy())))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            fresh = np.append(True, ids[1:] != ids[:-1])[: len(ids)]  # the visits of a document follow each other
            packed = pa.array([s.tobytes() for s in shingle_sets(batch.column("text").filter(pa.array(fresh)), size)], pa.binary())
            sets = packed.take(pa.array(np.cumsum(fresh) - 1))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in VISIT), sets], [*VISIT, "set"])

    texts = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInArrow(pick, docs.select("doc_id", "text").schema)
    sets = texts.join(visits, "doc_id").mapInArrow(gather, "group long, part int, block int, doc_id long, member boolean, set binary")

    def compare(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["doc_id"].to_numpy(), return_index=True)
        found = [np.frombuffer(table["set"][int(i)].as_py(), np.uint64) for i in first]
        links = _link(found, ids, table["member"].to_numpy()[first], percent)
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    return sets.groupBy("group", "part", "block").applyInArrow(compare, "src long, dst long")


def classes(
    docs: DataFrame, signed: DataFrame, size: int, percent: int, promising: Callable[[DataFrame], DataFrame] = lambda visits: visits
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``signed``, which has been written to disk.

    ``signed`` has doc_id, n_shingles, digest (of the set, null if empty), marks, and least: how
    many marks a partner must share.  ``promising`` may leave out visits that can't find a partner.
    """
    filled = signed.filter("digest is not null and doc_id is not null")
    first_ids = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    marked = _shared_marks(filled)
    shared = marked.groupBy("mark").agg(F.count(F.lit(1)).alias("docs")).filter("docs > 1")  # others matter to nobody
    marked = marked.join(shared, "mark").checkpoint()
    members = _members(marked).checkpoint()
    found: list[DataFrame] = []

    def look(queries: DataFrame) -> None:
        found.append(_links(docs, promising(_visits(queries.checkpoint(), members)), size, percent).checkpoint())

    parts = members.groupBy("group").agg(F.min("part").alias("part"), F.max("part").alias("last")).checkpoint()
    look(members.select("group", "doc_id").join(parts, "group").select("group", "part", "doc_id"))
    if not parts.filter("part < last").isEmpty():
        look(_scouts(_owned(marked, members, found[0])))
    look(_queries(_owned(marked, members, reduce(DataFrame.unionByName, found))))
    lowest = smallest_in_component(reduce(DataFrame.unionByName, found))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(first_ids, "digest", "left")
        .join(lowest, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("low", "first_id", "doc_id").alias("component_id"))
    )
