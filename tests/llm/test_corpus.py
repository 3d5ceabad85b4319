"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import base64
import collections
import hashlib
import itertools
import os
import random
import re
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import functions as F

from shopfloor.llm import byte_bpe, context_mixing, exact_dedup, minhash, ngram_join, partners, source_mixing, suffix_dedup, syncmers
from shopfloor.llm import token_counts, token_store, toxicity
from shopfloor.llm.neighbours import beside_successors
from shopfloor.llm.pieces import piece_starts
from shopfloor.llm.suffix_array import suffix_ranks
from shopfloor.llm.words import fold_case, split_words, text_buffer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ta", "Ri", "ko", "né", "su", "ß"]) for _ in range(pick.randint(1, 4))) for _ in range(n))


LONG = sentence(1, 120)
TEXTS = [
    (1, LONG),
    (2, LONG.replace(" ", "\n\t ", 3)),
    (3, LONG + " end"),
    (4, None),
    (5, ""),
    (6, "one"),
    (6, "one"),
    (7, "one two"),
    (None, LONG),
    (8, sentence(2, 300)),
    (9, "x " * 400),
    (10, sentence(3, 60) + " " + LONG[:400] + " " + sentence(4, 60)),
    (11, "  \n "),
    (12, sentence(5, 4000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns named like those the operators add or use inside."""
    rows = [(i, t, None if i == 3 else f"s{(i or 0) % 3}", "x", "y") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, `group` string, row string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def words_of(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_words_match_a_regular_expression():
    texts = [t for _, t in TEXTS]
    found = []
    for part in split_words(pa.array(texts)):
        data = fold_case(part.data)
        spans = [data[a:b].tobytes().decode() for a, b in zip(part.starts, part.ends)]
        found += [spans[a:b] for a, b in zip(part.bounds, part.bounds[1:])]
        assert len(set(zip(spans, part.hashes))) == len(set(spans)) == len(set(part.hashes))
    assert found == [words_of(t) for t in texts]


def test_exact_copies(docs, empty):
    groups = collections.defaultdict(list)
    for i, t in TEXTS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        first = True
        for i in ids:
            want.append((i, keep, len(ids), i == keep and first, hashlib.sha256(text.encode()).hexdigest()))
            first = first and i != keep
    got = [tuple(r) for r in exact_dedup.find_copies(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.find_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


@pytest.mark.parametrize("operator", [ngram_join, minhash])
@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_classes_match_all_pairs(spark, operator, size, percent):
    base = sentence(7, 80).split()
    texts = [(0, None), (1, "a"), (2, "A"), (3, "b c")]
    for i in range(4, 40):
        pick, own = random.Random(i), list(base)
        for _ in range(i % 7):
            own[pick.randrange(len(own))] = f"w{pick.randrange(5)}"
        texts.append((i, " ".join(own)))
    sets = {}
    for i, t in texts:
        w = words_of(t)
        n = min(size, len(w))
        sets[i] = {tuple(w[j : j + n]) for j in range(len(w) - n + 1)} if w else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    got = operator.similar_classes(spark.createDataFrame(texts, "doc_id long, text string"), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("operator", [ngram_join, minhash])
@pytest.mark.parametrize("size,percent", [(3, 90), (2, 50)])
def test_similar_classes_of_large_groups(spark, monkeypatch, operator, size, percent):
    monkeypatch.setattr(partners, "PART", 200)
    monkeypatch.setattr(partners, "COMMON", 3)
    monkeypatch.setattr(partners, "QUERIES", 5)
    test_similar_classes_match_all_pairs(spark, operator, size, percent)


def test_no_block_grows_with_its_group(spark):
    n = 20 * partners.QUERIES
    queries = spark.range(n).select(F.lit(1).cast("long").alias("group"), F.lit(0).alias("part"), F.col("id").alias("doc_id"))
    blocks = partners._visits(queries, queries.filter("doc_id < 100")).groupBy("group", "part", "block")
    sizes = blocks.agg(F.count("*").alias("n"), F.sum(F.col("member").cast("int")).alias("members")).collect()
    assert len(sizes) == 20 and all(r.members == 100 and r.n < 1.5 * partners.QUERIES for r in sizes)


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_enough_marks(percent):
    pick = np.random.default_rng(percent)
    for size in [*range(2, 40), *range(40, 1500, 23)]:
        pool = pick.integers(0, 1 << 64, 2 * size, dtype=np.uint64)
        spare = size * (100 - percent) // (100 + percent)  # replacing so many keeps the sets similar
        for gone, added in ((spare, spare), (size * (100 - percent) // 100, 0)):
            one, other = np.unique(pool[:size]), np.unique(pool[gone : size + added])
            both = len(np.intersect1d(one, other))
            assert 100 * both >= percent * (len(one) + len(other) - both)
            if both < max(len(one), len(other)):
                (a, least_a), (b, least_b) = ngram_join.marks(one, percent), ngram_join.marks(other, percent)
                assert len(np.intersect1d(a, b)) >= max(least_a, least_b) > 0


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_parities_never_turn_a_similar_set_away(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for n in (1, 2, 15, 16, 17, 200, 1030):
        one = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        sets += [one, one[: max(1, n * percent // 100)], np.append(one[n // 20 :], rng.integers(0, 1 << 63, n // 20).astype(np.uint64)), one[: n // 2 + 1]]
    sets.append(rng.integers(0, 1 << 63, 1000).astype(np.uint64))
    member = rng.random(len(sets)) < 0.6
    prints, sizes = [ngram_join.parities(s).tobytes() for s in sets], np.array([len(s) for s in sets])
    kept = ngram_join.may_link(prints, sizes, member, percent)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and member[j] and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                assert kept[i] and kept[j]
    assert not kept[-1]
    assert not ngram_join.may_link(prints, sizes, np.zeros(len(sets), bool), percent).any()


def test_minima_agree_as_often_as_sets_are_similar():
    pick = np.random.default_rng(0)
    pool = pick.integers(0, 1 << 64, 1000, dtype=np.uint64)
    for both in (0, 500, 800, 1000):
        one, other = pool[:both], pick.integers(0, 1 << 64, 1000 - both, dtype=np.uint64)
        agree = (minhash.minima(pool) == minhash.minima(np.concatenate([one, other]))).mean()
        assert abs(agree - both / (2000 - both)) < 0.15
    assert (minhash.minima(pool[:0]) == (1 << 32) - 1).all()
    assert [minhash.rows_in_band(p) for p in (50, 80, 90)] == [2, 6, 9]


def test_minhash_of_odd_rows(docs, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.similar_classes(docs).collect()}
    assert found[4] == (0, 4) and found[6] == (1, 6) and found[2] == found[1] == (116, 1) and found[3] == (117, 1)
    assert minhash.similar_classes(empty).count() == 0


def test_near_copies_go_and_odd_rows_stay(docs, empty):
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert 1 in ids and 2 not in ids and 3 not in ids and {4, 5, 6, 7, 8, None} <= set(ids)
    assert ngram_join.drop_similar(empty).count() == 0


def test_suffix_ranks():
    rng = np.random.default_rng(0)
    for _ in range(200):
        text = rng.integers(1, rng.integers(2, 6), rng.integers(0, 50))
        want = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert np.argsort(suffix_ranks(text)).tolist() == want


def test_repeated_passages_are_removed(docs, empty):
    size, seen = suffix_dedup.LENGTH, collections.Counter()
    data = [(i, (t or "").encode()) for i, t in TEXTS]
    for _, t in data:
        seen.update(t[p : p + size] for p in range(len(t) - size + 1))
    want = []
    for i, t in data:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - size + 1):
            if seen[t[p : p + size]] > 1:
                gone[p : p + size] = True
        spans = sum(1 for on, _ in itertools.groupby(gone.tolist()) if on)
        want.append((i, len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone) if not g)))
    got = suffix_dedup.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=str) == sorted(want, key=str)
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_passages_of_crowded_anchors(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED_BYTES", 600)
    test_repeated_passages_are_removed(docs, empty)
    rows = [(i % 3, bytes([i]), bytes([i]) * 300, 1) for i in range(7)]  # anchor 0 has 900 bytes, the others 600
    rows = [((a + 1) << 40, *r) for a, *r in rows]
    kept, passages = suffix_dedup._split_crowded(spark.createDataFrame(rows, "anchor long, digest binary, piece binary, copies long"))
    assert sorted(r.anchor >> 40 for r in kept.collect()) == [2, 2, 3, 3]
    assert passages.count() == 3 * (300 - suffix_dedup.LENGTH + 1)


def test_fingerprints_follow_edits(docs, empty):
    a, b = LONG.encode(), sentence(9, 120).encode()
    near = syncmers.likeness(syncmers.fingerprint(a), syncmers.fingerprint(a[:-60] + b[:60]))
    far = syncmers.likeness(syncmers.fingerprint(a), syncmers.fingerprint(b))
    assert near > 0.5 > 0.1 > far
    rows = syncmers.add_fingerprints(docs).select("text", "fingerprint").collect()
    prints = {(r.text or "", r.fingerprint) for r in rows}
    assert len(rows) == len(TEXTS) and len(prints) == len({text for text, _ in prints})
    assert syncmers.from_string(rows[0].fingerprint).tolist() == syncmers.fingerprint((rows[0].text or "").encode()).tolist()
    assert syncmers.add_fingerprints(empty).count() == 0


def test_each_row_stands_beside_its_successor(docs, empty):
    rows = beside_successors(docs).collect()
    ids = [r.doc_id for r in sorted(rows, key=lambda r: (r.part, r.extra, -1 if r.doc_id is None else r.doc_id)) if not r.extra]
    assert ids == sorted((i for i, _ in TEXTS), key=lambda i: -1 if i is None else i)
    parts = {r.part for r in rows}
    firsts = {p: min((-1 if r.doc_id is None else r.doc_id) for r in rows if r.part == p and not r.extra) for p in parts}
    for p in parts:
        after = min((q for q in parts if q > p), default=min(parts))
        assert {-1 if r.doc_id is None else r.doc_id for r in rows if r.part == p and r.extra} == {firsts[after]}
    assert beside_successors(empty).count() == 0


def test_byte_pairs_match_the_reference_tokenizer(docs, empty):
    raw = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(3)
    odd = ["".join(pick.choice("then éß0 \n.'s") for _ in range(pick.randint(0, 40))) for _ in range(3000)]
    codec = byte_bpe.codec(raw)
    assert all(codec.encode(t) == reference.encode_ordinary(t) for t in [*odd, "a" * 300, " " * 99 + "x", "日本語" * 20])
    rows = byte_bpe.decode(byte_bpe.encode(docs, raw), raw).collect()
    assert all(r.token_ids == reference.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode() for r in rows)
    assert len(rows) == len(TEXTS) and byte_bpe.encode(empty, raw).count() == 0


def test_workers_give_back_the_codec(spark, docs):
    raw = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    byte_bpe.encode(docs, raw).collect()

    def held(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"held": [byte_bpe.codec.cache_info().currsize]})

    assert {r.held for r in spark.range(0, 64, 1, 16).mapInArrow(held, "held long").collect()} == {0}


def test_token_store_round_trip(spark, docs, empty, tmp_path):
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    encoder, start = token_store.TextEncoder(definition), 0
    token_store.write_tokens(docs, str(tmp_path / "a"), definition, 2)
    rows = sorted(token_store.read_tokens(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    texts = sorted(TEXTS, key=lambda x: -1 if x[0] is None else x[0])
    for row, (i, text) in zip(rows, texts, strict=True):
        want = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.token_ids) == (i, start, want)
        start += len(want)
    wanted = {r.doc_id: r.token_ids for r in rows if r.doc_id in (3, 5, 12)}
    picked = token_store.read_documents(spark, str(tmp_path / "a"), [12, 3, 5, 99]).collect()
    assert {r.doc_id: r.token_ids for r in picked} == wanted and len(picked) == 3
    token_store.write_tokens(empty, str(tmp_path / "b"), definition, 2)
    assert token_store.read_tokens(spark, str(tmp_path / "b")).count() == 0


def odd_texts(count):
    """Made up from characters at which pieces begin or end."""
    pick = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "\u0085", "\x1c", "'", "'s", "'re", "'ll", "'m", "s", "re", "é", "漢", "1", "²", "!", "😀", "\u0301", "then"]
    return [None, "", *("".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(count))]


def test_pieces_match_their_pattern():
    texts = odd_texts(5000)
    for some in (texts, texts[:1], texts[:2], []):
        data, offsets = text_buffer(pa.array(some, pa.string()))
        starts = piece_starts(data, offsets)
        pieces = [bytes(data[a:b]).decode() for a, b in itertools.pairwise([*starts, len(data)])]
        assert pieces == [p for t in some for p in regex.findall(byte_bpe.PIECES, t or "")]


def test_texts_are_encoded_as_by_the_library(monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED_PIECES", 500)
    encoder, texts = token_store.TextEncoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()), odd_texts(2000)
    for some in itertools.batched([*texts, "<|endoftext|> a", "a" * 300, *texts[:300]], 150):
        ids, ends = encoder.encode(pa.array(some, pa.string()))
        want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in some]
        assert [x.tolist() for x in np.split(ids, ends)[:-1]] == want


def test_compression_leaves_no_frequent_pair(monkeypatch):
    monkeypatch.setattr(token_store, "PAIRS", 3)
    pick = np.random.default_rng(5)
    for kinds in (1, 2, 5, 40):
        ids, ends = pick.integers(0, kinds, 3000), np.unique([*pick.integers(1, 3000, 9), 3000])
        symbols, places, left, right, lengths = token_store.compress(ids, ends)
        assert token_store.expand(symbols, left, right, lengths).tolist() == ids.tolist()
        documents = np.split(symbols, places)[:-1]
        assert [len(token_store.expand(d, left, right, lengths)) for d in documents] == np.diff(ends, prepend=0).tolist()
        pairs = collections.Counter(p for d in documents for p in itertools.pairwise(d.tolist()))
        assert max(pairs.values(), default=0) < token_store.LEAST
        assert all(len(token_store.expand(np.array([token_store.BASE + i]), left, right, lengths)) == n for i, n in enumerate(lengths))


def test_token_counts_match_best_segmentation(docs, empty):
    scores = token_counts.zipf_scores(["▁", "t", "a", "ta", "▁ta", "ko", "kota", "▁one", "o", "n", "e", "Ri", "tako"])

    def best(word):
        at = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(at[end - 1][0] + token_counts.BYTE_SCORE * size, -(-at[end - 1][1] + size))]
            ways += [(at[s][0] + scores[word[s:end]], at[s][1] - 1) for s in range(end) if word[s:end] in scores]
            at.append(max(ways))
        return -at[-1][1]

    got = token_counts.add_token_counts(docs, scores).select("text", "n_tokens").collect()
    assert len(got) == len(TEXTS) and all(r.n_tokens == sum(best("▁" + w) for w in WORD.findall(r.text or "")) for r in got)
    assert token_counts.add_token_counts(empty, scores).count() == 0


def test_replication_follows_the_rates(spark, docs, empty):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 2 == 0, "a").alias("source"))
    rates = spark.createDataFrame([("a", 0.5), (None, 20.0)], "source string, rate double")
    copies = source_mixing.replicate(many, rates).groupBy("source", "doc_id").count().groupBy("source")
    stats = {r.source: r for r in copies.agg(F.sum("count").alias("n"), F.count("*").alias("docs")).collect()}
    assert abs(stats["a"].n / 5_000 - 1) < 0.05 and abs(stats[None].n / 200_000 - 1) < 0.01
    assert abs(stats["a"].docs / 10_000 - (1 - np.exp(-0.5))) < 0.02
    mixed = source_mixing.replicate(docs, source_mixing.tempered_rates(docs))
    assert mixed.columns == [*docs.columns, "copy_no"]
    assert source_mixing.replicate(empty, source_mixing.tempered_rates(empty)).count() == 0


def test_language_model_baseline_and_gain(spark, docs, empty):
    texts = [(i, sentence(i % 37 + 100, 80)) for i in range(200)] + [(None, "new"), (201, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    learn = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True))
    training = collections.Counter()
    for i, t in texts:
        if i is None or i % 5 != 1:
            training.update([*words_of(t), ""])
    n, v = sum(training.values()), len(training)
    gain = 0
    for r in context_mixing.score_texts(table, learn).collect():
        text = "new" if r.doc_id is None else dict(texts)[r.doc_id]
        tokens = [*words_of(text), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in training for t in tokens), n)
        assert r.base_score == pytest.approx(sum(np.log10((training[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens))
        assert np.isfinite(r.score) and r.score < 0
        gain += 1 if r.doc_id is not None and r.doc_id % 5 == 1 and r.score > r.base_score - 3 else 0
    assert gain >= 30
    assert context_mixing.score_texts(docs, F.lit(True)).count() == len(TEXTS)
    assert context_mixing.score_texts(empty, F.lit(True)).count() == 0


def test_language_model_follows_the_order_of_words(spark):
    """The texts are made up: each word settles which three may follow it."""
    names = sentence(11, 400).split()[:90]

    def chain(seed):
        pick, at, out = random.Random(seed), seed % 90, []
        for _ in range(60):
            at = (at * 7 + pick.randrange(3)) % 90
            out.append(names[at])
        return out

    rows = [(i, " ".join(chain(i))) for i in range(600)]
    rows += [(i + 1000, " ".join(random.Random(i).sample(chain(i), 60))) for i in range(500, 600)]
    scores = context_mixing.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 500).collect()
    score, base = {r.doc_id: r.score for r in scores}, {r.doc_id: r.base_score for r in scores}
    assert all(score[i] > score[i + 1000] + 10 and base[i] == pytest.approx(base[i + 1000]) for i in range(500, 600))


def test_word_that_is_rare_everywhere_counts_in_full(spark):
    """Each text is made up of 150 words of its own, twice each, and one that all texts share."""
    rows = [(i, " ".join([f"w{i}x{j}" for j in range(150)] * 2 + ["common"])) for i in range(6)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(6, "doc_id")
    counts = context_mixing.word_counts(table, F.lit(True)).filter(F.col("hash") != context_mixing.END)
    assert sorted(r.total for r in counts.collect()) == [2] * 900 + [6]


def test_only_stretches_that_share_an_anchor_are_sorted(monkeypatch):
    a, b, c = (sentence(i, 120).encode()[:300] for i in (31, 32, 33))
    sort, seen = suffix_dedup._repeated_starts, []
    monkeypatch.setattr(suffix_dedup, "_repeated_starts", lambda texts, copies: seen.extend(texts) or sort(texts, copies))
    found = suffix_dedup._repeated_runs(np.array([5, 7, 5, 9]), [a, b, a[40:], c], np.array([1, 3, 1, 1]))
    assert found == [[40, 100], [0, 100], [0, 60], []]
    assert seen == [a, a[40:]]


def test_toxicity_examples_take_little_memory():
    """How far the peak rises for 60 MB of places, in a process of its own and on made-up texts."""
    script = """
import numpy as np, pyarrow as pa
from shopfloor.llm import toxicity
words = np.array([f"w{i}" for i in range(50000)])
texts = pa.array([" ".join(row) for row in words[np.random.default_rng(1).integers(0, 50000, (10000, 400))]])
labels = pa.array(np.zeros(10000, np.int32))
peak = lambda: int(next(x for x in open("/proc/self/status") if x.startswith("VmHWM")).split()[1]) >> 10
before = peak()
examples = list(toxicity._examples(texts, labels))
print(len(examples), peak() - before)
"""
    found = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True, cwd=Path(__file__).parents[2])
    count, grown = map(int, found.stdout.split())
    assert count == 10000 and grown < 80


def test_toxicity_on_held_out_texts(spark, docs, empty):
    """The insults are invented words; the label says whether a text has one."""
    rows = []
    for i in range(900):
        bad = i % 4 == 0
        rows.append((i, sentence(i, 30) + (f" grobl{'aeiou'[i % 5]}x " if bad else " ") + sentence(i + 5000, 10), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(table.filter("doc_id < 600"))
    held = toxicity.score(table.filter("doc_id >= 600"), model).collect()
    assert sum((r.toxicity >= 0.5) == (r.label == 1) for r in held) >= 0.97 * len(held)
    scored = toxicity.score(docs, model)
    assert scored.columns == [*docs.columns, "toxicity"] and scored.filter("toxicity between 0 and 1").count() == len(TEXTS)
    assert toxicity.score(empty, toxicity.train(table.filter("false"))).count() == 0


def test_context_mixing_learns_from_all_shares_at_once(spark):
    def jobs(shares):
        table = spark.range(400).selectExpr("concat('word', id % 7, ' and more') text").repartition(shares)
        spark.sparkContext.setJobGroup(f"shares-{shares}", "")
        context_mixing.learn(table, context_mixing.choose_codes(np.zeros(0, np.uint64)))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"shares-{shares}"))

    assert jobs(4) == jobs(1)


def test_bits_are_counted_from_halves_of_bytes():
    seen = np.random.default_rng(5).integers(0, 9, 32)
    zeros, ones = np.zeros((2, 32), int)
    for at, times in enumerate(seen):
        node = 1
        for i in range(4):
            bit = at >> (3 - i) & 1
            (ones if bit else zeros)[at // 16 * 16 + node] += times
            node = 2 * node + bit
    assert [x.tolist() for x in context_mixing._bit_counts(seen)] == [zeros.tolist(), ones.tolist()]


def test_context_mixing_sends_its_tables_as_broadcasts(spark, docs, monkeypatch):
    frame, sizes = type(docs), []

    def measured(self, function, *args, plain=frame.mapInArrow, **options):
        sizes.append(len(cloudpickle.dumps(function)))
        return plain(self, function, *args, **options)

    monkeypatch.setattr(frame, "mapInArrow", measured)
    assert context_mixing.score_texts(docs, F.lit(True)).count() == len(TEXTS)
    assert len(sizes) == 5 and max(sizes) < 1 << 20
