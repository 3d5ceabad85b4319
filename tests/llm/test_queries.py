"""The corpus jobs against plain Python, over whole small tables with odd rows; all texts are made up for the tests."""

import base64
import collections
import hashlib
import itertools
import os
import random
import re
import zlib
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm import byte_bpe, queries
from tests.llm.test_corpus import sentence, words_of
from tests.llm.test_hilbert_clusters import brute_force

LONG = sentence(1, 150)
TEXTS = [
    (0, ""),
    (1, LONG),
    (2, LONG.replace(" ", "\t\n", 5)),
    (3, None),
    (4, "one"),
    (5, "ONE"),
    (6, " \n"),
    (6, " \n"),
    (7, LONG + " tail"),
    (8, sentence(2, 90) + LONG[:300]),
    (9, "日本語 ß\x0b👍 it's"),
    (11, sentence(3, 3000)),
    (12, "a b"),
    *((i, sentence(i, 12 + i % 9)) for i in range(20, 120)),
]
JOBS = [
    queries.syncmer_fingerprints,
    queries.without_repeated_passages,
    queries.language_model_scores,
    queries.mixed_sources,
    queries.byte_bpe_round_trip,
    queries.token_totals,
    queries.exact_copies,
    queries.token_store_round_trip,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.near_copies,
    queries.vector_clusters,
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 3}", "x") for i, t in TEXTS]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, `group` string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2) for i, _ in TEXTS if i >= 20] + [(4, None), (9999, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(i, v) for i, v in vectors().items()], "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def vectors():
    pick = random.Random(4)
    return {i: [pick.randrange(-64, 64) / 64 for _ in range(64)] for i in range(90)}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def crc(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def rows_of(found, *columns):
    return sorted(map(tuple, found.select(*columns).collect()))


def test_edited_texts_borrow_from_the_next_document(spark, root):
    found, want = queries.syncmer_fingerprints(spark, root), []
    texts = [(i, t or "") for i, t in TEXTS]
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        cut = len(text) // 4
        want.append((i, len(text), sha(text[: len(text) - cut] + after[:cut])))
    assert rows_of(found, "doc_id", "n_chars", "edited_sha256") == sorted(want)
    assert found.filter("near_edited between 0 and 1 and near_next between 0 and 1").count() == len(TEXTS)


def test_rest_without_repeated_passages(spark, root):
    data, seen = [(i, (t or "").encode()) for i, t in TEXTS], collections.Counter()
    for _, t in data:
        seen.update(t[p : p + 200] for p in range(len(t) - 199))
    want = []
    for i, t in data:
        gone = {q for p in range(len(t) - 199) if seen[t[p : p + 200]] > 1 for q in range(p, p + 200)}
        spans = sum(q - 1 not in gone for q in gone)
        want.append((i, len(t), len(gone), spans, sha(bytes(b for q, b in enumerate(t) if q not in gone))))
    found = queries.without_repeated_passages(spark, root)
    assert rows_of(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(want)
    assert sum(r[2] > 0 for r in want) >= 4


def test_language_model_learns_from_its_folds_only(spark, root):
    known = collections.Counter(w for i, t in TEXTS if crc(i) != 1 for w in [*words_of(t), ""])
    want = [(i, crc(i) == 1, len(words_of(t)) + 1, sum(w in known for w in [*words_of(t), ""]), sum(known.values())) for i, t in TEXTS]
    found = queries.language_model_scores(spark, root)
    assert rows_of(found, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens") == sorted(want)


def test_byte_pairs_and_their_digests(spark, root):
    lines = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    ids = [(i, plain.encode_ordinary(t or ""), t or "") for i, t in TEXTS]
    want = sorted((i, len(x), sha(",".join(map(str, x))), sha(t)) for i, x, t in ids)
    assert rows_of(queries.byte_bpe_round_trip(spark, root), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_stored_tokens_and_their_checksums(spark, root):
    plain, start, want = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))), 0, []
    for i, t in TEXTS:
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
        start += len(ids)
    assert rows_of(queries.token_store_round_trip(spark, root), "doc_id", "start", "n_tokens", "ids_crc32") == sorted(want)


def test_exact_copies_name_the_row_that_stays(spark, root):
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in TEXTS]
    groups = collections.defaultdict(list)
    for i, t in plain:
        groups[t].append(i)
    want = [(i, min(groups[t]), len(groups[t]), sha(t)) for i, t in plain]
    found = queries.exact_copies(spark, root)
    assert rows_of(found, "doc_id", "keep_id", "group_size", "text_sha256") == sorted(want)
    assert rows_of(found.filter("kept"), "doc_id") == sorted((min(ids),) for ids in groups.values())


@pytest.mark.parametrize("job,size,percent", [(queries.near_duplicate_classes, 3, 90), (queries.near_copies, 2, 80)])
def test_classes_of_similar_documents(spark, root, job, size, percent):
    sets = {}
    for i, t in TEXTS:
        words = words_of(t)
        n = min(size, len(words))
        sets[i] = {tuple(words[p : p + n]) for p in range(len(words) - n + 1)} if words else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    assert len(set(label.values())) < len(label)
    assert rows_of(job(spark, root), "doc_id", "n_shingles", "component_id") == sorted((i, len(sets[i]), label[i]) for i, _ in TEXTS)


def test_toxicity_does_not_read_held_out_labels(spark, root, tmp_path):
    found = queries.toxicity_scores(spark, root)
    scores = rows_of(found, "doc_id", "held_out", "score", "predicted")
    assert [(i, held) for i, held, *_ in scores] == sorted((i, crc(i) == 0) for i, _ in TEXTS)
    assert all(0 <= s <= 1 and p == (s >= 0.5) for *_, s, p in scores)
    spark.read.parquet(f"{root}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    turned = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", turned).write.parquet(f"{tmp_path}/labels.parquet")
    assert [r[2] for r in rows_of(queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "held_out", "score", "predicted")] == pytest.approx([r[2] for r in scores])


def test_clusters_of_vectors(spark, root):
    want = [(i, *r[:4], sha(",".join(map(str, r[4])))) for i, r in brute_force(vectors(), 40, 5).items()]
    found = queries.vector_clusters(spark, root)
    assert rows_of(found, "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256") == sorted(want)


def test_no_rows_give_no_rows(spark, root, tmp_path):
    for name in ("documents", "labels", "embeddings"):
        spark.read.parquet(f"{root}/{name}.parquet").filter("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert [job.__name__ for job in JOBS if job(spark, str(tmp_path)).count()] == []


def test_token_totals_and_mixed_sources_cover_every_text(spark, root):
    totals = rows_of(queries.token_totals(spark, root), "doc_id", "n_tokens")
    assert [i for i, _ in totals] == sorted(i for i, _ in TEXTS)
    assert all((n > 0) == bool(words_of(dict(TEXTS)[i])) for i, n in totals)
    given = {(i, t) for i, t in TEXTS}
    assert {tuple(r) for r in queries.mixed_sources(spark, root).select("doc_id", "text").collect()} <= given
