"""Corpus jobs over the documents table: functions of (spark, root) that read whole tables and return one DataFrame."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import byte_bpe, context_mixing, exact_dedup, hilbert_clusters, minhash, ngram_join, source_mixing
from shopfloor.llm import suffix_dedup, syncmers, token_counts, token_store, toxicity
from shopfloor.llm.neighbours import beside_successors
from shopfloor.session import run_dir

FOLDS = 5


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A public tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def fold() -> Column:
    """The document's fold, 0 to FOLDS - 1, by its id alone; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS, F.lit(0))


def syncmer_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, with their likeness.

    The edited text has its last quarter replaced by the beginning of the next document's
    text, so near_edited shows how a fingerprint follows a large edit, and near_next how it
    tells different documents apart.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for extra, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("extra", "doc_id", "text"))):
                own = syncmers.fingerprint(text.encode())
                if held:
                    before, before_text, before_own = held
                    cut = len(before_text) // 4
                    edited = (before_text[: len(before_text) - cut] + text[:cut]).encode()
                    prints = syncmers.fingerprint(edited)
                    out.append(
                        {
                            "doc_id": before,
                            "n_chars": len(before_text),
                            "edited_sha256": hashlib.sha256(edited).hexdigest(),
                            "fingerprint": syncmers.to_string(before_own),
                            "edited_fingerprint": syncmers.to_string(prints),
                            "near_edited": syncmers.likeness(before_own, prints),
                            "near_next": syncmers.likeness(before_own, own),
                        }
                    )
                held = None if extra else (doc_id, text, own)
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64())]
        + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    return beside_successors(documents(spark, root)).mapInArrow(
        apply,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with each source's share of the text brought to the square root of its present share."""
    docs = documents(spark, root)
    return source_mixing.replicate(docs, source_mixing.tempered_rates(docs, temperature=0.5))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the bytes they decode to, for every text."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_bpe.codec(ranks)
        digits = {i: str(i) for i in codec.tokens}
        for batch in batches:
            sizes, sums, decoded = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "")
                sizes.append(len(ids))
                sums.append(hashlib.sha256(",".join(map(digits.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents(spark, root).select("doc_id", "text").mapInArrow(
        apply, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of all with its text, white space aside."""
    return exact_dedup.find_copies(documents(spark, root))


def labelled_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, text, label): texts with a toxicity label, without those of fold 0, which are held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return docs.select("doc_id", "text").join(labels.filter(F.col("label").isNotNull() & (fold() != 0)), "doc_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every text by a model that never saw the labels of fold 0."""
    docs = documents(spark, root)
    model = toxicity.train(labelled_texts(spark, docs, root))
    return toxicity.score(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by three-word shingles that are at least 90 % the same, with the smallest id of each class."""
    return ngram_join.similar_classes(documents(spark, root), size=3, percent=90)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every text under a model learned from all folds but fold 1, beside a word-count baseline."""
    scores = context_mixing.score_texts(documents(spark, root), fold() != 1)
    return scores.withColumn("held_out", fold() == 1)


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every text under the pieces of a public 32k vocabulary, without encoding it."""
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary("piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = token_counts.zipf_scores(pieces)
    return token_counts.add_token_counts(documents(spark, root).select("doc_id", "text"), scores).select("doc_id", "n_tokens")


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text without the passages of 200 bytes or more that occur more than once."""
    return suffix_dedup.remove_repeats(documents(spark, root)).drop("kept")


def token_store_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's token ids as read back from compressed files."""
    path = run_dir(spark, "tokens")
    token_store.write_tokens(documents(spark, root), path, vocabulary("byte_bpe_50k.json").decode(), end_id=2)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [row.values.to_numpy() for row in batch.column("token_ids")]
            sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array([len(x) for x in ids], pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return token_store.read_tokens(spark, path).mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 40 centroids for every vector of 64 components, after five rounds of moving the centroids."""
    found = hilbert_clusters.cluster(spark.read.parquet(f"{root}/embeddings.parquet"), dims=64, k=40, rounds=5)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by two-word shingles that are at least 80 % the same; of each class the smallest id is kept."""
    found = minhash.similar_classes(documents(spark, root), size=2, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
