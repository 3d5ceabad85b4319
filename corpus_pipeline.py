"""Prepares the documents table for training: toxic texts and copies go, sources are mixed, texts become tokens.

Each stage is a function of (spark, docs, root) that returns a DataFrame; ``run`` writes
each result as Parquet and hands it, read back, to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import byte_bpe, exact_dedup, ngram_join, source_mixing, toxicity
from shopfloor.llm.queries import documents, labelled_texts, vocabulary
from shopfloor.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out texts that the toxicity model scores at 0.5 or more."""
    model = toxicity.train(labelled_texts(spark, docs, root))
    return toxicity.score(docs, model, "_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one of all documents whose texts are equal apart from white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of every group linked by a similarity of 0.8 or more on five-word shingles."""
    return ngram_join.drop_similar(docs, size=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or thins out documents so that large sources weigh less and small ones more."""
    rates = source_mixing.tempered_rates(docs, temperature=0.5)
    return source_mixing.replicate(docs, rates).drop("copy_no")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds the token ids of every text."""
    return byte_bpe.encode(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; each stage's output stays in a new folder below the shared one."""
    docs, folder = documents(spark, root), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
