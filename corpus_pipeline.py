"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, data_dir), where ``docs`` has the columns of the ``documents`` table,
and works on everything the stage before it kept. :func:`run` writes each stage's result as
Parquet to the session's shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root, path_join, run_id
from tillroll.llm import byte_bpe, jaccard_join, line_dedup, mixing, quality_classifier
from tillroll.llm.queries import RANK_FILE
from tillroll.sources.tables import read_input


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, doesn't reject."""
    model = quality_classifier.fit_quality(docs, read_input(spark, data_dir, "labels"))
    return quality_classifier.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that a document of smaller id holds too."""
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is linked by sets of five-word shingles 80 % alike."""
    return jaccard_join.one_of_each(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in their target proportions: documents in part, whole, or in two rows."""
    return mixing.mixed_texts(docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token ids of every row, and whether they decode to exactly its text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = byte_bpe.encode_texts(docs, ranks, verify=True)
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", "exact")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_near_duplicates),
    ("mixing sources", mixed_to_weights),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder and return the last one's result."""
    folder = path_join(checkpoint_root(spark), "corpus", run_id())
    docs = read_input(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = path_join(folder, str(k))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
