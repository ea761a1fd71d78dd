"""Jobs that apply the operators to the tables of a data folder.

A job takes (spark, data_dir), or the DataFrame it works on, and uses the whole table.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root, path_join, run_id
from tillroll.llm import (
    byte_bpe,
    chat_format,
    embedding_dedup,
    html_extract,
    jaccard_join,
    line_dedup,
    mixing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    sharding,
    warc,
)
from tillroll.sources.tables import read_input

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document when lines that other documents hold go."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.dedup_lines(documents)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links between sets of three-word shingles that are 90 % alike."""
    return jaccard_join.near_duplicates(read_input(spark, data_dir, "documents"), words=3, percent=90)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages written to WARC archives in the shared folder and read back from them."""
    path = path_join(checkpoint_root(spark), "warc", run_id())
    warc.write_archive(read_input(spark, data_dir, "pages"), path)
    pages = warc.read_archive(spark, path)
    return pages.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html_extract.extract_main_text(read_input(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores from a model that was trained without the held-out fold."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit_quality(documents, read_input(spark, data_dir, "labels"))
    held_out = quality_classifier.held_out(F.col("doc_id")).alias("held_out")
    return quality_classifier.score_quality(documents, model).select("doc_id", held_out, "score", "predicted")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of rules learned from the labelled documents."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(documents, read_input(spark, data_dir, "labels"))
    return quality_rules.apply_rules(documents, rules).drop("text")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    placed, pieces = mixing.mix(read_input(spark, data_dir, "documents"))
    return mixing.taken_words(placed, pieces).select("doc_id", "size", "source_size", "target", "taken", "source")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(documents, ranks).select("doc_id", "n_tokens", "token_ids")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped by links between vectors with a cosine of 0.9 or more."""
    return embedding_dedup.link_vectors(read_input(spark, data_dir, "embeddings"))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with row counts at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.shard_rows(documents, ["doc_id"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Conversations formatted as training text, and what reading that text back gives.

    The text is stored as Parquet and read back. Its messages and the text under its loss mask come
    back as digests, which are updated message by message, so that no conversation is ever whole
    in memory.
    """
    spark = messages.sparkSession
    path = path_join(checkpoint_root(spark), "conversations", run_id())
    chat_format.format_conversations(messages).write.parquet(path)
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None

        def row() -> tuple:
            turns, turn_hash, learned, loss_hash, chars = state
            return last[0], turns, turn_hash.hexdigest(), learned, loss_hash.hexdigest(), chars

        for batch in batches:
            done = []
            for conversation, text, loss in zip(batch["conv_id"], batch["text"], batch["loss"], strict=True):
                key = (None if pd.isna(conversation) else conversation,)
                if key != last:
                    if state:
                        done.append(row())
                    last, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in chat_format.read_messages(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for said in chat_format.learned_text(text, loss):
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
            yield pd.DataFrame(done, columns=names)
        if state:
            yield pd.DataFrame([row()], columns=names)

    names = [field.split()[0] for field in schema.split(", ")]
    pieces = spark.read.parquet(path).repartition("conv_id").sortWithinPartitions("conv_id", "first_turn", "piece")
    return pieces.mapInPandas(digests, schema)


def run_digests(documents: DataFrame) -> DataFrame:
    """Each document's most repetitive run, and digests of all its runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(documents.select("doc_id", "text"))
    # Periods and lengths are far below 2**26, so quotients as doubles are equal only for equal ratios.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r["length"].alias("length")
    )))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), most.alias("most"), lines.alias("lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        (-F.col("most.before")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.shorter")).alias("period"),
        F.expr("1000 * most.length div -most.shorter").alias("exponent_milli"),
        F.sha2(F.array_join("lines", "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
