"""Queries that run the corpus operators on a data folder's tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    crc32,
    length,
    lit,
    sort_array,
    struct,
    to_json,
)

from ebbwatch.functions import named
from ebbwatch.llm.decontamination import Decontaminator
from ebbwatch.llm.licenses import scan_licenses
from ebbwatch.llm.mixing import plan_mix
from ebbwatch.llm.near_duplicates import cluster_near_duplicates
from ebbwatch.llm.repeats import remove_repeats
from ebbwatch.llm.rows import text_bytes
from ebbwatch.llm.sharding import shard_corpus
from ebbwatch.llm.token_counts import UnigramModel, count_tokens
from ebbwatch.llm.toxicity import ToxicityModel
from ebbwatch.llm.warc import read_warc, write_warc
from ebbwatch.runtime.scratch import scratch_path
from ebbwatch.sources.data_folder import DataFolder

N_SHARDS = 24
TOXICITY_THRESHOLD = 0.3
MIX_CONFIG = {"weights": (5, 2, 1), "scale": 1.5, "max_epochs": 2}
TOKENIZER_FILE = "piece_bpe_32k.model"


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("documents")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding a fixed 25% held out for evaluation."""
    return DataFolder(spark, data_dir).table("labels").filter(~_is_held_out())


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards of similar byte size, and a ``slot`` within it."""
    sharded = shard_corpus(
        _load_documents(spark, data_dir), N_SHARDS, scratch_path(spark, "slot-map")
    )
    return sharded.select(
        "doc_id",
        "size",
        *named(text_crc32=crc32(text_bytes()), law=lit("bytes")),
        "shard",
        *named(slot="position", grown_shard="cast(NULL AS int)"),
        "virtual_slot",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and whether its label was held out."""
    docs = _load_documents(spark, data_dir)
    scored = ToxicityModel.fit(docs, training_labels(spark, data_dir)).score(docs)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_tokens",
        to_json("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated 400-byte substrings."""
    return remove_repeats(_load_documents(spark, data_dir)).select(
        "doc_id",
        *named(
            n_bytes=length(text_bytes()).cast("bigint"),
            n_removed="aggregate(spans, 0L, (total, span) -> total + span.end - span.start)",
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document with a 32,000-piece vocabulary, by default from TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(
        _load_documents(spark, data_dir), UnigramModel.from_sentencepiece(path)
    )
    return counts.select("doc_id", "n_pre_tokens", "n_tokens", "log_probability")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted mix of 150% of the corpus.

    ``shards`` is a comma-separated list with the shard of each draw, ordered by epoch. It is empty
    for documents that are never sampled.
    """
    mix = plan_mix(
        _load_documents(spark, data_dir), **MIX_CONFIG, whole_documents=False
    )
    shards = sort_array(collect_list(struct("epoch", "shard")))["shard"]
    totals = mix.draws.groupBy("key").agg(
        *named(
            taken=F.sum("taken"), shards=array_join(shards.cast("array<string>"), ",")
        )
    )
    return (
        mix.documents.join(totals, "key", "left")
        .fillna({"taken": 0, "shards": ""})
        .drop("key")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and read back each page's record metadata."""
    path = scratch_path(spark, "warc")
    write_warc(DataFolder(spark, data_dir).table("pages"), path)
    return read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the position and text of each notice."""
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        *named(
            licenses="array_join(licenses, ',')",
            n_findings="bigint(size(findings))",
            findings="to_json(findings)",
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the items hit."""
    benchmark = DataFolder(spark, data_dir).table("benchmark")
    scanned = Decontaminator(benchmark).scan(_load_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        "n_words",
        "n_hit",
        *named(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
        ),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the cluster's smallest id."""
    return cluster_near_duplicates(_load_documents(spark, data_dir))
