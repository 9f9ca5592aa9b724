"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are shuffled into a word stream, which is repeated up to the source's target
and split into blocks. A binary tree over the output shards divides the block quotas by sampling
without replacement. Each shard therefore gets the composition a global shuffle would produce, every
quota is met exactly, and shards can be sampled independently.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_count,
    row_number,
    sequence,
    xxhash64,
)

from ebbwatch.functions import literal_rows
from ebbwatch.llm.arrays import expand_counts, hash_pairs
from ebbwatch.llm.rows import (
    build_row_key,
    get_shuffle_partitions,
    get_unused_column_name,
    with_offsets,
)
from ebbwatch.llm.tasks import ship_library
from ebbwatch.runtime.scratch import materialize

# Computing the targets collects one row per source to the driver.
MAX_SOURCES = 100_000
_FEISTEL_ROUNDS = 6
_SOURCE_SCHEMA = (
    "source:string, source_no:bigint, source_size:bigint, target:double, words:bigint"
)


def count_words() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace. Null text counts as 0."""
    word_count = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(word_count, lit(0)).cast("bigint")


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], scale: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``scale`` times the total size by weight, redistributing any excess over a cap."""
    caps = [Fraction(max_epochs) * size for size in sizes]
    shares = [Fraction(weight) for weight in weights]
    remaining_budget = Fraction(scale) * sum(sizes)
    remaining_weight = sum(shares)
    targets = [Fraction(0)] * len(sizes)
    weighted_sources = [source for source, share in enumerate(shares) if share]
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / shares[source]
    ):
        targets[source] = min(
            caps[source], remaining_budget * shares[source] / remaining_weight
        )
        remaining_budget -= targets[source]
        remaining_weight -= shares[source]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts for all preceding shards and for this shard.

    Traverses the tree from the root to one leaf. Each node's sample is seeded by its shard range,
    so all leaves below it see the same split.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        n_left = total * middle // n_shards - total * low // n_shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            quotas, n_left
        )
        if shard < middle:
            quotas, high = left, middle
        else:
            offsets = offsets + left
            quotas = quotas - left
            low = middle
    return offsets, quotas


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` selected by its key.

    A Feistel network permutes the enclosing power-of-four range and is reapplied to out-of-range
    values (cycle walking). The permutation is never materialized.
    """
    values, sizes, keys = (array.astype(np.uint64) for array in (indices, sizes, keys))
    half_bits = ((np.frexp(sizes.astype(float))[1] + 1) // 2).astype(np.uint64)
    active = np.arange(len(values))
    while len(active):
        bits, key = half_bits[active], keys[active]
        left = values[active] >> bits
        right = values[active] - (left << bits)
        for round_index in range(_FEISTEL_ROUNDS):
            key = hash_pairs(key, np.uint64(round_index + 1))
            left, right = right, left ^ (
                hash_pairs(right, key) >> (np.uint64(64) - bits)
            )
        values[active] = left << bits | right
        active = active[values[active] >= sizes[active]]
    return values.astype(np.int64)


def _sample_blocks(quotas: np.ndarray, n_shards: int, seed: int, batches):
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, shard_quotas = compute_shard_quotas(quotas, n_shards, shard, seed)
            sources, draws = expand_counts(shard_quotas)
            blocks = permute_indices(
                offsets[sources] + draws, quotas[sources], sources + (seed << 20)
            )
            shards = np.full(len(blocks), shard, np.int32)
            yield pa.record_batch(
                {"source_no": sources, "block": blocks, "shard": shards}
            )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix. Holds metadata only, with no document text.

    ``documents`` has each input row's ``key``, ``doc_id`` and ``size``, plus its source's
    ``source_size`` and ``target``. ``draws`` has one row per sampled occurrence of a document: its
    ``key``, ``epoch``, sampled word count (``taken``) and ``shard``.
    """

    documents: DataFrame
    draws: DataFrame
    seed: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs`` with ``epoch``, ``taken``, ``shard`` and ``position``.

        Each shard is shuffled independently. Rows are deduplicated on id, text and source before
        the join, and the remaining row is used for all of their draws.
        """
        key = get_unused_column_name(docs, "key")
        keyed = docs.drop("epoch", "taken", "shard").withColumn(
            key, build_row_key("source")
        )
        sampled = keyed.dropDuplicates([key]).join(
            self.draws.withColumnRenamed("key", key), key
        )
        sort_hash = xxhash64(lit(self.seed), "epoch", key)
        shard_window = Window.partitionBy("shard").orderBy(
            sort_hash, key, "epoch", "taken"
        )
        return sampled.withColumn("position", row_number().over(shard_window) - 1).drop(
            key
        )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    scale: float = 1.0,
    max_epochs: float = 2.0,
    whole_documents: bool = True,
    shard_words: int = 1_000_000,
    block_words: int = 2_000,
    seed: int = 0,
) -> MixPlan:
    """Plan a weighted source mix with ``scale`` times the word count of ``docs``.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence that
    is cycled over the sources in code-point order. Null is a separate source and sorts last. Each
    source is capped at ``max_epochs`` times its word count; if all hit the cap, the mix is smaller.

    Within a source, per-document sample counts differ by at most one. With ``whole_documents``, a
    source ends within half a document of its target. Otherwise its last draw is truncated to meet
    the target exactly. Documents with no words are never sampled, and duplicate rows are counted
    separately. The plan is deterministic given the rows and ``seed``.

    Shards hold about ``shard_words`` words. The tree supports fewer than 10^9 blocks, so larger
    mixes use blocks longer than ``block_words``. Exceeding ``MAX_SOURCES`` raises ``ValueError``.
    """
    if min(scale, max_epochs, shard_words, block_words) <= 0:
        raise ValueError(
            "scale, max_epochs, shard_words and block_words must be positive"
        )
    spark = docs.sparkSession
    source = col("source").cast("string")
    doc_sizes = materialize(
        docs.select(
            build_row_key("source").alias("key"),
            "doc_id",
            source,
            count_words().alias("size"),
        )
    )
    sources = _compute_source_targets(doc_sizes, weights, scale, max_epochs)
    targets = broadcast(literal_rows(spark, sources, _SOURCE_SCHEMA))
    documents = doc_sizes.join(
        targets, doc_sizes.source.eqNullSafe(targets.source)
    ).drop(targets.source)

    target_words = np.array([source["words"] for source in sources], np.int64)
    block_words = max(
        block_words, math.ceil(target_words.sum() / (10**9 - 2 * MAX_SOURCES))
    )
    n_shards = math.ceil(target_words.sum() / shard_words)
    ship_library(spark)
    blocks = spark.range(n_shards).mapInArrow(
        partial(_sample_blocks, -(-target_words // block_words), n_shards, seed),
        "source_no bigint, block bigint, shard int",
    )
    occurrences = _plan_document_occurrences(
        documents, math.ceil(max_epochs), whole_documents, seed
    )
    occurrences = occurrences.withColumn("block", expr(f"start div {block_words}"))
    draws = occurrences.join(materialize(blocks), ["source_no", "block"])
    return MixPlan(
        documents.select("key", "doc_id", "size", "source_size", "target"),
        draws.select("key", "epoch", "taken", "shard"),
        seed,
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights, scale: float, max_epochs: float
) -> list[dict]:
    sizes = dict(
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group them first")
    names = sorted(sizes, key=lambda name: (name is None, name))
    if not isinstance(weights, Mapping):
        weights = dict(zip(names, cycle(weights)))
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    targets = compute_capped_targets(
        [sizes[name] for name in names],
        [weights.get(name, 0) for name in names],
        scale,
        max_epochs,
    )
    return [
        {
            "source": name,
            "source_no": source_no,
            "source_size": sizes[name],
            "target": float(target),
            "words": round(target),
        }
        for source_no, (name, target) in enumerate(zip(names, targets))
    ]


def _plan_document_occurrences(
    documents: DataFrame, n_epochs: int, whole_documents: bool, seed: int
) -> DataFrame:
    """Return each document occurrence and its offset in the source's stream, up to the target."""
    n_buckets = 4 * get_shuffle_partitions(documents)
    doc_offsets = with_offsets(
        documents.filter("size > 0"),
        "start",
        "source_no",
        col("key"),
        col("size"),
        seed,
        n_buckets,
    )
    occurrences = (
        doc_offsets.withColumn("epoch", explode(sequence(lit(0), lit(n_epochs - 1))))
        .withColumn("start", expr("epoch * source_size + start"))
        .withColumn("taken", expr("least(size, words - start)"))
    )
    if whole_documents:
        return occurrences.filter("2 * taken >= size").withColumn("taken", col("size"))
    return occurrences.filter("taken > 0")
