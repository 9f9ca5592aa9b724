"""Assign records to size-balanced shards via virtual slots, using only built-in Spark functions.

Each record hashes to a stable slot out of several thousand. Only the small slot-to-shard mapping
changes with the corpus or the shard count, so rebalancing moves few records.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from ebbwatch.llm.rows import (
    build_row_key,
    get_shuffle_partitions,
    text_bytes,
    with_offsets,
)
from ebbwatch.runtime.files import Folder
from ebbwatch.runtime.scratch import Workspace

RECORD_OVERHEAD = 8
_UNASSIGNED = -1


def record_size() -> Column:
    """Return a record's size in bytes: its text plus a length prefix."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD


def _build_array_literal(values: tuple[int, ...], element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping that assigns virtual slot ``i`` to shard ``owners[i]``.

    Slots are derived from the text hash, so identical texts share a shard. The exception is hot
    keys, texts whose duplicates fill more than half a shard. Their hashes are in ``spread_texts``
    and are salted with ``doc_id`` across all slots. There are fewer than ``2 * n_shards`` hot keys.
    """

    version: int
    n_shards: int
    owners: tuple[int, ...]
    spread_texts: tuple[int, ...] = ()

    @classmethod
    def balanced(cls, docs: DataFrame, n_shards: int, n_slots: int = 8192) -> SlotMap:
        """Build the initial map. ``n_slots`` should be much larger than ``n_shards``."""
        return cls(0, n_shards, (_UNASSIGNED,) * n_slots).rebalanced(docs)

    def rebalanced(self, docs: DataFrame, n_shards: int | None = None) -> SlotMap:
        """Return the next version, rebalanced for a changed corpus or shard count.

        A non-empty slot moves only if its shard was removed or exceeds the mean shard size by at
        least the slot's size. Only one total per slot is collected to the driver.
        """
        n_shards = self.n_shards if n_shards is None else n_shards
        if not 0 < n_shards <= len(self.owners):
            raise ValueError(
                f"n_shards must be from 1 to {len(self.owners)}, not {n_shards}"
            )
        with Workspace(docs.sparkSession) as workspace:
            text_hash = xxhash64(text_bytes()).alias("text_hash")
            records = workspace.table(
                docs.select("doc_id", text_hash, record_size().alias("size"))
            )
            total_bytes = records.agg(F.sum("size")).first()[0] or 0
            text_sizes = records.groupBy("text_hash").agg(F.sum("size").alias("size"))
            hot_keys = text_sizes.filter(
                col("size") > total_bytes / (2 * n_shards)
            ).collect()
            updated = replace(
                self, spread_texts=tuple(sorted(row.text_hash for row in hot_keys))
            )
            slot = updated.virtual_slot(col("text_hash"))
            slot_bytes = dict(records.groupBy(slot).agg(F.sum("size")).collect())
        owners = _rebalance_slots(self.owners, slot_bytes, n_shards)
        return replace(
            updated, version=self.version + 1, n_shards=n_shards, owners=owners
        )

    def virtual_slot(self, text_hash: Column) -> Column:
        """Return the virtual slot for ``text_hash``, salting hot keys with ``doc_id``."""
        is_hot_key = array_contains(
            _build_array_literal(self.spread_texts, "bigint"), text_hash
        )
        salted = xxhash64(text_hash, col("doc_id").cast("bigint"))
        slot = pmod(
            when(is_hot_key, salted).otherwise(text_hash), lit(len(self.owners))
        )
        return slot.cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write this version under ``path``, failing if it already exists."""
        if not Folder(spark, path).create_text(
            _format_slot_map_filename(self.version), json.dumps(asdict(self))
        ):
            raise FileExistsError(f"{path} already has version {self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> SlotMap:
        """Load a saved version, defaulting to the latest."""
        folder = Folder(spark, path)
        name = (
            folder.last_name("slots-*.json")
            if version is None
            else _format_slot_map_filename(version)
        )
        if name is None or not folder.has(name):
            raise FileNotFoundError(f"{path} has no such slot map")
        payload = json.loads(folder.read_text(name))
        return cls(
            **payload | {key: tuple(payload[key]) for key in ("owners", "spread_texts")}
        )


def _format_slot_map_filename(version: int) -> str:
    return f"slots-{version:08d}.json"


def _rebalance_slots(
    owners: Sequence[int], slot_bytes: dict[int, int], n_shards: int
) -> tuple[int, ...]:
    """Move unassigned and excess slots, largest first, to the least-loaded shard."""
    loads = [0] * n_shards
    for slot, size in slot_bytes.items():
        if 0 <= owners[slot] < n_shards:
            loads[owners[slot]] += size
    mean_load = sum(slot_bytes.values()) / n_shards
    unassigned_slots = []
    for slot in sorted(slot_bytes, key=lambda slot: (-slot_bytes[slot], slot)):
        if not 0 <= owners[slot] < n_shards:
            unassigned_slots.append(slot)
        elif loads[owners[slot]] - slot_bytes[slot] >= mean_load:
            loads[owners[slot]] -= slot_bytes[slot]
            unassigned_slots.append(slot)

    # Empty slots cost nothing to move. Assign them round-robin to keep future records balanced.
    new_owners = [
        owner if slot in slot_bytes else slot % n_shards
        for slot, owner in enumerate(owners)
    ]
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, new_owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], new_owners[slot]))
    return tuple(new_owners)


def assign_shards(docs: DataFrame, slot_map: SlotMap, seed: int = 0) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and per-shard ``position`` columns to ``docs``.

    Positions are contiguous from 0, in a random order determined by ``seed``. Null text is treated
    as empty. No rows are dropped: rows with the same ID and text, including null IDs, get adjacent
    positions. Records are never split, so one that exceeds the target shard size produces an
    oversized shard.
    """
    slot = slot_map.virtual_slot(xxhash64(text_bytes()))
    assigned = docs.withColumns({"size": record_size(), "virtual_slot": slot})
    assigned = assigned.withColumn(
        "shard", get(_build_array_literal(slot_map.owners, "int"), "virtual_slot")
    )
    n_ranges = 1 + 4 * get_shuffle_partitions(docs) // slot_map.n_shards
    return with_offsets(
        assigned, "position", "shard", build_row_key(), lit(1), seed, n_ranges
    )


def shard_corpus(docs: DataFrame, n_shards: int, map_path: str) -> DataFrame:
    """Create or rebalance the slot map at ``map_path``, save it, and assign shards with it."""
    spark = docs.sparkSession
    try:
        latest = SlotMap.load(spark, map_path)
    except FileNotFoundError:
        slot_map = SlotMap.balanced(docs, n_shards)
    else:
        slot_map = latest.rebalanced(docs, n_shards)
    slot_map.save(spark, map_path)
    return assign_shards(docs, slot_map)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``, with each file sorted by ``position``."""
    sharded.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)
