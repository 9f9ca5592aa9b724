"""Detect benchmark contamination in training documents using a broadcast n-gram hash index.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
Documents are scanned within their partitions, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from ebbwatch.llm.arrays import (
    TokenizedBatch,
    alphanumeric,
    expand_counts,
    merge_spans,
    window_hashes,
    without_spans,
)
from ebbwatch.llm.rows import SPANS_TYPE, get_unused_column_name, text_bytes
from ebbwatch.llm.tasks import batch_udf
from ebbwatch.runtime.scratch import materialize

_FILTER_BITS = 24
_SCAN_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS_TYPE}"
)


def _get_bitmap_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


@dataclass(frozen=True)
class _NgramTable:
    """Lookup table of the distinct benchmark n-grams of one length, sorted by hash.

    ``occupied`` is a bitmap over the hashes' top bits that rejects most lookups early. N-gram ``i``
    occurs in the benchmark items ``items[item_bounds[i] : item_bounds[i + 1]]``.
    """

    occupied: np.ndarray
    hashes: np.ndarray
    words: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ) -> _NgramTable:
        ngrams = np.lib.stride_tricks.sliding_window_view(ids, length)[starts]
        unique_ngrams, first_idx, ngram_idx = np.unique(
            ngrams, axis=0, return_index=True, return_inverse=True
        )
        hashes = window_hashes(ids, length)[starts[first_idx]]
        order = np.argsort(hashes)
        ngram_idx, items = np.unique(
            np.stack([np.argsort(order)[ngram_idx.ravel()], items]), axis=1
        )
        occupied = np.zeros(1 << _FILTER_BITS, bool)
        occupied[_get_bitmap_indices(hashes)] = True
        item_bounds = np.searchsorted(ngram_idx, np.arange(len(unique_ngrams) + 1))
        bitmap = np.packbits(occupied, bitorder="little")
        return cls(bitmap, hashes[order], unique_ngrams[order], item_bounds, items)

    @property
    def length(self) -> int:
        return self.words.shape[1]

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and n-gram index of every match, verified word by word."""
        hashes = window_hashes(ids, self.length)
        slots = _get_bitmap_indices(hashes)
        starts = np.flatnonzero(
            self.occupied[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
        )
        first_idx = np.searchsorted(self.hashes, hashes[starts])
        hit_idx, hit_offsets = expand_counts(
            np.searchsorted(self.hashes, hashes[starts], "right") - first_idx
        )
        starts = starts[hit_idx]
        ngram_idx = first_idx[hit_idx] + hit_offsets
        for offset in range(self.length):
            is_match = ids[starts + offset] == self.words[ngram_idx, offset]
            starts = starts[is_match]
            ngram_idx = ngram_idx[is_match]
        return starts, ngram_idx

    def items_of(self, window: int) -> list[int]:
        return self.items[
            self.item_bounds[window] : self.item_bounds[window + 1]
        ].tolist()


@dataclass(frozen=True)
class _BenchmarkIndex:
    """N-gram index of a set of benchmark items, dictionary-encoded with their own vocabulary."""

    vocabulary: pa.Array
    item_ids: list[str | None]
    by_length: list[_NgramTable]

    @classmethod
    def of(cls, items: pa.Table, n: int) -> _BenchmarkIndex:
        tokens = TokenizedBatch.of(items["text"].combine_chunks(), alphanumeric)
        lowercase_vocab = pc.ascii_lower(tokens.vocabulary).dictionary_encode()
        ids = lowercase_vocab.indices.to_numpy()[tokens.ids]
        word_counts = np.diff(tokens.bounds)
        lengths = np.minimum(word_counts, n)
        by_length = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx, offsets = expand_counts(
                np.where(lengths == length, word_counts - length + 1, 0)
            )
            by_length.append(
                _NgramTable.of(ids, tokens.bounds[item_idx] + offsets, item_idx, length)
            )
        return cls(lowercase_vocab.dictionary, items["item_id"].to_pylist(), by_length)


def _scan_batch(shared: Broadcast, texts: pa.Array, earlier: pa.Array) -> tuple:
    """Scan a batch against one benchmark shard and merge in the results of earlier shards.

    Returns the fields of ``_SCAN_RESULT_SCHEMA``.
    """
    index: _BenchmarkIndex = shared.value
    tokens = TokenizedBatch.of(texts, alphanumeric)
    vocab_ids = pc.index_in(pc.ascii_lower(tokens.vocabulary), index.vocabulary)
    ids = pc.fill_null(vocab_ids, len(index.vocabulary)).to_numpy()[tokens.ids]
    item_ids = [set(row) for row in earlier.field("item_ids").to_pylist()]
    spans = [
        [(s["start"], s["end"]) for s in row]
        for row in earlier.field("spans").to_pylist()
    ]

    for table in index.by_length:
        first, ngram_idx = table.find(ids)
        last = first + table.length - 1
        doc_idx = tokens.text_of(first)
        within_doc = last < tokens.bounds[doc_idx + 1]
        hits = np.stack(
            [doc_idx, ngram_idx, tokens.starts[first], tokens.ends[last]], axis=1
        )[within_doc]
        for doc_idx, _, start, end in hits.tolist():
            spans[doc_idx].append((start, end))
        for doc_idx, ngram_idx in np.unique(hits[:, :2], axis=0).tolist():
            item_ids[doc_idx].update(
                index.item_ids[item] for item in table.items_of(ngram_idx)
            )

    spans = [merge_spans(doc_spans) for doc_spans in spans]
    n_hit = np.zeros(len(texts), np.int64)
    for doc_idx, doc_spans in enumerate(spans):
        if doc_spans:
            word_starts = tokens.starts[
                tokens.bounds[doc_idx] : tokens.bounds[doc_idx + 1]
            ]
            n_hit[doc_idx] = np.diff(np.searchsorted(word_starts, doc_spans)).sum()
    return (
        np.diff(tokens.bounds),
        n_hit,
        [sorted(row - {None}) for row in item_ids],
        spans,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    cleaned_texts = [
        text
        and without_spans(text, [(span["start"], span["end"]) for span in doc_spans])
        for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist())
    ]
    return (cleaned_texts,)


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for n-gram overlap with a ``benchmark`` table of ``item_id`` and ``text``.

    An n-gram is ``n`` consecutive words of an item. A shorter item yields a single n-gram, and an
    item without words yields none. An item with a null id still matches, but is not listed.

    The benchmark is indexed and broadcast in shards of about ``part_bytes`` of text, each taking up
    to twenty times that much memory. Each additional shard costs one more scan of the documents.
    """

    benchmark: DataFrame
    n: int = 13
    min_hit_percent: int = 5
    part_bytes: int = 8 << 20

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add benchmark overlap columns to ``docs``. Each row is evaluated independently.

        ``n_hit`` of a document's ``n_words`` fall within a matching n-gram, at the UTF-8 offsets
        ``spans``. ``item_ids`` lists the matching benchmark items as sorted strings. A document is
        ``contaminated`` if ``n_hit`` is nonzero and at least ``min_hit_percent`` of its words. A
        null or empty text has no words and is not contaminated.
        """
        scanned, result_col = self._scanned(docs)
        fields = {
            name: col(result_col)[name]
            for name in scanned.schema[result_col].dataType.names
        }
        return scanned.withColumns(fields).drop(result_col)

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated rows and return the rest unchanged."""
        scanned, result_col = self._scanned(docs)
        return scanned.filter(~col(result_col)["contaminated"]).drop(result_col)

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove every matching n-gram from the text, keeping all rows. Null text stays null."""
        scanned, result_col = self._scanned(docs)
        cleaned = batch_udf(_remove_spans, "kept binary")(
            col("text").cast("binary"), col(result_col)["spans"]
        )
        return scanned.withColumn("text", cleaned["kept"].cast("string")).drop(
            result_col
        )

    def _scanned(self, docs: DataFrame) -> tuple[DataFrame, str]:
        result_col = get_unused_column_name(docs, "found")
        empty_result = expr(
            f"cast(struct(0, 0, array(), array()) AS struct<{_SCAN_RESULT_SCHEMA}>)"
        )
        docs = docs.withColumn(result_col, empty_result)
        for shard_idx, shard in enumerate(self._parts()):
            docs = materialize(docs) if shard_idx else docs
            scan_udf = batch_udf(partial(_scan_batch, shard), _SCAN_RESULT_SCHEMA)
            docs = docs.withColumn(result_col, scan_udf(text_bytes(), result_col))
        n_hit = col(result_col)["n_hit"]
        n_words = col(result_col)["n_words"]
        is_contaminated = (n_hit > 0) & (100 * n_hit >= self.min_hit_percent * n_words)
        return (
            docs.withColumn(
                result_col, col(result_col).withField("contaminated", is_contaminated)
            ),
            result_col,
        )

    def _parts(self) -> Iterator[Broadcast]:
        items = self.benchmark.select(
            col("item_id").cast("string"), text_bytes().alias("text")
        )
        total_bytes = items.agg(F.sum(F.length("text") + 16)).first()[0] or 1
        n_shards = math.ceil(total_bytes / self.part_bytes)
        for shard_idx in range(n_shards):
            shard_items = items.filter(
                pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_idx
            )
            index = _BenchmarkIndex.of(shard_items.distinct().toArrow(), self.n)
            yield items.sparkSession.sparkContext.broadcast(index)
