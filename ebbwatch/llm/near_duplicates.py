"""Near-duplicate detection with Order MinHash, verified by banded alignment.

The sketch follows Marçais et al., "Locality-sensitive hashing for the edit distance" (2019), using
word shingles as k-mers. Unlike plain MinHash, it distinguishes a copy from a text in which the same
passages are reordered or repeated a different number of times.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame

from ebbwatch.llm.alignment import is_within_edit_distance
from ebbwatch.llm.arrays import expand_counts, hash_pairs, run_starts
from ebbwatch.llm.linking import cluster_documents, keep_cluster_representatives
from ebbwatch.llm.prefix_filter import ROUNDING_TOLERANCE
from ebbwatch.llm.shingles import build_hash_family, iter_permuted_hashes, hash_shingles


@dataclass(frozen=True)
class OrderMinHash:
    """An order-sensitive MinHash sketch for matching texts with the same shingle sequence.

    Two texts are near duplicates if both the multiset Jaccard similarity of their shingles and
    their word-level edit similarity, ``1 - distance / longer length``, reach ``threshold``. Each of
    the ``n_sketches`` hash functions samples ``sample_size`` shingles. With the defaults, the false
    negative rate is about 3 in 100,000 for pairs at the threshold with shared shingles in order.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_sketches: int = 20
    sample_size: int = 4
    seed: int = 0

    @cached_property
    def _family(self) -> np.ndarray:
        return build_hash_family(self.n_sketches, self.seed)

    def elements(self, words: np.ndarray) -> np.ndarray:
        """Hash each shingle with its number of previous occurrences, preserving text order."""
        shingles = hash_shingles(words, self.shingle_words)
        occurrences = np.zeros(len(shingles), np.uint64)
        group_starts = run_starts(np.sort(shingles))
        if len(group_starts) < len(shingles):
            counts = np.diff(group_starts, append=len(shingles))
            occurrences[np.argsort(shingles, kind="stable")] = expand_counts(counts)[1]
        return hash_pairs(occurrences, shingles)

    def bands(self, elements: np.ndarray) -> np.ndarray:
        """Return one LSH band per hash function: a hash of its smallest elements in text order."""
        size = min(self.sample_size, len(elements))
        min_indices = [
            np.sort(np.argpartition(permuted, size - 1)[:, :size])
            for permuted in iter_permuted_hashes(self._family, elements)
        ]
        return reduce(hash_pairs, elements[np.concatenate(min_indices).T])

    def sketches(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return a matrix with one row of ``bands`` per text."""
        return np.stack([self.bands(self.elements(words)) for words in texts])

    def sequence(self, words: np.ndarray) -> np.ndarray:
        """Return the words as a ``uint32`` sequence for alignment."""
        return words.astype(np.uint32)

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the edit similarity reaches the threshold."""
        max_distance = int(
            (1 - self.threshold) * max(len(left), len(right)) + ROUNDING_TOLERANCE
        )
        return is_within_edit_distance(left, right, max_distance)


def cluster_near_duplicates(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash(), block_size: int = 100
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``class_id``, the smallest id in its cluster.

    A cluster is a connected component of near duplicates. Case and whitespace type are ignored.
    Null, empty and blank texts form one cluster, and a text shorter than a shingle only matches
    exact duplicates. Rows with duplicate or null ids are clustered by their own text; a cluster
    with only null ids has a null ``class_id``. ``block_size`` is the number of texts a task
    compares at a time and does not affect the result.
    """
    return cluster_documents(docs, sketch, block_size).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash(), block_size: int = 100
) -> DataFrame:
    """Keep the row with the smallest id per cluster, unchanged. Identical rows are deduplicated."""
    return keep_cluster_representatives(
        docs, cluster_documents(docs, sketch, block_size)
    )
