"""MinHash document fingerprints, Jaccard similarity estimation and near-duplicate clustering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    lit,
    regexp_extract_all,
    struct,
    try_divide,
    zip_with,
)

from ebbwatch.llm.arrays import (
    sizes_to_offsets,
    iter_chunk_slices,
    hash_pairs,
    run_starts,
)
from ebbwatch.llm.linking import cluster_documents
from ebbwatch.llm.rows import valid_text
from ebbwatch.llm.shingles import (
    build_hash_family,
    hash_shingles,
    hash_shingles_batch,
    hash_words,
)
from ebbwatch.llm.tasks import batch_udf

_HALF_HASH_BITS = np.uint64(32)
_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """Computes signatures of ``n_bands * band_rows`` min-hashes over a text's word shingles.

    With the defaults, a pair at ``threshold`` shares no band about 7 times in 100,000, and the
    Jaccard estimate from two signatures has a standard error of at most 0.046.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 24
    band_rows: int = 5
    seed: int = 0

    @cached_property
    def _family(self) -> np.ndarray:
        return build_hash_family(self.n_bands * self.band_rows, self.seed).astype(
            np.uint32
        )

    def elements(self, words: np.ndarray) -> np.ndarray:
        """Return the distinct shingle hashes."""
        shingles = np.sort(hash_shingles(words, self.shingle_words))
        return shingles[run_starts(shingles)]

    def signatures(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per text: its min-hash under each permutation ``(a x + b) mod 2^32``.

        The high bits, which determine the minimum, are those of the universal multiply-shift family.
        """
        min_hashes = np.empty((len(self._family), len(texts)), np.uint32)
        for chunk in iter_chunk_slices(
            np.array([len(words) for words in texts]), _WORDS_PER_BATCH
        ):
            shingles = hash_shingles_batch(texts[chunk], self.shingle_words)
            starts = sizes_to_offsets([len(doc_shingles) for doc_shingles in shingles])[
                :-1
            ]
            values = (np.concatenate(shingles) >> _HALF_HASH_BITS).astype(np.uint32)
            permuted = np.empty_like(values)
            for (multiplier, offset), output_row in zip(
                self._family, min_hashes[:, chunk]
            ):
                np.multiply(values, multiplier, out=permuted)
                permuted += offset
                np.minimum.reduceat(permuted, starts, out=output_row)
        return min_hashes.T

    def sketches(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per text: the hash of each LSH band of its signature."""
        bands = (
            self.signatures(texts)
            .astype(np.uint64)
            .reshape(-1, self.n_bands, self.band_rows)
        )
        return reduce(hash_pairs, np.moveaxis(bands, 2, 0))

    def sequence(self, words: np.ndarray) -> np.ndarray:
        """Return an empty array, since set similarity does not depend on order."""
        return np.empty(0, np.uint32)

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Always return True, since the exact Jaccard check is sufficient."""
        return True


def fingerprint(text: Column | str, minhash: MinHash = MinHash()) -> Column:
    """Return the signature of a whole text, encoded as eight hex digits per min-hash.

    Case and the type of whitespace are ignored. A text shorter than a shingle counts as one
    shingle, and null, empty and blank texts have the same fingerprint.
    """
    return compare_texts(text, {}, minhash)["fingerprint"]


def compare_texts(
    text: Column | str, others: Mapping[str, Column | str], minhash: MinHash = MinHash()
) -> Column:
    """Return a struct of a text's ``fingerprint`` and its similarity to other texts in the row.

    Each entry of ``others`` adds ``<name>_fingerprint`` and ``near_<name>``, the estimated Jaccard
    similarity to ``text`` (see ``estimate_jaccard``). Duplicate texts in a batch are hashed once.
    """
    extra_fields = "".join(
        f", {name}_fingerprint string, near_{name} double" for name in others
    )
    compare_udf = batch_udf(
        partial(_compare_batch, minhash), f"fingerprint string{extra_fields}"
    )
    return compare_udf(*map(valid_text, [text, *others.values()]))


def _compare_batch(minhash: MinHash, *columns: pa.Array) -> list:
    texts = pa.concat_arrays(columns).dictionary_encode()
    signatures = np.ascontiguousarray(
        minhash.signatures(hash_words(texts.dictionary)), ">u4"
    )
    fingerprints = pa.array([signature.tobytes().hex() for signature in signatures])
    base_indices, *other_indices = np.split(texts.indices.to_numpy(), len(columns))
    fields = [fingerprints.take(base_indices)]
    for indices in other_indices:
        fields += [
            fingerprints.take(indices),
            (signatures[base_indices] == signatures[indices]).mean(axis=1),
        ]
    return fields


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching min-hashes in two fingerprints."""
    left, right = (regexp_extract_all(side, lit(".{8}"), 0) for side in (left, right))
    matches = zip_with(left, right, lambda x, y: (x == y).cast("int"))
    return aggregate(
        matches,
        struct(lit(0).alias("equal"), lit(0).alias("n")),
        lambda acc, x: struct((acc.equal + x).alias("equal"), (acc.n + 1).alias("n")),
        lambda acc: try_divide(acc.equal, acc.n),
    )


def cluster_similar_documents(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 100
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``class_id``, the smallest id in its cluster.

    Documents that share an LSH band are linked if the exact Jaccard similarity of their shingles
    meets the threshold, and each connected component is a cluster. Texts without words form one
    cluster. Rows with duplicate or null ids are clustered by their own text.
    """
    return cluster_documents(docs, minhash, block_size).select("doc_id", "class_id")
