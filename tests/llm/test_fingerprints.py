"""Tests for MinHash estimates and clusters against exact Jaccard similarity."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ebbwatch.llm.fingerprints import (
    MinHash,
    compare_texts,
    fingerprint,
    estimate_jaccard,
    cluster_similar_documents,
)
from ebbwatch.llm.shingles import build_hash_family, hash_shingles, hash_words
from tests.llm.corpus import (
    MANY_EXAMPLES,
    EDGE_CASE_ROWS,
    cluster_by_brute_force,
    documents,
    apply_random_edits,
    make_near_duplicate_rows,
    generate_text,
    count_shingles,
)


def jaccard(left: str, right: str) -> float:
    left_shingles = set(count_shingles(left))
    right_shingles = set(count_shingles(right))
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


@MANY_EXAMPLES
@given(
    st.lists(st.lists(st.sampled_from([*"aAéÉ\0 \n", "a" * 7, "b" * 8])).map("".join))
)
def test_word_hashes_are_case_insensitive_and_distinct(texts):
    hashed = zip(texts, hash_words(pa.array(texts, pa.string())), strict=True)
    pairs = {
        pair
        for text, hashes in hashed
        for pair in zip(text.lower().split(), hashes, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_batch_signatures_match_per_text_formula():
    sizes = [0, 1, 4, 5, 6, 70_000, 0, 300, 2, 40]
    hashed_texts = hash_words(
        pa.array([generate_text(seed, size) for seed, size in enumerate(sizes)])
    )
    hash_family = build_hash_family(120, 0) % 2**32
    for word_hashes, signature in zip(
        hashed_texts, MinHash().signatures(hashed_texts), strict=True
    ):
        shingle_hashes = hash_shingles(word_hashes, 5) >> 32
        assert signature.tolist() == [
            ((a * shingle_hashes + b) % 2**32).min() for a, b in hash_family
        ]


def test_compare_texts_matches_fingerprint_comparison(spark):
    rows = [
        (n, generate_text(n, 60), apply_random_edits(generate_text(n, 60), n, n))
        for n in range(9)
    ] + EDGE_CASE_ROWS
    docs = documents(spark, rows)
    fingerprints = (fingerprint("text"), fingerprint("source"))
    actual = docs.select(compare_texts("text", {"other": "source"}).alias("both"))
    expected = docs.select(*fingerprints, estimate_jaccard(*fingerprints))
    assert Counter(actual.select("both.*").collect()) == Counter(expected.collect())


def test_jaccard_estimate_is_close_to_exact_similarity(spark):
    rows = [
        (n, generate_text(n, 200), apply_random_edits(generate_text(n, 200), n, n))
        for n in range(80)
    ]
    estimate_col = estimate_jaccard(fingerprint("text"), fingerprint("source"))
    actual = documents(spark, rows).select("text", "source", estimate_col).collect()
    errors = [estimate - jaccard(left, right) for left, right, estimate in actual]
    assert max(map(abs, errors)) < 0.16 and sum(errors) / len(errors) == pytest.approx(
        0, abs=0.015
    )


def test_fingerprint_ignores_case_and_whitespace_but_not_word_order(spark):
    rows = [(1, "One two"), (2, "one\nTWO "), (3, "two one"), *EDGE_CASE_ROWS]
    actual = documents(spark, rows).select("text", fingerprint(col("text"))).collect()
    pairs = {
        (tuple((text or "").lower().split()), signature) for text, signature in actual
    }
    assert len(pairs) == len(dict(pairs)) == len({signature for _, signature in pairs})
    assert {len(signature) for _, signature in pairs} == {960}


def test_clusters_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    expected = cluster_by_brute_force(
        rows, lambda left, right: jaccard(left, right) >= 0.8
    )
    assert (
        Counter(map(tuple, cluster_similar_documents(documents(spark, rows)).collect()))
        == expected
    )


def test_handles_empty_input(spark):
    assert documents(spark, []).select(fingerprint("text")).collect() == []
    assert cluster_similar_documents(documents(spark, [])).collect() == []
