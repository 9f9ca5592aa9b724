"""Tests for hash-based decontamination against a brute-force n-gram search."""

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm import decontamination
from ebbwatch.llm.decontamination import Decontaminator
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    generate_text,
    records,
)
from tests.support import table

# Synthetic benchmark items.
QUESTION = " ".join(f"q{n}" for n in range(20))
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, f"Answer: {QUESTION}"),
    (3, "Éa_B"),
    (4, "?!"),
    (5, None),
    (None, "nameless item"),
]
QUESTION_13_GRAM = " ".join(QUESTION.split()[:13])
ROWS = [
    (1, f"{generate_text(1, 247)} {QUESTION_13_GRAM}"),
    (2, f"{QUESTION_13_GRAM} {generate_text(2, 248)}"),
    (3, QUESTION_13_GRAM.removesuffix(" q12")),
    (4, "q12 " + QUESTION.upper().replace(" ", ",\n") + " end"),
    (5, "Éa-b éa b, a nameless  item"),
    (6, f"{generate_text(6, 50_000)} {QUESTION}"),
    *EDGE_CASE_ROWS,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_expected_contamination(text: str | None) -> tuple:
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_words(item_text)
        n = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if n
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                item_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        contaminated,
    )


@pytest.fixture
def cleaner(spark) -> Decontaminator:
    return Decontaminator(table(spark, "item_id bigint, text string", *BENCHMARK_ITEMS))


@pytest.mark.parametrize("part_bytes", [100, 1 << 20], ids=["in parts", "at once"])
def test_scan_matches_brute_force_search(spark, cleaner, part_bytes):
    actual = records(
        replace(cleaner, part_bytes=part_bytes).scan(documents(spark, ROWS, 1))
    )
    assert_rows_preserved(actual, ROWS, "spans")
    for row in actual:
        metrics = row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]
        assert metrics == compute_expected_contamination(row["text"])


def test_drops_documents_with_at_least_five_percent_overlap(spark, cleaner):
    clean_rows = records(cleaner.drop_documents(documents(spark, ROWS)))
    assert_rows_preserved(clean_rows, [row for row in ROWS if row[0] not in (1, 4, 5)])


def test_removes_contaminated_spans(spark, cleaner):
    texts = dict(
        cleaner.remove_spans(documents(spark, ROWS)).select("doc_id", "text").collect()
    )
    assert [texts[n] for n in (4, 5, 9001, 9002)] == ["q12  end", " éa b, a ", None, ""]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    def constant_hashes(ids, length):
        return np.zeros(len(ids) - length + 1, np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", constant_hashes)
    items = pa.table({"item_id": ["1"], "text": ["a b c"]})
    (ngram_index,) = decontamination._BenchmarkIndex.of(items, 2).by_length
    assert ngram_index.find(np.array([1, 0, 1, 1, 2]))[0].tolist() == [1, 3]


def test_handles_empty_corpus_and_empty_benchmark(spark, cleaner):
    assert records(cleaner.scan(documents(spark, []))) == []
    noop_cleaner = Decontaminator(cleaner.benchmark.limit(0))
    assert noop_cleaner.drop_documents(documents(spark, ROWS)).count() == len(ROWS)
