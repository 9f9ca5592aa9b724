"""Tests for the run-length index and repeat removal against brute-force window counts."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm.arrays import to_utf8_buffer
from ebbwatch.llm.repeats import remove_repeats
from ebbwatch.llm.run_index import RunLengthIndex
from tests.llm.corpus import (
    MANY_EXAMPLES,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    apply_random_edits,
    generate_text,
    records,
)

TEXTS = st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes)


def build_index(*text_counts: tuple[bytes, int]) -> RunLengthIndex:
    texts, counts = zip(*text_counts)
    return RunLengthIndex(
        *to_utf8_buffer(pa.array(texts, pa.binary())), np.array(counts)
    )


def assert_matches_brute_force(result: list[dict], length: int) -> None:
    def hash_windows(text: bytes) -> list[int]:
        return [
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        ]

    texts = [(row["text"] or "").encode() for row in result]
    counts = Counter(window for text in texts for window in hash_windows(text))
    for row, text in zip(result, texts):
        mask = bytearray(len(text))
        for start, window in enumerate(hash_windows(text)):
            if counts[window] > 1:
                mask[start : start + length] = b"\x01" * length
        runs = [
            list(run)
            for masked, run in groupby(range(len(text)), mask.__getitem__)
            if masked
        ]
        assert row["spans"] == [{"start": run[0], "end": run[-1] + 1} for run in runs]
        assert row["kept"] == bytes(
            byte for byte, masked in zip(text, mask) if not masked
        )


@MANY_EXAMPLES
@given(st.lists(st.tuples(TEXTS, st.sampled_from([1, 1, 1, 2, 3])), min_size=1))
def test_matching_statistics_match_naive_suffix_sort(text_counts):
    copies = [(text, copy) for text, n in text_counts for copy in range(n)]
    suffixes = [
        (text[start:], copy) for text, copy in copies for start in range(len(text))
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    max_lcp = [0] * len(suffixes)
    for a, b in zip(suffix_array, suffix_array[1:]):
        lcp = len(commonprefix([suffixes[a][0], suffixes[b][0]]))
        max_lcp[a], max_lcp[b] = max(max_lcp[a], lcp), lcp
    expected = [length for length, (_, copy) in zip(max_lcp, suffixes) if copy == 0]
    assert build_index(*text_counts).matching_statistics().tolist() == expected


def test_duplicate_texts_do_not_add_runs():
    entry = (generate_text(1, 100).encode(), 1)
    assert len(build_index(*[entry] * 50).run_starts) == len(
        build_index(entry).run_starts
    )


def test_removes_400_byte_repeats_with_edge_case_rows(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[401:800]}>"),
        (4, f"[{passage[401:800]}]"),
        (5, "a" * 400),
        (6, "b" * 401),
        (7, f"{generate_text(7, 80)}|{generate_text(7, 80)}"),
        (8, "é" + generate_text(8, 80) + "é"),
        (9, "ɩ" + generate_text(8, 80) + "è"),
        (10, apply_random_edits(generate_text(9010, 60_000), 1, 40)),
        *EDGE_CASE_ROWS,
    ]
    result = records(remove_repeats(documents(spark, rows)))
    assert_rows_preserved(result, rows, "spans", "kept")
    assert_matches_brute_force(result, 400)
    deduped = {row["doc_id"]: row["kept"] for row in result}
    assert (deduped[1], len(deduped[3]), len(deduped[5]), deduped[6], deduped[7]) == (
        b"<>",
        401,
        400,
        b"",
        b"|",
    )


def test_repartitioning_skewed_anchors_preserves_matches(spark):
    banner = generate_text(0, 12)
    rows = [
        (n, f"{generate_text(n, 9)} {banner} {generate_text(n // 2 + 500, 9)}")
        for n in range(1, 150)
    ]
    rows += [
        (n, apply_random_edits(generate_text(999, 60), n, 2)) for n in range(150, 200)
    ]
    assert_matches_brute_force(
        records(remove_repeats(documents(spark, rows), 50, group_bytes=300)), 50
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(1, 90)
    rows = [(1, text[:250]), (2, text[250:]), (3, text)]
    assert not any(
        row["spans"] for row in records(remove_repeats(documents(spark, rows, 1)))
    )


def test_handles_empty_input(spark):
    assert records(remove_repeats(documents(spark, []))) == []
