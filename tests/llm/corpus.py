"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

MANY_EXAMPLES = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

# Names that collide with the operators' output or intermediate columns, or that need escaping.
CONFLICTING_COLUMNS = (
    "size score Spans kept shard position key node root taken n_tokens findings row rest "
    "_key _result _found _order _word a.b"
).split()

_SYLLABLES = "ba ke li mo nu ra se ti vo zu ñe ßa çé 語".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text in which word 5-grams are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        position = rng.randrange(len(words))
        inserted, n_removed = rng.choice(
            [([f"new{seed}x{edit}"], 1), ([f"new{seed}x{edit}"], 0), ([], 1)]
        )
        words[position : position + n_removed] = inserted
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None, None),
    (9002, "", "web"),
    (9003, " \t\n\r ", ""),
    (9004, "🙂\x00 é", "web"),
    (9005, generate_text(9005, 90), "web"),
    (9005, generate_text(9005, 90), "web"),
    (9005, generate_text(9006, 90), "books"),
    (None, generate_text(9007, 90), None),
    (None, generate_text(9008, 90), "web"),
    (None, None, None),
    (-(2**63), generate_text(9009, 30), "web"),
    (2**63 - 1, generate_text(9009, 30), "Web"),
    (9010, generate_text(9010, 60_000), "books"),
    (9011, "x" * 100_000, "books"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, plus ``CONFLICTING_COLUMNS``."""
    ids, texts, sources = list(zip(*[(*row, "web")[:3] for row in rows])) or [
        (),
        (),
        (),
    ]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources, pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(partitions)
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def assert_rows_preserved(
    actual: list[dict], rows: Sequence[tuple], *replaced: str
) -> None:
    """Assert that each input row appears once and only ``replaced`` columns were overwritten."""
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        r[:2] for r in rows
    )
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced
    ]
    assert {row[name] for row in actual for name in preserved_columns} == {"mine"}


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance with unbanded dynamic programming."""
    prev_row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        row = [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def count_shingles(text: str | None) -> Counter:
    """Count the occurrences of each lowercased five-word shingle."""
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def cluster_by_brute_force(
    rows: Sequence[tuple], is_similar: Callable[[str, str], bool]
) -> Counter:
    """Cluster rows by all-pairs comparison and return a Counter of ``(doc_id, class_id)``."""
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        left, right = rows[a][1] or "", rows[b][1] or ""
        similar_length = (
            max(len(left), len(right)) <= 3 * min(len(left), len(right)) + 50
        )
        if (
            clusters[a] is not clusters[b]
            and similar_length
            and is_similar(left, right)
        ):
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    member_ids = [
        [rows[i][0] for i in cluster if rows[i][0] is not None] for cluster in clusters
    ]
    return Counter(
        (row[0], min(ids, default=None)) for row, ids in zip(rows, member_ids)
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Build a corpus for near-duplicate tests.

    It includes copies at varying edit distances, a chain of successive edits, reordered and
    repeated passages, and shared boilerplate.
    """
    base = generate_text(1, 120)
    boilerplate = generate_text(2, 70)
    texts = [base, base.upper().replace("SS", "ß"), base.replace(" ", "\n")]
    texts += [apply_random_edits(base, seed, 1 + seed % 5) for seed in range(45)]
    chain = [generate_text(3, 100)]
    for seed in range(100, 120):
        chain.append(apply_random_edits(chain[-1], seed, 1))
    texts += chain + [
        f"{boilerplate} {generate_text(seed, 15)}" for seed in range(200, 215)
    ]
    first = generate_text(4, 60)
    second = generate_text(5, 60)
    texts += [
        f"{first} {second}",
        f"{second} {first}",
        f"{first} {first}",
        f"{first} " * 4,
    ]
    texts += [generate_text(6, 40)] * 40 + ["one two", "one two three", "One  two"]
    ids = random.Random(0).sample(range(1000), len(texts))
    return [*zip(ids, texts), *EDGE_CASE_ROWS]
