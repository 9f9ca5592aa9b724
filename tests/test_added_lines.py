"""Tests that separately stored order lines are loaded as part of the order history."""

from dataclasses import replace

import pytest

from ebbwatch import InputFiles
from ebbwatch.sources.orders import type_lines
from ebbwatch.sources.schemas import SchemaError
from tests.support import make_order, raw_lines, collect_sorted_tuples

ORDERS = [make_order(1, "2022-01-05", 10), make_order(2, "2022-04-05", 20)]


@pytest.fixture
def inputs(spark, tmp_path) -> InputFiles:
    history_path = str(tmp_path / "history")
    ratings_path = tmp_path / "ratings.csv"
    raw_lines(spark, ORDERS[0]).drop("feed_id", "booked_at").write.parquet(history_path)
    ratings_path.write_text("client_id,quali_relation\n1,loyal\n")
    return InputFiles(
        history_path, str(ratings_path), added_lines_path=str(tmp_path / "added")
    )


def test_load_unions_added_lines_with_history(spark, inputs):
    raw_lines(spark, *ORDERS).write.parquet(inputs.added_lines_path)
    lines, _ = inputs.load(spark)
    assert collect_sorted_tuples(lines, "client_id", "sales_net") == [
        (1, 10),
        (1, 10),
        (2, 20),
    ]


def test_each_append_changes_input_fingerprint(spark, inputs):
    fingerprints = {replace(inputs, added_lines_path=None).fingerprint(spark)}
    for line in ORDERS:
        raw_lines(spark, line).write.parquet(inputs.added_lines_path, mode="append")
        fingerprints.add(inputs.fingerprint(spark))
    assert len(fingerprints) == 3


def test_rejects_added_lines_with_mismatched_date_type(spark, inputs):
    type_lines(raw_lines(spark, *ORDERS)).write.parquet(inputs.added_lines_path)
    with pytest.raises(SchemaError, match="date_order has type date"):
        inputs.read(spark)
