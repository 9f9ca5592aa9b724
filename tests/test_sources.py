"""Tests for reading order lines, ratings and the run log. Malformed inputs are synthetic."""

import csv
import io
from dataclasses import replace

import pytest

from ebbwatch import FULL_HISTORY, STANDARD, InputFiles, type_lines
from ebbwatch.definitions import load_sql
from ebbwatch.runtime.session import session_settings
from ebbwatch.sources.orders import (
    MalformedDateError,
    inspect_lines,
    find_malformed_lines,
)
from ebbwatch.sources.published import publish_csv
from ebbwatch.sources.relations import land_export, read_relations
from ebbwatch.sources.run_log import RunLog, import_history
from ebbwatch.sources.schemas import LINE_COLUMNS, SchemaError
from ebbwatch.sources.text import read_numbered_lines
from tests.odd_tables import LOG_LINES, TRICKY_TEXT
from tests.support import (
    prepare_input_files,
    assert_same_rows,
    make_order,
    raw_lines,
    run_sql,
    make_text_lines,
    collect_sorted_tuples,
)

METRICS = {
    "model": 'Trees(kind="a", n=2)',
    "accuracy": 0.75,
    "precision": None,
    "recall": 1e-05,
}


@pytest.fixture
def partly_malformed(spark):
    return raw_lines(
        spark,
        make_order(1, "2022-01-01", 5),
        make_order(2, "2022-01-01", 5, date_order="01/02/2022"),
        make_order(3, "2022-01-01", 5, date_order="", date_invoice="2022-02-30"),
        make_order(4, "2022-01-01", 5, date_order=None, date_invoice=None),
    )


def test_loading_input_files_preserves_rating_labels(spark, odd_dir, tmp_path):
    rated_lines = prepare_input_files(odd_dir, tmp_path).rated_lines(spark)
    assert_same_rows(rated_lines, run_sql(load_sql("rated_lines"), odd_dir))


@pytest.mark.parametrize("multiline", [True, False])
def test_ratings_are_read_by_column_name(spark, tmp_path, multiline):
    text = (
        '﻿quali_relation,owner,client_id\r\n" a, ""b""",kim,7\r\n,kim,8\r\nc,kim,x\r\n'
    )
    (tmp_path / "ratings.csv").write_bytes(text.encode())
    actual = read_relations(spark, str(tmp_path), multiline=multiline)
    assert collect_sorted_tuples(actual) == [(None, "c"), (7, ' a, "b"'), (8, None)]


def test_multiline_labels_are_preserved_across_input_splits(spark, tmp_path):
    labels = [*TRICKY_TEXT, "\n", 'a",\n"b', '7,"x"\n' * 60, "\n\n\n"] * 3
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("client_id", "quali_relation"), *enumerate(labels)])
    (tmp_path / "a.csv").write_bytes(buffer.getvalue().encode())
    (tmp_path / "b.csv").write_text(
        'client_id,quali_relation\n\n-2,12" pipe\n-1,"two\nlines"'
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        actual = collect_sorted_tuples(read_relations(spark, str(tmp_path)))
    assert actual == [(-2, '12" pipe'), (-1, "two\nlines"), *enumerate(labels)]


def test_failed_publish_preserves_previous_output(spark, tmp_path):
    path = f"{tmp_path}/current"
    publish_csv(spark.range(3), path)
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        publish_csv(failing_df, path)
    assert collect_sorted_tuples(spark.read.csv(path, header=True)) == [
        ("0",),
        ("1",),
        ("2",),
    ]
    assert collect_sorted_tuples(publish_csv(spark.range(7, 8), path)) == [(7,)]
    assert spark.read.csv(f"{path}_earlier/*", header=True).count() == 3


def test_publish_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        publish_csv(spark.range(1), str(tmp_path))


def test_new_run_log_is_readable_as_csv_with_header(spark, tmp_path):
    log = RunLog(spark, f"{tmp_path}/log")
    for run_id in ("first", "second"):
        log.append(METRICS, STANDARD, -1, run_id)
    csv_df = spark.read.csv(f"{tmp_path}/log", header=True, escape='"')
    assert csv_df.columns[:4] == list(METRICS)
    assert (
        collect_sorted_tuples(csv_df, "run_id")
        == collect_sorted_tuples(log.records(), "run_id")
        == [("first",), ("second",)]
    )


@pytest.mark.parametrize("label", ["2", '"two\nlines"'])
def test_rejects_rating_files_with_mismatched_headers(spark, tmp_path, label):
    (tmp_path / "a.csv").write_text(f"client_id,quali_relation\n1,{label}\n")
    (tmp_path / "b.csv").write_text("quali_relation,client_id\n3,4\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_relations(spark, str(tmp_path)).collect()


def test_schema_error_lists_missing_and_mistyped_columns(
    spark, tmp_path, partly_malformed
):
    (tmp_path / "ratings.csv").write_text("client_id,rating\n1,loyal\n")
    with pytest.raises(SchemaError, match="quali_relation is missing"):
        read_relations(spark, str(tmp_path))
    invalid_df = partly_malformed.selectExpr(
        "* EXCEPT (branch_id, sales_net)", "'5' AS sales_net"
    )
    with pytest.raises(
        SchemaError, match="sales_net has type string; branch_id is missing"
    ):
        type_lines(invalid_df)


def test_malformed_dates_are_reported_without_dropping_rows(partly_malformed, caplog):
    assert inspect_lines(partly_malformed).counts == {
        "date_order": 2,
        "date_invoice": 1,
    }
    assert "malformed dates" in caplog.text
    typed_lines = type_lines(partly_malformed)
    assert typed_lines.columns == list(LINE_COLUMNS)
    assert collect_sorted_tuples(typed_lines, "date_order") == [(None,)] * 3 + [
        ("2022-01-01",)
    ]


def test_strict_mode_rejects_malformed_dates_but_allows_nulls(partly_malformed):
    with pytest.raises(MalformedDateError):
        inspect_lines(partly_malformed, strict=True)
    inspect_lines(partly_malformed.filter("client_id IN (1, 4)"), strict=True)


def test_quarantine_keeps_the_raw_text_and_the_reason(partly_malformed):
    assert collect_sorted_tuples(
        find_malformed_lines(partly_malformed), "client_id", "date_order", "reason"
    ) == [
        (2, "01/02/2022", "malformed date_order"),
        (3, "", "malformed date_order, malformed date_invoice"),
    ]


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    (tmp_path / "lines" / "year=2022").mkdir(parents=True)
    (tmp_path / "lines" / "year=2022" / "a").write_text("a")
    (tmp_path / "ratings").write_text("b")
    inputs = InputFiles(str(tmp_path / "lines"), str(tmp_path / "ratings"))
    first = inputs.fingerprint(spark)
    assert replace(inputs, strict_dates=True).fingerprint(spark) == first
    (tmp_path / "lines" / "year=2022" / "b").write_text("a")
    second = inputs.fingerprint(spark)
    (tmp_path / "ratings").write_text("longer")
    assert len({first, second, inputs.fingerprint(spark)}) == 3


def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, large_table_plans
):
    older = ["first\r", "", "third"]
    newer = [f"{client},loyal" for client in range(300)]
    (tmp_path / "2024-02.csv").write_bytes("\n".join(newer).encode())
    (tmp_path / "2024-01.csv").write_bytes("\n".join(older).encode() + b"\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_lines = read_numbered_lines(spark, str(tmp_path), first_line_no=10)
    assert collect_sorted_tuples(numbered_lines) == list(
        enumerate(older + newer, start=10)
    )


def test_unclosed_quote_quarantines_only_the_affected_line(spark, store):
    text = make_text_lines(
        spark, "client_id,quali_relation\r", '1,"open\r', '2,"a ""b"", c"', "x,y", ""
    )
    landed = land_export(text, store)
    assert collect_sorted_tuples(landed.table("accepted")) == [(3, 2, 'a "b", c')]
    assert collect_sorted_tuples(landed.table("quarantine")) == [
        (2, "bad_shape", '1,"open\r'),
        (4, "bad_id", "x,y"),
    ]


def test_importing_a_log_counts_the_skipped_lines(spark, store):
    history = import_history(make_text_lines(spark, *LOG_LINES), store)
    assert history.notes == {"n_skipped": 9}
    assert collect_sorted_tuples(history.table("runs")) == [
        (2, "Trees()", 0.8, 0.5, 0.25),
        (3, "Trees()", 0.8, 0.5, 0.25),
        (5, "trees()", 1.0, None, None),
        (6, 'Linear(kind="ridge", w=2)', 0.7, 1.0, 0.5),
        (13, "Nothing known", None, None, None),
    ]


def test_run_log_append_is_idempotent_and_preserves_existing_log(spark, tmp_path):
    existing_content = (
        b"model, accuracy, precision, recall\nOld(),0.5,0.25,nan\r\n=======\n\n"
    )
    (tmp_path / "earlier.csv").write_bytes(existing_content)
    log = RunLog(spark, str(tmp_path))
    assert log.append(METRICS, STANDARD, -1, "first")
    assert not log.append(METRICS, STANDARD, -1, "first")
    assert log.append(METRICS, FULL_HISTORY, 2, "second")

    assert (tmp_path / "earlier.csv").read_bytes() == existing_content
    assert log.lines().count() == 6
    assert collect_sorted_tuples(log.records().drop("logged_at")) == [
        ("Old()", 0.5, 0.25, *[None] * 7),
        (*METRICS.values(), "3mo", -0.5, None, 2, None, "second"),
        (*METRICS.values(), "3mo", -0.5, 10_000, -1, 90, "first"),
    ]
    assert log.records().filter("logged_at IS NOT NULL").count() == 2


def test_run_log_rejects_path_traversal_in_run_id(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        RunLog(spark, str(tmp_path)).append(METRICS, STANDARD, -1, "../elsewhere")
