"""Tests for the built-in corpus queries on sample tables and the pipeline on synthetic cases."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ebbwatch.definitions import load_sql
from ebbwatch.llm import queries
from ebbwatch.llm.mixing import plan_mix
from ebbwatch.runtime.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    records,
)
from tests.llm.test_toxicity import make_training_rows
from tests.support import assert_same_rows, run_sql, table


@pytest.mark.parametrize("query", [queries.archived_pages, queries.benchmark_overlap])
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_same_rows(
        query(spark, small_dir), run_sql(load_sql(query.__name__), small_dir)
    )


def test_detects_held_out_toxic_documents(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).toArrow().to_pandas()
    pdf = scores[scores.held_out].merge(
        pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    )
    f1 = 2 * (pdf.predicted * pdf.toxic).sum() / (pdf.predicted.sum() + pdf.toxic.sum())
    assert f1 > 0.75


def test_source_mix_samples_150_percent_within_caps(spark, small_dir):
    pdf = queries.source_mix(spark, small_dir).toArrow().to_pandas()
    pdf = pdf.merge(
        pq.read_table(f"{small_dir}/documents.parquet").to_pandas(), how="outer"
    )
    by_source = pdf.groupby("source")
    assert (by_source.taken.sum() - by_source.target.first()).abs().max() <= 0.5
    assert by_source.target.first().sum() == pytest.approx(1.5 * pdf["size"].sum())
    assert (pdf.taken <= 2 * pdf["size"]).all()


def write_tables(spark, data_dir, rows, labels, items) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id bigint, toxic int", *labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", *items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_source_mix_lists_shard_of_every_sample(spark, tmp_path):
    rows = [(n, "ba " * 5000, "abc"[n % 3]) for n in range(300)] + [(300, "", "a")]
    data_dir = write_tables(spark, tmp_path, rows, [], [])
    mix = plan_mix(documents(spark, rows), **queries.MIX_CONFIG, whole_documents=False)
    expected = {row[0]: [] for row in rows}
    for sample in mix.draws.join(mix.documents, "key").orderBy("epoch").collect():
        expected[sample.doc_id].append(str(sample.shard))

    actual = {
        row["doc_id"]: row["shards"]
        for row in records(queries.source_mix(spark, data_dir))
    }
    assert actual == {doc_id: ",".join(shards) for doc_id, shards in expected.items()}
    assert set(",".join(actual.values()).split(",")) == {"", "0", "1", "2"}


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    question = generate_text(5000, 20)
    rows = [
        (*row, random.Random(row[0]).choice("abc"))
        for row in make_training_rows(range(200))
    ]
    rows += [
        (301, generate_text(1, 80)),
        (302, apply_random_edits(generate_text(2, 80), 0, 1)),
        (303, f"So: {question}"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    data_dir = write_tables(
        spark, tmp_path, rows + EDGE_CASE_ROWS, labels, [(1, question)]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    ids = [{row["doc_id"] for row in records(docs)}]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert name == "sharding" or docs.dtypes == input_dtypes
        ids.append({row["doc_id"] for row in records(docs)})
    toxic, duplicates, contaminated, _, unassigned = (
        before - after for before, after in zip(ids, ids[1:])
    )
    assert toxic == set(range(0, 200, 5))
    assert duplicates == {301, 302, 9002, 9003, 2**63 - 1}
    assert (contaminated, unassigned) == ({303}, set())


def test_pipeline_handles_empty_tables(spark, tmp_path):
    sharded = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert sharded.count() == 0 and {"text", "shard", "position"} < set(sharded.columns)


def test_cli_writes_shards_when_all_ids_and_sources_are_null(spark, tmp_path):
    rows = [(None, None, None), *[(None, generate_text(n, 30), None) for n in range(4)]]
    data_dir = write_tables(spark, tmp_path, rows, [(None, None)], [(None, None)])
    corpus_pipeline.main(["--data", data_dir, "--output", f"{tmp_path}/shards"])
    assert spark.read.parquet(f"{tmp_path}/shards").where("shard < 24").count() == 6
