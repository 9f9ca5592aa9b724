"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
regardless of column names, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ebbwatch.llm.decontamination import Decontaminator
from ebbwatch.llm.mixing import plan_mix
from ebbwatch.llm.near_duplicates import drop_near_duplicates
from ebbwatch.llm.queries import (
    MIX_CONFIG,
    N_SHARDS,
    TOXICITY_THRESHOLD,
    training_labels,
)
from ebbwatch.llm.sharding import shard_corpus, write_shards
from ebbwatch.llm.toxicity import ToxicityModel
from ebbwatch.runtime.scratch import Workspace, scratch_path
from ebbwatch.runtime.session import build_session
from ebbwatch.sources.data_folder import DataFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on ``labels``. Null and empty texts are kept."""
    return ToxicityModel.fit(docs, training_labels(spark, sf_dir)).drop_toxic(
        docs, TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with ``benchmark`` passages. Empty texts are kept."""
    return Decontaminator(DataFolder(spark, sf_dir).table("benchmark")).drop_documents(
        docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents by source weight, emitting zero, one or two copies of each.

    Texts with no words are dropped. Row ordering is left to the next stage.
    """
    packed_df = docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("rest")
    )
    mixed_df = plan_mix(docs, **MIX_CONFIG).apply(packed_df)
    return mixed_df.select(
        *(
            "text" if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and ``position`` columns, keeping all rows."""
    return shard_corpus(docs, N_SHARDS, scratch_path(spark, "slot-map"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = DataFolder(spark, sf_dir).table("documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return workspace.result(final_stage(spark, docs, sf_dir))


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the three Parquet tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    arguments = parser.parse_args(argv)
    write_shards(run(build_session(), arguments.data), arguments.output)


if __name__ == "__main__":
    main()
