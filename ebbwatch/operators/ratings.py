"""Relationship labels as model codes, and the ratings reduced to one row per client."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import asc_nulls_last, col, expr

from ebbwatch.functions import named
from ebbwatch.operators.ranking import with_running_totals
from ebbwatch.runtime.scratch import materialize


def build_label_codes(
    relations: DataFrame, first_code: int = 0, **figures: str
) -> DataFrame:
    """Number the non-empty labels by the smallest client id that carries each.

    That is their order of first appearance in a file sorted by client, and it does not depend on
    how the rows are partitioned. Labels compare exactly, so ``Loyal`` is not ``loyal``.
    ``figures`` are further aggregates of each label's rows.
    """
    labels = (
        relations.filter("quali_relation != ''")
        .groupBy(col("quali_relation").alias("label"))
        .agg(*named(first_client_id="min(client_id)", **figures))
    )
    order = [asc_nulls_last("first_client_id"), "label"]
    return with_running_totals(labels, [], order, labels="1").selectExpr(
        "label",
        f"int(labels_so_far - 1 + {first_code}) AS code",
        "first_client_id",
        *figures,
    )


def build_codebook(relations: DataFrame) -> DataFrame:
    """The ``label`` and ``code`` of every non-empty label, counted from 0.

    It is written, because many ratings have few labels and only their written size shows that.
    """
    return materialize(build_label_codes(relations).select("label", "code"))


def extend_codebook(codebook: DataFrame, relations: DataFrame) -> DataFrame:
    """Give unseen labels the next free codes. Known codes stay, so fitted models stay valid."""
    next_code = codebook.selectExpr("coalesce(max(code) + 1, 0)").first()[0]
    labels = relations.groupBy("quali_relation").agg(*named(client_id="min(client_id)"))
    unseen = labels.join(codebook, expr("quali_relation = label"), "left_anti")
    return codebook.unionByName(
        build_label_codes(unseen, next_code).select("label", "code")
    )


def encode_relations(
    relations: DataFrame, codebook: DataFrame | None = None
) -> DataFrame:
    """Replace each label by its code; a null, empty or unknown label gets null."""
    codebook = build_codebook(relations) if codebook is None else codebook
    coded = relations.join(codebook, expr("quali_relation = label"), "left")
    return coded.selectExpr("client_id", "code AS quali_relation")


def count_listings(relations: DataFrame) -> DataFrame:
    """One row per listed client with ``n_listings``, the number of rating rows it has.

    A client listed twice has every order line twice once lines meet ratings. Multiplying its
    totals by this count gives the same figures without joining, or copying, any line.
    """
    return _group_by_client(relations).agg(*named(n_listings="count(*)"))


def rate_clients(relations: DataFrame, codebook: DataFrame | None = None) -> DataFrame:
    """``count_listings`` plus ``quali_relation``, the smallest code among a client's ratings."""
    return _group_by_client(encode_relations(relations, codebook)).agg(
        *named(n_listings="count(*)", quali_relation="min(quali_relation)")
    )


def _group_by_client(relations: DataFrame) -> GroupedData:
    return relations.filter("client_id IS NOT NULL").groupBy("client_id")
