"""Row keys, key filters and offsets for corpus DataFrames, using built-in Spark functions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    when,
    xxhash64,
)

KEY_TYPE = "decimal(38,0)"
SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"

_CHECKSUM_MODULUS = 10**18
_NULL_ID_SENTINEL = 2**63
_FILTER_WORDS = 1 << 19


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def valid_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_bytes(text_col: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def build_row_key(*extra_cols: str) -> Column:
    """Build a numeric key that sorts by ``doc_id``, nulls last, and separates texts sharing an id.

    The key depends only on the row, so it is stable across task retries.
    """
    doc_id = coalesce(
        col("doc_id").cast("decimal(19,0)"), lit(Decimal(_NULL_ID_SENTINEL))
    )
    checksum = pmod(
        xxhash64("text", isnull("text"), *extra_cols), lit(_CHECKSUM_MODULUS)
    )
    return (doc_id * _CHECKSUM_MODULUS + checksum).cast(KEY_TYPE)


def extract_doc_id(key_col: str) -> Column:
    """Extract the ``doc_id`` from a key created by ``build_row_key``."""
    doc_id = expr(
        f"({key_col} - pmod({key_col}, {_CHECKSUM_MODULUS})) div {_CHECKSUM_MODULUS}"
    )
    return when(
        col(key_col) < lit(Decimal(_NULL_ID_SENTINEL * _CHECKSUM_MODULUS)), doc_id
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Drop most rows of ``df`` whose key is not in ``keys_df``, to reduce a later join's shuffle.

    Uses a single-hash Bloom filter of at most 2^19 words, regardless of the number of keys. It has
    no false negatives; a very large key set only increases the false positive rate.
    """
    word_col = get_unused_column_name(df, "word")
    mask_col = get_unused_column_name(df, "mask")
    word_index = pmod(shiftright(xxhash64(key_col), 6), lit(_FILTER_WORDS))
    bit = expr(f"shiftleft(1L, int(xxhash64({key_col}) & 63))")
    bitmap = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit).alias(mask_col)
    )
    is_set = (word_index == col(word_col)) & (bit.bitwiseAND(col(mask_col)) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_offsets(
    df: DataFrame,
    output_col: str,
    group_col: str,
    key: Column,
    size: Column,
    seed: int,
    n_buckets: int,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``size`` over each group in shuffled order.

    Rows are ordered by a seeded hash of ``key``. Each group is split into at least ``n_buckets``
    hash ranges, which are summed first and then assigned offsets independently, so no task holds an
    entire group. The result does not depend on ``n_buckets``.
    """
    columns = [
        f"`{column.replace('`', '``')}`" for column in df.drop(output_col).columns
    ]
    key_col, hash_col, bucket_col, base_col = (
        get_unused_column_name(df, name) for name in ("tie", "order", "part", "base")
    )
    df = (
        df.withColumn(key_col, key)
        .withColumn(hash_col, xxhash64(lit(seed), key_col))
        .withColumn(
            bucket_col, shiftright(hash_col, 64 - max(1, (n_buckets - 1).bit_length()))
        )
    )

    def sum_preceding(value: Column, window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    bucket_totals = df.groupBy(group_col, bucket_col).agg(F.sum(size).alias(base_col))
    bucket_window = Window.partitionBy(group_col).orderBy(bucket_col)
    base_offsets = bucket_totals.withColumn(
        base_col, sum_preceding(col(base_col), bucket_window)
    )
    local_offset = sum_preceding(
        size, Window.partitionBy(group_col, bucket_col).orderBy(hash_col, key_col)
    )
    return df.join(base_offsets, [group_col, bucket_col]).select(
        *columns, (col(base_col) + local_offset).alias(output_col)
    )
