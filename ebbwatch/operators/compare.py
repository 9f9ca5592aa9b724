"""Row-level diff between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

_CHANGE_ACTION_SQL = """
    CASE WHEN before IS NULL THEN 'inserted'
         WHEN after IS NULL THEN 'deleted'
         WHEN before = after THEN 'unchanged'
         ELSE 'updated' END AS action"""


def diff_rows(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with ``action`` and ``before``/``after`` structs of non-key columns.

    The action is ``inserted``, ``updated``, ``deleted`` or ``unchanged``. Value comparison is
    null-safe: null equals only null, and NaN equals only NaN.
    """
    values = struct(*[column for column in after.columns if column not in key_columns])
    old = before.select(*key_columns, values.alias("before"))
    new = after.select(*key_columns, values.alias("after"))
    return old.join(new, list(key_columns), "full").selectExpr("*", _CHANGE_ACTION_SQL)
