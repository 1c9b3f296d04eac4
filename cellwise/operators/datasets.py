"""Wide datasets: pivots of extracted field cells, typed columns and record comparisons."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_KEY = ("upload_id", "sheet_name", "row_id")


def pivot_dataset(field_cells: DataFrame, dataset_id: str, fields: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """One row per upload and sheet row, one column per field (named ``names``).

    A field's value is the greatest text when anchor pairings give several.
    Rows whose fields are all blank are dropped. The grouping key is a single
    sheet row, so no group grows with the size of an upload.
    """
    names = list(names or fields)
    fc = field_cells.where(F.col("dataset_id") == dataset_id)
    aggs = [F.max(F.when(F.col("field_id") == f, F.col("value"))).alias(n) for f, n in zip(fields, names)]
    out = fc.groupBy(*ROW_KEY).agg(*aggs, F.max(F.col("value").isNotNull()).alias("_filled"))
    return out.where(F.col("_filled")).drop("_filled")


_DECIMAL = re.compile(r"^(?:numeric|decimal)\((\d+),\s*(\d+)\)$")
_INTEGER_TYPES = {"bigint": "bigint", "integer": "int", "int": "int", "smallint": "smallint"}


def spark_type(column_type: str) -> str:
    """The Spark type a declared column type publishes as."""
    t = column_type.strip().lower()
    if t in _INTEGER_TYPES:
        return _INTEGER_TYPES[t]
    m = _DECIMAL.match(t)
    if m:
        return f"decimal({m.group(1)},{m.group(2)})"
    if t == "date":
        return "date"
    if t == "timestamp":
        return "timestamp_ntz"
    if t == "boolean":
        return "boolean"
    if t == "double" or t == "double precision":
        return "double"
    return "string"


def typed_value(value: Column, column_type: str) -> Column:
    """Convert text to a declared type; anything that is not a valid literal is null.

    Integers take an optional sign and ASCII digits within range; decimals
    plain notation with at most precision - scale integer digits, rounded
    half away from zero; dates yyyy-MM-dd with an optional midnight time;
    timestamps yyyy-MM-dd HH:mm:ss; booleans True or False in any case.
    Surrounding spaces are ignored except for text, which is kept unchanged.
    """
    t = column_type.strip().lower()
    v = F.regexp_replace(value, r"^\s+|\s+$", "")
    st = spark_type(column_type)
    if t in _INTEGER_TYPES:
        return F.when(v.rlike(r"^[+-]?[0-9]+\z"), v.try_cast(st))
    m = _DECIMAL.match(t)
    if m:
        digits = int(m.group(1)) - int(m.group(2))
        pattern = rf"^[+-]?([0-9]{{1,{digits}}}(\.[0-9]*)?|\.[0-9]+)\z"
        return F.when(v.rlike(pattern), v.try_cast(st))
    if t == "date":
        return F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"), F.try_to_date(v.substr(1, 10), "yyyy-MM-dd"))
    if t == "timestamp":
        return F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), v.try_cast("timestamp_ntz"))
    if t == "boolean":
        return F.when(F.lower(v) == "true", F.lit(True)).when(F.lower(v) == "false", F.lit(False))
    if st == "double":
        return F.when(v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), v.try_cast("double"))
    return value


def type_columns(table: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each named column of a published table to its declared type."""
    return table.select(
        *[
            typed_value(F.col(c), types[c]).cast(spark_type(types[c])).alias(c) if c in types else F.col(c)
            for c in table.columns
        ]
    )


def duplicate_records(staff: DataFrame, key: str = "StaffRef") -> DataFrame:
    """Key values on two or more rows of the same upload, with their sorted row ids."""
    return (
        staff.where(F.col(key).isNotNull())
        .groupBy("upload_id", F.col(key).alias("staff_ref"))
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("row_id")).alias("row_ids"))
        .where(F.col("rows") >= 2)
    )


def first_record_per_key(records: DataFrame, key: str) -> DataFrame:
    """For each upload and non-null key, the record on the smallest row.

    An aggregation (combined on the map side), so a key repeated on many
    rows of one tall sheet never gathers its rows in one task.
    """
    others = [c for c in records.columns if c not in ("upload_id", key)]
    first = F.min_by(F.struct(*others), F.col("row_id")).alias("_first")
    return (
        records.where(F.col(key).isNotNull())
        .groupBy("upload_id", key)
        .agg(first)
        .select("upload_id", key, *[F.col(f"_first.{c}").alias(c) for c in others])
    )


def record_changes(records: DataFrame, pairs: DataFrame, key: str, compared: Sequence[str]) -> DataFrame:
    """Records added, removed or changed between each upload and its predecessor.

    ``pairs`` maps ``upload_id`` to ``previous_upload_id``; ``records`` hold
    one row per upload and key.
    """
    cols = [key, *compared]
    new = records.select("upload_id", *cols).join(pairs, "upload_id")
    old = (
        records.select(F.col("upload_id").alias("previous_upload_id"), *[F.col(c).alias(f"_old_{c}") for c in cols])
        .join(pairs, "previous_upload_id")
        .select(
            F.col("upload_id").alias("_ou"), F.col("previous_upload_id").alias("_op"),
            F.col(f"_old_{key}").alias("_ok"), *[F.col(f"_old_{c}") for c in compared],
        )
    )
    cond = (
        (F.col("upload_id") == F.col("_ou"))
        & (F.col("previous_upload_id") == F.col("_op"))
        & (F.col(key) == F.col("_ok"))
    )
    j = new.join(old, cond, "full_outer")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (
        F.when(F.col("_ok").isNull(), F.lit("added"))
        .when(F.col(key).isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return j.select(
        F.coalesce(F.col("upload_id"), F.col("_ou")).alias("upload_id"),
        F.coalesce(F.col("previous_upload_id"), F.col("_op")).alias("previous_upload_id"),
        F.coalesce(F.col(key), F.col("_ok")).alias("staff_ref"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def record_history(records: DataFrame, uploads: DataFrame, key: str, compared: Sequence[str]) -> DataFrame:
    """Versions of records with the time they held: ``submitter_id, period, key, compared..., valid_from, valid_to``.

    ``records`` has one row per upload and key. The uploads of a submitter and period replace one
    another in order of submission; of those submitted at one instant the greatest id counts. A version ends with the first
    upload that changes or lacks the record, and a record that comes back starts a new one.
    """
    version = ["submitter_id", "period"]
    counted = uploads.where("submitter_id is not null").groupBy(*version, "submitted_at").agg(F.max("upload_id").alias("upload_id"))
    in_order = Window.partitionBy(*version).orderBy("submitted_at")  # a return has few versions
    steps = counted.withColumn("step", F.row_number().over(in_order)).withColumn("replaced_at", F.lead("submitted_at").over(in_order))
    held = records.select("upload_id", key, *compared).join(steps, "upload_id")
    own = Window.partitionBy(*version, key).orderBy("step")
    same = F.lag("step").over(own) == F.col("step") - 1
    for c in compared:
        same = same & F.lag(c).over(own).eqNullSafe(F.col(c))
    runs = held.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("starts").over(own))
    return runs.groupBy(*version, key, "run").agg(
        *[F.min_by(c, "step").alias(c) for c in compared],
        F.min("submitted_at").alias("valid_from"), F.max_by("replaced_at", "step").alias("valid_to"),
    ).drop("run")


def state_at(history: DataFrame, moment) -> DataFrame:
    """The versions that held at ``moment``."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
