"""Reduce the raw instalment feed to its current records.

The feed repeats rows (files loaded twice) and supersedes records (a later
``loaded_at`` for the same ``emi_id`` is a correction).  The current record of
an instalment is its row with the greatest ``loaded_at``; rows that agree on
``emi_id`` and ``loaded_at`` are exact copies, so every column of the current
record is ``max_by(column, loaded_at)`` within its ``emi_id``.

This is a grouped aggregate rather than a ``row_number`` window: the aggregate
combines on the map side, so a group of copies however large is reduced inside
each input task before anything is shuffled, whereas a window would sort the
whole feed and send every copy of a hot ``emi_id`` to one task.

Spark runs the aggregate as a hash aggregate only while every carried column
has a fixed width; one string column turns it into a sort aggregate, which
sorts the feed on both sides of the shuffle.  The only string column is
``payment_status``, and most reports only compare it with the three canonical
labels, so they ask for ``canonical_status=True``: the label travels as a
one-byte code and is decoded after the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.schema import PAYMENT_STATUSES, PAYMENTS_SCHEMA, SUSPENSE_LOAN_ID

_PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]

# Label that stands for any non-canonical status after a coded reduction.
OTHER_STATUS = ""


def status_code(status: Column) -> Column:
    """1, 2, 3 for the canonical labels in ``PAYMENT_STATUSES`` order, 0 for any other, NULL for NULL."""
    code = F.when(status.isNull(), F.lit(None))
    for i, label in enumerate(PAYMENT_STATUSES, start=1):
        code = code.when(status == F.lit(label), F.lit(i))
    return code.otherwise(F.lit(0)).cast("tinyint")


def status_label(code: Column) -> Column:
    """Inverse of :func:`status_code`; code 0 becomes ``OTHER_STATUS``."""
    label = F.when(code.isNull(), F.lit(None).cast("string"))
    for i, name in enumerate(PAYMENT_STATUSES, start=1):
        label = label.when(code == F.lit(i), F.lit(name))
    return label.otherwise(F.lit(OTHER_STATUS))


def current_records(
    payments: DataFrame,
    columns: Sequence[str] | None = None,
    canonical_status: bool = False,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per ``emi_id``: its latest record.

    ``columns`` limits the carried columns (``emi_id`` and ``loaded_at`` are
    always kept), so the Parquet scan reads only what the caller needs.

    With ``canonical_status`` a carried ``payment_status`` keeps the canonical
    labels and turns every other label into ``OTHER_STATUS`` (NULL stays NULL).
    Equality and inequality tests against the canonical labels give the same
    answers as on the raw label, and the reduction stays a hash aggregate.
    Reports that show or validate the raw label leave it off.

    ``also`` names further aggregates over all rows of an ``emi_id``.
    """
    wanted = list(columns) if columns else [c for c in _PAYMENT_COLUMNS]
    carried = [c for c in wanted if c not in ("emi_id", "loaded_at")]
    coded = canonical_status and "payment_status" in carried

    def value(c: str) -> Column:
        return status_code(F.col(c)) if coded and c == "payment_status" else F.col(c)

    latest = payments.groupBy("emi_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        *[F.max_by(value(c), F.col("loaded_at")).alias(c) for c in carried],
        *[column.alias(name) for name, column in (also or {}).items()],
    )
    keep = [c for c in _PAYMENT_COLUMNS if c == "emi_id" or c == "loaded_at" or c in carried]
    return latest.select(
        *[status_label(F.col(c)).alias(c) if coded and c == "payment_status" else F.col(c) for c in keep], *(also or {})
    )


def record_versions(
    payments: DataFrame,
    columns: Sequence[str] | None = None,
    canonical_status: bool = False,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Every version of each instalment record, with ``replaced_at``: when the next one was loaded.

    Copies of a version are reduced map-side before the window, so the window
    sees one row per version however often a file was loaded.  ``replaced_at``
    is NULL for the current record.  ``canonical_status`` works as in
    :func:`current_records`, and ``also`` names further aggregates over the copies.
    """
    carried = [c for c in (columns or _PAYMENT_COLUMNS) if c not in ("emi_id", "loaded_at")]
    coded = canonical_status and "payment_status" in carried
    if coded:
        payments = payments.withColumn("payment_status", status_code(F.col("payment_status")))
    once = payments.groupBy("emi_id", "loaded_at").agg(
        *[F.max(c).alias(c) for c in carried], *[column.alias(name) for name, column in (also or {}).items()]
    )
    if coded:
        once = once.withColumn("payment_status", status_label(F.col("payment_status")))
    return once.withColumn("replaced_at", F.lead("loaded_at").over(Window.partitionBy("emi_id").orderBy("loaded_at")))


def assigned_records(records: DataFrame) -> DataFrame:
    """Records that are not parked in the suspense account.

    No loan has the account's id, but a tenth of the feed does.  Dropped here,
    those rows never meet in the one task that a join by loan would send them to.
    """
    return records.where(F.col("loan_id") != SUSPENSE_LOAN_ID)


def known_loan_records(records: DataFrame, loans: DataFrame) -> DataFrame:
    """Records whose ``loan_id`` is a loan; suspense and other unknown ids drop.

    A semi join keeps the records' columns and never multiplies rows.
    """
    return assigned_records(records).join(loans.select("loan_id"), "loan_id", "left_semi")
