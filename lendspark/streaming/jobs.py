"""Streaming jobs over the instalment feed and the loans table.

Sources are folders where the servicing system lands files; Spark's file
stream source picks them up oldest first (``files_per_batch`` per
micro-batch) and records its progress in the checkpoint folder, so a stopped
job resumes where it left off.  Every micro-batch looks up earlier records, so
a backlog of many files is best taken in at once (``files_per_batch=None``).  Results are written with ``foreachBatch``
into versioned outputs (:mod:`lendspark.sources.versions`) whose commit
record carries the micro-batch id: a micro-batch replayed after a failure
finds its commit and changes nothing, so no row is lost or written twice.

Jobs that must see corrections (a later record of the same ``emi_id``
replaces the earlier one) keep a store of records in buckets
(:mod:`lendspark.sources.buckets`) and update their result from what each
micro-batch changes in it; the category counts use Spark's own stateful
aggregation.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.functions.calendar import month_key
from lendspark.operators.current import current_records, record_versions
from lendspark.operators.streak import last_record_streak
from lendspark.plans import analyses as A
from lendspark.plans.alerts import alert_changes, replayed_worst_counts
from lendspark.schema import LOANS_SCHEMA, MISSED, PAYMENTS_SCHEMA, SUSPENSE_LOAN_ID
from lendspark.sources import versions
from lendspark.sources.buckets import BucketedTable

_PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1, schema=PAYMENTS_SCHEMA) -> DataFrame:
    """The files landing under ``landing`` as a stream, read with the declared schema, oldest first.

    Without ``files_per_batch`` a micro-batch takes in all that has landed since the last one.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def _run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_payment_history(spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Append the feed to a history table under ``root``, keeping each ``(emi_id, loaded_at)`` once.

    Corrections (same ``emi_id``, later ``loaded_at``) stay as their own rows,
    and rows are kept however late they arrive.  The history is partitioned
    by load month; a re-sent copy carries its original ``loaded_at``, so each
    micro-batch checks only the load months it contains.  Returns the history.
    """
    history = f"{root.rstrip('/')}/history"
    # Files without rows leave a history without months, from which Spark can't tell the columns.
    stored = T.StructType([*PAYMENTS_SCHEMA.fields, T.StructField("load_month", T.StringType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["emi_id", "loaded_at"]).withColumn("load_month", month_key(F.col("loaded_at")))
        rows = rows.persist()
        months = [r[0] for r in rows.select("load_month").distinct().collect()]
        if versions.path_exists(spark, history):
            seen = spark.read.schema(stored).parquet(history).where(F.col("load_month").isin(months)).select("emi_id", "loaded_at")
            rows = rows.join(seen, ["emi_id", "loaded_at"], "left_anti")
        rows.select(*_PAYMENT_COLUMNS, "load_month").write.mode("append").partitionBy("load_month").parquet(history)
        rows.unpersist()

    _run_until_caught_up(feed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(apply), checkpoint)
    return spark.read.schema(PAYMENTS_SCHEMA).parquet(history).select(*_PAYMENT_COLUMNS)


def _stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """The id that Spark gave the stream with this checkpoint; None before its first start."""
    path = f"{checkpoint.rstrip('/')}/metadata"
    return json.loads(spark.read.text(path).first()[0])["id"] if versions.path_exists(spark, path) else None


def _publish_batches(stream: DataFrame, root: str, checkpoint: str, publish: Callable[[DataFrame, Row | None], dict], mode: str = "append") -> Row | None:
    """Run ``publish(batch, last commit)`` once for each micro-batch and commit what it returns; the last commit.

    A micro-batch that was committed before a failure is skipped when it comes
    again.  That only works while output and checkpoint belong together, so an
    output that another checkpoint wrote is refused: its batch numbers would
    hide new data.
    """
    spark = stream.sparkSession
    last = versions.latest_commit(spark, root)
    if last is not None and json.loads(last.extra).get("stream") != _stream_id(spark, checkpoint):
        raise ValueError(f"{root} was written with another checkpoint than {checkpoint}; restore that one, or start with a new output")

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = versions.latest_commit(spark, root)
        if last is not None and last.batch > batch_id:
            return
        extra = publish(batch, last)
        versions.commit(spark, root, root, batch=batch_id + 1, extra={**extra, "stream": _stream_id(spark, checkpoint)})

    _run_until_caught_up(stream.writeStream.outputMode(mode).foreachBatch(apply), checkpoint)
    return versions.latest_commit(spark, root)


def _part(last: Row | None, name: str) -> dict | None:
    """What the last commit holds under ``name``."""
    return json.loads(last.extra)[name] if last else None


Derivation = Callable[[DataFrame], DataFrame]


def _stored_schema(columns: Sequence[str] | None) -> T.StructType:
    """The schema of a store of records that keeps only some of their columns."""
    return T.StructType([f for f in PAYMENTS_SCHEMA.fields if columns is None or f.name in ("emi_id", "loaded_at", *columns)])


def maintain_totals(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    total: Derivation,
    keys: list[str],
    rows: str,
    files_per_batch: int | None = 1,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep sums over the current records up to date; returns them.

    ``total`` groups records by ``keys`` into sums, of which ``rows`` counts the
    records.  ``columns`` are those it reads, if not all; no others are stored.
    A micro-batch takes away the totals of the store's buckets it touches and
    adds those that they have with it, so its cost follows these buckets, not
    the whole book.
    """
    schema = _stored_schema(columns)
    empty = total(spark.createDataFrame([], schema))
    sums = [c for c in empty.columns if c not in keys]

    def publish(batch: DataFrame, last: Row | None) -> dict:
        store = BucketedTable.restored(schema, _part(last, "store"), "emi_id")
        touched = store.touched(batch)
        before = store.read(spark, touched)
        after = store.rewritten(current_records(store.gathered(before.unionByName(batch.select(*schema.names))), schema.names), touched, root, grouped=True)
        old = total(before).select(*keys, *[(-F.col(c)).alias(c) for c in sums])
        new = total(after.read(spark, touched))
        totals = spark.read.schema(empty.schema).parquet(_part(last, "result")) if last else empty
        merged = totals.unionByName(new).unionByName(old).groupBy(*keys).agg(*[F.sum(c).cast(empty.schema[c].dataType).alias(c) for c in sums])
        path = versions.new_version_path(root, "result")
        merged.where(F.col(rows) > 0).write.parquet(path)
        return {"store": after.record(), "result": path}

    last = _publish_batches(feed_stream(spark, landing, files_per_batch), root, checkpoint, publish)
    return spark.read.schema(empty.schema).parquet(_part(last, "result")) if last else empty


def maintain_loan_results(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    derive: Derivation,
    files_per_batch: int | None = 1,
    every_version: bool = False,
    columns: Sequence[str] | None = ("loan_id", "month_number", "payment_status"),
) -> DataFrame:
    """Keep a result with rows per ``loan_id`` up to date; returns it.

    ``derive`` works on all stored records of some loans: the current ones, or
    ``every_version`` with its ``replaced_at``.  ``columns`` are those it reads;
    no others are stored, and of payment statuses only the canonical labels.
    A micro-batch derives anew only the loans of the records that it brings or
    replaces, and rewrites only the buckets that hold them.  Its commit also
    names the folder of ``changes``: the rows that entered the result, and
    those that left it.
    """
    landed = _stored_schema(columns)
    # ``left_loan`` is the loan that lost a record, or a version of one, when its bucket was last written.
    derived_fields = [T.StructField("replaced_at", T.TimestampNTZType())] * every_version + [T.StructField("left_loan", T.LongType())]
    schema = T.StructType([*landed.fields, *derived_fields])
    empty = derive(spark.createDataFrame([], schema))

    def merged(store: BucketedTable, before: DataFrame, brought: DataFrame) -> DataFrame:
        if every_version:
            rows = store.gathered(before.drop("left_loan").unionByName(brought, allowMissingColumns=True))
            rows = record_versions(rows, landed.names, canonical_status=True, also={"_was": F.max("replaced_at")})
            return rows.withColumn("left_loan", F.when(~F.col("replaced_at").eqNullSafe(F.col("_was")), F.col("loan_id")))
        rows = store.gathered(before.withColumn("left_loan", F.col("loan_id")).unionByName(brought, allowMissingColumns=True))
        rows = current_records(rows, landed.names, canonical_status=True, also={"left_loan": F.max("left_loan")})
        return rows.withColumn("left_loan", F.when(~F.col("left_loan").eqNullSafe(F.col("loan_id")), F.col("left_loan")))

    def publish(batch: DataFrame, last: Row | None) -> dict:
        store = BucketedTable.restored(schema, _part(last, "store"), "emi_id")
        result = BucketedTable.restored(empty.schema, _part(last, "result"), "loan_id")
        brought = batch.select(*landed.names)
        touched = store.touched(brought)
        if last and json.loads(last.extra).get("columns") != schema.names:
            # A store from before these columns were kept is written anew as a whole.
            touched = sorted({*touched, *map(int, store.folders)})
        after = store.rewritten(merged(store, store.read(spark, touched), brought), touched, root, grouped=True)
        left = after.read(spark, touched).where("left_loan IS NOT NULL").select(F.col("left_loan").alias("loan_id"))
        loans = brought.select("loan_id").unionByName(left).distinct().persist()
        derived = derive(after.read(spark).join(loans, "loan_id", "left_semi"))

        buckets = result.touched(loans)
        stored = result.read(spark, buckets)
        updated = result.rewritten(stored.join(loans, "loan_id", "left_anti").unionByName(derived), buckets, root)
        changes = versions.new_version_path(root, "changes")
        both = updated.read(spark, buckets).withColumn("_rows", F.lit(1)).unionByName(stored.withColumn("_rows", F.lit(-1)))
        changed = both.groupBy(*empty.columns).agg(F.sum("_rows").alias("_rows")).where("_rows <> 0")
        changed.select(*empty.columns, F.when(F.col("_rows") > 0, "entered").otherwise("left").alias("change")).write.parquet(changes)
        loans.unpersist()
        return {"store": after.record(), "columns": schema.names, "result": updated.record(), "changes": changes}

    last = _publish_batches(feed_stream(spark, landing, files_per_batch), root, checkpoint, publish)
    return BucketedTable.restored(empty.schema, _part(last, "result"), "loan_id").read(spark)


def latest_changes(spark: SparkSession, root: str) -> DataFrame:
    """The rows that entered or left a loan result with its latest micro-batch, told apart by ``change``."""
    return spark.read.parquet(_part(versions.latest_commit(spark, root), "changes"))


def payment_status_counts(store: DataFrame) -> DataFrame:
    """Current records per due month and payment status: count and amount."""
    return store.groupBy(month_key(F.col("due_date")).alias("due_month"), "payment_status").agg(
        F.count(F.lit(1)).alias("records"), F.sum("emi_amount").cast("decimal(22,2)").alias("amount")
    )


def daily_collections(store: DataFrame) -> DataFrame:
    """Money collected per paid date, with the part parked in the suspense account."""
    paid = store.where(F.col("paid_date").isNotNull())
    return paid.groupBy("paid_date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("emi_amount").cast("decimal(22,2)").alias("amount_collected"),
        F.coalesce(F.sum(F.when(F.col("loan_id") == F.lit(SUSPENSE_LOAN_ID), F.col("emi_amount"))), F.lit(0))
        .cast("decimal(22,2)")
        .alias("unallocated_amount"),
    )


def loan_miss_counter(store: DataFrame) -> DataFrame:
    """Per loan id (suspense included): records, misses and the streak after its last record."""
    counts = store.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("payment_status") == F.lit(MISSED)).alias("missed")
    )
    streaks = last_record_streak(store, split_hot_keys=True).select(
        "loan_id", F.col("missed_streak").cast("int").alias("current_streak")
    )
    return counts.join(streaks, "loan_id").select("loan_id", "records", "missed", "current_streak")


def rolling_miss_alerts_stream(
    spark: SparkSession, loans: DataFrame, landing: str, root: str, checkpoint: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Loans on alert, kept up to date: a miss may raise an alert, a correction may withdraw it."""
    return maintain_loan_results(spark, landing, root, checkpoint, lambda store: A.current_miss_alerts(loans, store), files_per_batch)


def miss_alert_log_stream(
    spark: SparkSession, loans: DataFrame, landing: str, root: str, checkpoint: str, min_misses: int = 2, files_per_batch: int | None = 1
) -> DataFrame:
    """Every alert as it is raised or withdrawn, logged while records stream in.

    Every version of a record is kept, so a loan's log can be replayed from its
    records at any time: late files put their events where they belong, and no
    restart loses or repeats one.  ``latest_changes`` has the newest events.
    """

    def log(versions: DataFrame) -> DataFrame:
        return alert_changes(replayed_worst_counts(loans, versions, least=min_misses), min_misses)

    return maintain_loan_results(spark, landing, root, checkpoint, log, files_per_batch, every_version=True)


def category_default_counts_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Running loans and defaults per category as loan rows land, with Spark's stateful aggregation.

    The per-category totals live in the streaming state store (checkpointed);
    each micro-batch publishes the complete, small result under its batch id.
    """
    loans = feed_stream(spark, landing, files_per_batch, LOANS_SCHEMA)
    totals = loans.groupBy("loan_category").agg(
        F.count(F.lit(1)).alias("total_loans"), F.count_if(F.col("loan_status") == F.lit("Defaulted")).alias("defaults")
    )

    def publish(batch: DataFrame, last: Row | None) -> dict:
        path = versions.new_version_path(root, "result")
        batch.write.parquet(path)
        return {"result": path}

    last = _publish_batches(totals, root, checkpoint, publish, "complete")
    if last is None:
        return spark.createDataFrame([], "loan_category string, total_loans long, defaults long")
    return spark.read.parquet(_part(last, "result"))
