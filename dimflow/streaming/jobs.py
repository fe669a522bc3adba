"""Streaming jobs over the change feed and the purchase feed.

Every job reads its table as a stream with the declared schema, processes all available
files (``availableNow``) with a checkpoint, and returns a DataFrame over what it stored.
Called again with the same ``state_dir``, a job goes on where it stopped, without losing or
repeating rows; without one it starts afresh in a new folder.

De-duplication is stateful for the life of the stream: change rows on ``seq`` and purchases on
``purchase_id``, however late a copy arrives.  No row is ever too late to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dimflow.operators import scd1 as t1, scd2 as t2, scd3 as t3
from dimflow.operators.as_of import SEGMENT_FIELDS, divided, latest_on_day, segment_versions
from dimflow.operators.sketches import frequent_items
from dimflow.session import new_folder
from dimflow.sources.ingest import key_problem
from dimflow.sources.storage import read_by_month, write_by_month
from dimflow.sources.tables import CHANGE_COLUMNS, DIM_COLUMNS, HISTORY_COLUMNS, PURCHASE_COLUMNS, SCHEMAS, read_table
from dimflow.streaming.sinks import ChangedRowsSink, CorrectedRowsSink, SnapshotSink, TouchedKeysSink
from dimflow.streaming.sources import MICRO_BATCH_BYTES, read_stream


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(df: DataFrame, root: str, name: str) -> str:
    _run(df.writeStream.format("parquet").option("path", f"{root}/{name}"), f"{root}/_checkpoints/{name}")
    return f"{root}/{name}"


def valid_changes(stream: DataFrame) -> DataFrame:
    """Rows with a well-formed key, each ``seq`` once however late its replay arrives."""
    return stream.where(key_problem(F.col("customer_id")).isNull()).dropDuplicates(["seq"])


def quarantine_changes(stream: DataFrame) -> DataFrame:
    return stream.withColumn("reason", key_problem(F.col("customer_id"))).where(F.col("reason").isNotNull())


def stream_changes_validate(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                            max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Clean change rows as they arrive; malformed keys go to a quarantine with a reason."""
    root = state_dir or new_folder(spark, "stream_changes_validate")
    changes = read_stream(spark, base_dir, "customer_changes", max_bytes)
    _append(quarantine_changes(changes), root, "quarantine")
    clean = _append(valid_changes(changes), root, "clean")
    return spark.read.schema(SCHEMAS["customer_changes"]).parquet(clean).select(*CHANGE_COLUMNS)


def _changes_stream(spark: SparkSession, base_dir: str, root: str, max_bytes: int, sink) -> DataFrame:
    changes = read_stream(spark, base_dir, "customer_changes", max_bytes)
    _append(quarantine_changes(changes), root, "quarantine")
    _run(valid_changes(changes).writeStream.foreachBatch(sink), f"{root}/_checkpoints/state")
    return sink.current()


def stream_scd1_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                       max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Type 1 dimension kept current from the change stream; the greatest ``seq`` wins."""
    root = state_dir or new_folder(spark, "stream_scd1_upsert")
    sink = TouchedKeysSink(spark, f"{root}/state", read_table(spark, base_dir, "customer_dim"),
                           lambda dim, rows: t1.scd1_apply(dim, rows, order_by=["seq"], total_order=True))
    return _changes_stream(spark, base_dir, root, max_bytes, sink).select(*DIM_COLUMNS)


def stream_scd3_segment(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                        max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Type 3 segment history kept from the change stream in ``seq`` order."""
    root = state_dir or new_folder(spark, "stream_scd3_segment")
    sink = TouchedKeysSink(spark, f"{root}/state", t3.scd3_init(read_table(spark, base_dir, "customer_dim")),
                           lambda dim, rows: t3.scd3_apply(dim, rows, order_by=["seq"], total_order=True))
    return _changes_stream(spark, base_dir, root, max_bytes, sink).select(*DIM_COLUMNS, "previous_segment", "change_date")


def stream_scd2_chained(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                        max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Changes appended to history as versions, each touched key's validity re-chained."""
    root = state_dir or new_folder(spark, "stream_scd2_chained")
    sink = TouchedKeysSink(spark, f"{root}/state", read_table(spark, base_dir, "customer_history"),
                           lambda history, rows: t2.scd2_apply_chained(history, rows, order_by=["effective_date", "seq"],
                                                                       total_order=True))
    return _changes_stream(spark, base_dir, root, max_bytes, sink).select(*HISTORY_COLUMNS)


def close_on_load_date(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Type 2 run-date merge of one micro-batch, closing versions on its load date.

    The load date is the latest ``loaded_at`` day among the micro-batch's rows (one scalar
    aggregate), so a replayed stream closes versions on the same dates as the first run.
    An empty micro-batch leaves the history as it is.
    """
    day = batch.agg(F.max(F.to_date("loaded_at"))).first()[0]
    if day is None:
        return history
    return t2.scd2_apply(history, batch, order_by=["effective_date", "seq"], run_date=day, total_order=True)


def stream_scd2_run_date(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                         max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Changes appended to history as Type 2 versions, each micro-batch closing on its load date."""
    root = state_dir or new_folder(spark, "stream_scd2_run_date")
    sink = SnapshotSink(spark, f"{root}/state", read_table(spark, base_dir, "customer_history"),
                        lambda state, rows, earlier: close_on_load_date(state, rows),
                        read=lambda s, p: read_by_month(s, p, SCHEMAS["customer_history"]), write=write_by_month)
    return _changes_stream(spark, base_dir, root, max_bytes, sink).select(*HISTORY_COLUMNS)


def deduped_purchases(spark: SparkSession, base_dir: str, max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """The purchase stream, each ``purchase_id`` once however late it is delivered again."""
    return read_stream(spark, base_dir, "purchases", max_bytes).dropDuplicates(["purchase_id"])


def _aggregate_stream(spark: SparkSession, root: str, totals: DataFrame, keys, schema: str) -> DataFrame:
    sink = ChangedRowsSink(spark, f"{root}/state", keys)
    _run(totals.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoints/state")
    return sink.current(schema)


def stream_purchase_counts_hourly(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                                  max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Hourly purchases and spend per channel; late rows still count."""
    totals = (deduped_purchases(spark, base_dir, max_bytes)
              .groupBy(F.window("purchased_at", "1 hour"), "channel")
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount_cents").alias("amount_cents"))
              .select(F.col("window.start").alias("window_start"), "channel", "purchases", "amount_cents"))
    return _aggregate_stream(spark, state_dir or new_folder(spark, "stream_purchase_counts_hourly"), totals,
                             ["window_start", "channel"],
                             "window_start timestamp_ntz, channel string, purchases bigint, amount_cents bigint")


def stream_hot_buyers_daily(spark: SparkSession, base_dir: str, min_share: float = 0.05,
                            state_dir: str | None = None, max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Per day, buyers holding at least five percent of that day's purchases."""
    totals = (deduped_purchases(spark, base_dir, max_bytes)
              .groupBy(F.to_date("purchased_at").alias("day"), "customer_id").agg(F.count(F.lit(1)).alias("purchases")))
    counts = _aggregate_stream(spark, state_dir or new_folder(spark, "stream_hot_buyers_daily"), totals,
                               ["day", "customer_id"], "day date, customer_id string, purchases bigint")
    days = counts.groupBy("day").agg(F.sum("purchases").alias("_n"))
    return (counts.where(F.col("customer_id").isNotNull()).join(days, "day")
            .where(F.col("purchases") >= F.lit(min_share) * F.col("_n"))
            .select("day", "customer_id", "purchases", (F.col("purchases") / F.col("_n")).alias("share")))


def stream_purchases_enrich(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                            max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Each purchase once, with its buyer's segment and city from the current dimension."""
    dim = read_table(spark, base_dir, "customer_dim").select("customer_id", "segment", "city")
    enriched = deduped_purchases(spark, base_dir, max_bytes).join(dim, "customer_id", "left")
    out = _append(enriched, state_dir or new_folder(spark, "stream_purchases_enrich"), "out")
    return spark.read.schema(enriched.schema).parquet(out).select(*PURCHASE_COLUMNS, "segment", "city")


def stream_late_purchases(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                          max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Purchases that reached the warehouse more than a day after they happened."""
    late = (deduped_purchases(spark, base_dir, max_bytes)
            .where(F.col("ingested_at") > F.col("purchased_at") + F.expr("INTERVAL 24 HOURS"))
            .withColumn("delay_seconds", F.expr("timestampdiff(SECOND, purchased_at, ingested_at)").cast("bigint")))
    out = _append(late, state_dir or new_folder(spark, "stream_late_purchases"), "out")
    return spark.read.schema(late.schema).parquet(out).select(*PURCHASE_COLUMNS, "delay_seconds")


def stream_purchases_as_of(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                           max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Each purchase once, with the segment that its buyer had on the purchase date.

    Customer changes stream in beside the purchases.  A change that arrives after purchases on or
    after its date corrects them, so the result does not depend on which row came first.
    """
    history = read_table(spark, base_dir, "customer_history")
    purchases = read_stream(spark, base_dir, "purchases", max_bytes)
    changes = read_stream(spark, base_dir, "customer_changes", max_bytes)
    # The id of either kind is kept once, beside the other columns.
    bare = {kind: F.struct(*[c for c in columns if c != own]).alias(kind)
            for kind, own, columns in (("purchase", "purchase_id", PURCHASE_COLUMNS), ("change", "seq", CHANGE_COLUMNS))}
    both = (purchases.select(F.col("purchase_id").alias("id"), bare["purchase"])
            .unionByName(changes.select(F.col("seq").alias("id"), bare["change"]), allowMissingColumns=True)
            .withColumn("is_change", F.col("change").isNotNull()).dropDuplicates(["is_change", "id"]))

    def bought(rows: DataFrame) -> DataFrame:
        return (rows.where(~F.col("is_change")).select(F.col("id").alias("purchase_id"), "purchase.*")
                .withColumn("day", F.to_date("purchased_at")))

    def changed(rows: DataFrame) -> DataFrame:
        return rows.where("is_change").select(F.col("id").alias("seq"), "change.*")

    def attach(rows: DataFrame, earlier: DataFrame | None, buyers: list) -> DataFrame:
        affected, known = bought(rows), changed(rows)
        if earlier is not None:
            since = known.groupBy("customer_id").agg(F.min("effective_date").alias("since"))
            past = bought(earlier).join(since, "customer_id").where(F.col("day") >= F.col("since")).drop("since")
            affected, known = affected.unionByName(past), known.unionByName(changed(earlier))
        versions = segment_versions(history, known)
        if earlier is None:  # the busiest buyers are known, so purchases need not be reduced to days first
            busy = {b["item"]: b["count"] for b in buyers if b["item"] is not None}
            dated = latest_on_day(divided(affected, busy, "purchase_id"), versions, SEGMENT_FIELDS, busy=busy)
        else:  # a later micro-batch may have few of the buyers
            versions = versions.join(affected.select("customer_id").distinct(), "customer_id", "left_semi")
            days = affected.select("customer_id", "day").distinct()
            dated = affected.join(latest_on_day(days, versions, SEGMENT_FIELDS), ["customer_id", "day"], "left")
        return dated.select(*PURCHASE_COLUMNS, F.col("version.segment").alias("segment"))

    root = state_dir or new_folder(spark, "stream_purchases_as_of")
    sink = CorrectedRowsSink(spark, f"{root}/state", ["purchase_id"], attach,
                             observed=frequent_items(F.col("purchase.customer_id"), min_share=0.002))
    _run(both.writeStream.foreachBatch(sink), f"{root}/_checkpoints/state")
    schema = StructType([*SCHEMAS["purchases"].fields, StructField("segment", StringType())])
    return sink.current(schema).select(*PURCHASE_COLUMNS, "segment")


def stream_lapsed_buyers(spark: SparkSession, base_dir: str, days: int = 30, state_dir: str | None = None,
                         max_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Buyers who have bought nothing for ``days`` days of 24 hours, and when they returned.

    A purchase that arrives late withdraws or corrects what was reported.  Of each buyer and calendar day only the
    first and the last purchase are kept: a longer pause cannot lie between them.  A lapse counts once the
    newest purchase of all is that old.
    """
    by_day = Window.partitionBy("customer_id").orderBy("day")
    ends = F.col("last") + F.expr(f"INTERVAL {int(days)} DAYS")

    def daily(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def lapses(nobody: DataFrame, rows: DataFrame) -> DataFrame:
        pauses = daily(rows.where("customer_id IS NOT NULL")).withColumn("returned_at", F.lead("first").over(by_day))
        return (pauses.withColumn("lapsed_at", ends).where("returned_at IS NULL OR returned_at >= lapsed_at")
                .select("customer_id", F.col("last").alias("last_purchased_at"), "lapsed_at", "returned_at"))

    bought = read_stream(spark, base_dir, "purchases", max_bytes).where("purchased_at IS NOT NULL").select(
        "customer_id", F.to_date("purchased_at").alias("day"), F.col("purchased_at").alias("first"),
        F.col("purchased_at").alias("last"))
    none = spark.createDataFrame([], "customer_id string, last_purchased_at timestamp_ntz, lapsed_at timestamp_ntz, "
                                     "returned_at timestamp_ntz")
    root = state_dir or new_folder(spark, "stream_lapsed_buyers")
    sink = TouchedKeysSink(spark, f"{root}/state", none, lapses)
    _run(bought.writeStream.foreachBatch(lambda rows, epoch: sink(daily(rows), epoch)), f"{root}/_checkpoints/state")
    like = spark.createDataFrame([], bought.schema)
    newest = sink.arrived(like).agg(F.max("last")).scalar()
    return sink.current().where(F.col("lapsed_at") <= newest).select(none.columns)


# The same results over the whole tables, as DuckDB SQL.

LAPSED_BUYERS_SQL = """
WITH p AS (SELECT DISTINCT customer_id, purchased_at FROM purchases WHERE customer_id IS NOT NULL),
n AS (SELECT *, purchased_at + INTERVAL 720 HOUR AS lapsed_at,
             lead(purchased_at) OVER (PARTITION BY customer_id ORDER BY purchased_at) AS returned_at FROM p)
SELECT customer_id, purchased_at AS last_purchased_at, lapsed_at, returned_at FROM n
WHERE (returned_at IS NULL OR returned_at >= lapsed_at) AND lapsed_at <= (SELECT max(purchased_at) FROM purchases)
"""

PURCHASES_PER_HOUR_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT date_trunc('hour', purchased_at) AS window_start, channel, count(*) AS purchases,
       CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM p GROUP BY 1, 2
"""

BUYERS_OF_FIVE_PERCENT_A_DAY_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases),
d AS (SELECT CAST(purchased_at AS DATE) AS day, customer_id FROM p),
n AS (SELECT day, count(*) AS n FROM d GROUP BY day),
c AS (SELECT day, customer_id, count(*) AS purchases FROM d WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT c.day, c.customer_id, c.purchases, c.purchases / n.n AS share
FROM c JOIN n ON c.day = n.day WHERE c.purchases >= 0.05 * n.n
"""

PURCHASES_WITH_CURRENT_SEGMENT_SQL = """
SELECT p.*, d.segment, d.city FROM (SELECT DISTINCT * FROM purchases) p
LEFT JOIN customer_dim d ON p.customer_id = d.customer_id
"""

PURCHASES_A_DAY_LATE_SQL = """
SELECT *, CAST(floor((epoch_us(ingested_at) - epoch_us(purchased_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT * FROM purchases) WHERE ingested_at > purchased_at + INTERVAL 24 HOUR
"""

PURCHASES_WITH_SEGMENT_OF_THEIR_DAY_SQL = """
WITH s AS (SELECT customer_id, effective_date, 0 AS source, 0 AS seq, segment FROM customer_history
           UNION ALL SELECT customer_id, effective_date, 1, seq, segment FROM customer_changes)
SELECT p.*, (SELECT max(struct_pack(d := effective_date, o := source, q := seq, s := segment)) FROM s
             WHERE s.customer_id = p.customer_id AND effective_date <= CAST(p.purchased_at AS DATE)
               AND segment IS NOT NULL).s AS segment
FROM (SELECT DISTINCT * FROM purchases) p
"""
