"""Streaming sinks that store each micro-batch exactly once.

Without a transactional table format, each micro-batch writes to a fresh folder and then
commits it in a ledger keyed by the batch (epoch) id.  A batch replayed after a failure
finds its ledger entry and is skipped; a half-written folder is never referenced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StructType

from dimflow.session import list_names, path_exists, read_marker, write_marker
from dimflow.sources.storage import write_new


class _Ledger:
    """Committed micro-batches and the folders that each has written."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir

    def committed(self) -> dict[int, list[str]]:
        path = f"{self.state_dir}/ledger"
        return {int(n): read_marker(self.spark, f"{path}/{n}").split("\n")
                for n in list_names(self.spark, path) if n.isdigit()}

    def commit(self, epoch_id: int, *folders: str) -> None:
        write_marker(self.spark, f"{self.state_dir}/ledger/{int(epoch_id):09d}", "\n".join(folders))

    def new_folder(self, kind: str, epoch_id: int, prefix: str = "") -> str:
        return f"{self.state_dir}/{kind}/{prefix}{epoch_id:09d}-{uuid.uuid4().hex}"


class SnapshotSink(_Ledger):
    """``foreachBatch`` target: ``state = apply(state, rows, earlier)``, a full snapshot per micro-batch.

    The micro-batch's rows are stored as well, and ``earlier`` holds those of all micro-batches
    before it (None at first), for merges whose result must not depend on how the stream was cut.
    """

    def __init__(self, spark: SparkSession, state_dir: str, initial: DataFrame,
                 apply: Callable[[DataFrame, DataFrame, DataFrame | None], DataFrame],
                 read: Callable[[SparkSession, str], DataFrame] | None = None,
                 write: Callable[[DataFrame, str], None] | None = None):
        super().__init__(spark, state_dir)
        self.initial = initial
        self.apply = apply
        self.read = read or (lambda s, p: s.read.parquet(p))
        self.write = write or (lambda df, p: df.write.mode("errorifexists").parquet(p))

    def current(self) -> DataFrame:
        """The latest committed snapshot (the initial state before any batch)."""
        done = self.committed()
        return self.read(self.spark, done[max(done)][0]) if done else self.initial

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        done = self.committed()
        if epoch_id in done:
            return
        rows, snapshot = self.new_folder("rows", epoch_id), self.new_folder("snapshots", epoch_id)
        batch.write.mode("errorifexists").parquet(rows)

        def stored(*paths: str) -> DataFrame:
            return self.spark.read.schema(batch.schema).parquet(*paths)

        earlier = stored(*[folders[1] for folders in done.values()]) if done else None
        self.write(self.apply(self.current(), stored(rows), earlier), snapshot)
        self.commit(epoch_id, snapshot, rows)


class TouchedKeysSink(_Ledger):
    """``foreachBatch`` target: ``result = apply(initial, rows)``, worked out anew only for keys that a micro-batch touches.

    ``apply`` gets the touched keys' ``initial`` rows and all their rows that have arrived so far, so the result does
    not depend on how the stream was cut.  Every key needs a row in the result.  Only the touched keys' results are
    written.  Rows and initial state are stored in buckets by key; a micro-batch reads those of its own keys.
    """

    def __init__(self, spark: SparkSession, state_dir: str, initial: DataFrame,
                 apply: Callable[[DataFrame, DataFrame], DataFrame], key: str = "customer_id", buckets: int = 16):
        super().__init__(spark, state_dir)
        self.initial, self.apply, self.key, self.buckets = initial, apply, key, buckets

    def _store(self, rows: DataFrame, kind: str, epoch_id: int) -> str:
        path = self.new_folder(kind, epoch_id, "_run=")  # a partition, so that several can be read together
        bucket = F.coalesce(F.pmod(F.xxhash64(self.key), F.lit(self.buckets)), F.lit(0)).cast("int")
        return write_new(rows.withColumn("_bucket", bucket), path, ["_bucket"])

    def _read(self, like: DataFrame, *paths: str) -> DataFrame:
        rows = (self.spark.read.schema(like.withColumn("_bucket", F.lit(0)).schema)
                .option("basePath", paths[0].rsplit("/", 1)[0]).parquet(*paths))
        return rows.select(*like.columns, "_bucket")

    def _initial_by_bucket(self) -> DataFrame:
        """The initial state in buckets, written when a stream first goes beyond one micro-batch."""
        marker = f"{self.state_dir}/initial-in-buckets"
        if not path_exists(self.spark, marker):
            write_marker(self.spark, marker, self._store(self.initial, "initial", 0))
        return self._read(self.initial, read_marker(self.spark, marker))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        done = self.committed()
        if epoch_id in done:
            return
        rows = self._store(batch, "rows", epoch_id)
        touched = self._read(batch, rows).select(self.key).distinct()
        initial, arrived = self.initial, self._read(batch, rows)
        if done:
            names = [n for n in list_names(self.spark, rows) if n.startswith("_bucket=")]
            own = F.col("_bucket").isin([int(n.split("=")[1]) for n in names])
            initial = self._initial_by_bucket().where(own)
            arrived = self._read(batch, rows, *[folders[1] for folders in done.values()]).where(own).join(
                touched, self.key, "left_semi")
        result = self.new_folder("results", epoch_id)
        found = self.apply(initial.join(touched, self.key, "left_semi").select(self.initial.columns),
                           arrived.select(batch.columns))
        write_new(found.withColumn("_epoch", F.lit(int(epoch_id))), result)
        self.commit(epoch_id, result, rows)

    def arrived(self, like: DataFrame) -> DataFrame:
        """All rows so far; ``like`` has their columns."""
        done = self.committed()
        return self._read(like, *[folders[1] for folders in done.values()]).drop("_bucket") if done else like.limit(0)

    def current(self) -> DataFrame:
        """The latest result of every key, and the initial rows of keys never touched."""
        done = self.committed()
        if not done:
            return self.initial
        results = self.spark.read.parquet(*[folders[0] for folders in done.values()])
        latest = results.groupBy(self.key).agg(F.max("_epoch").alias("_epoch"))
        if len(done) > 1:
            results = results.join(latest, [self.key, "_epoch"], "left_semi")
        untouched = self.initial.join(latest, self.key, "left_anti")
        return results.drop("_epoch").unionByName(untouched, allowMissingColumns=True)


class ChangedRowsSink(_Ledger):
    """``foreachBatch`` target for running aggregates: stores only the rows that a micro-batch changed."""

    def __init__(self, spark: SparkSession, state_dir: str, keys: Sequence[str]):
        super().__init__(spark, state_dir)
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if epoch_id not in self.committed():
            folder = self.new_folder("rows", epoch_id)
            batch.withColumn("_epoch", F.lit(int(epoch_id))).write.mode("errorifexists").parquet(folder)
            self.commit(epoch_id, folder)

    def current(self, schema: str | StructType) -> DataFrame:
        """The latest row of every key (keys may be null)."""
        folders = [written[0] for written in self.committed().values()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(*folders)
        if len(folders) == 1:  # a micro-batch has one row for each key
            return rows.drop("_epoch")
        values = [c for c in rows.columns if c not in (*self.keys, "_epoch")]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_epoch").alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])


class CorrectedRowsSink(ChangedRowsSink):
    """``foreachBatch`` target for rows whose values depend on everything that has arrived so far.

    ``apply(rows, earlier, seen)`` gets the micro-batch and all rows before it (None at first), and returns
    the new rows of the result together with corrections of earlier ones.  ``seen`` is the value of the aggregate
    ``observed`` over the micro-batch, gathered while its rows are stored.
    """

    def __init__(self, spark: SparkSession, state_dir: str, keys: Sequence[str],
                 apply: Callable[[DataFrame, DataFrame | None, object], DataFrame], observed: Column):
        super().__init__(spark, state_dir, keys)
        self.apply, self.observed = apply, observed

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        done = self.committed()
        if epoch_id in done:
            return
        result, rows = self.new_folder("results", epoch_id), self.new_folder("rows", epoch_id)
        # Every row is kept for the life of the stream, so room matters more than the time to compress it.
        seen = Observation()
        batch.observe(seen, self.observed.alias("seen")).write.mode("errorifexists").parquet(rows, compression="zstd")
        stored = self.spark.read.schema(batch.schema)
        earlier = stored.parquet(*[written[1] for written in done.values()]) if done else None
        (self.apply(stored.parquet(rows), earlier, seen.get["seen"]).withColumn("_epoch", F.lit(int(epoch_id)))
         .write.mode("errorifexists").parquet(result, compression="zstd"))
        self.commit(epoch_id, result, rows)
