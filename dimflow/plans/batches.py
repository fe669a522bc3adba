"""Apply change batches one at a time, durably, so a stopped job resumes where it left off.

State lives in one folder:

* ``prepared/<run>/`` -- every row that the pending batches will leave behind, marked with the batches
  between which it holds, from changes with well-formed keys, each ``seq`` once.  It is written once per
  run, so feed and table are shuffled once and not once per batch;
* ``quarantine/<run>/`` -- the malformed rows, partitioned by batch;
* ``batches/<batch>/<attempt>/`` -- each batch's result, always a new folder, so a
  half-written attempt from a crash is never read or overwritten;
* ``ledger/<commit>-<batch>`` -- a small marker file written last, after the result is complete.
  It names the folder that holds the result and is the commit point of the batch.

On restart the first batch that is not applied comes next, on the result of the batch
before it.  If it turned up after later ones were applied, those are applied again on top of
it: a commit sets aside the results of all later batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from dimflow.session import list_names, read_marker, write_marker
from dimflow.sources.ingest import split_valid
from dimflow.sources.storage import read_new, write_new


@dataclass
class BatchStep:
    """How to merge all pending batches (the first one's number given), pick the result of one, and store tables.

    ``schema`` is that of a result.  With ``counts_rows`` every change makes a row of its own, so replays are dropped
    first.  Otherwise copies of a change must make no difference, and are not looked for.
    """
    prepare: Callable[[DataFrame, DataFrame, int], DataFrame]
    apply: Callable[[DataFrame, int], DataFrame]
    schema: StructType
    counts_rows: bool = True
    write: Callable[[DataFrame, str], str] = write_new
    read: Callable[[SparkSession, str, StructType], DataFrame] = read_new


def applied_batches(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """Applied batches and the folders holding their results."""
    ledger, done = f"{state_dir}/ledger", {}
    for name in list_names(spark, ledger):
        batch = int(name.split("-")[1])
        done = {b: path for b, path in done.items() if b < batch}
        done[batch] = read_marker(spark, f"{ledger}/{name}")
    return done


def load_batches(spark: SparkSession, initial: DataFrame, changes: DataFrame, state_dir: str, step: BatchStep,
                 batch_col: str = "batch_id", seq_col: str = "seq", key: str = "customer_id",
                 max_batches: int | None = None) -> DataFrame:
    """Apply every batch of ``changes`` in ascending ``batch_col`` order on the previous result.

    Per batch, malformed keys are quarantined and replayed rows (a repeated ``seq``) kept
    once.  ``max_batches`` stops after that many batches (a planned stop); calling
    again with the same ``state_dir`` resumes.  Returns the latest result.
    """
    batches = sorted(int(r[0]) for r in changes.select(batch_col).distinct().collect() if r[0] is not None)
    done = applied_batches(spark, state_dir)
    missing = [b for b in batches if b not in done]
    todo = [b for b in batches if b >= missing[0]][:max_batches] if missing else []
    before = [b for b in done if not todo or b < todo[0]]
    current = step.read(spark, done[max(before)], step.schema) if before else initial
    if not todo:
        return current
    clean, bad = split_valid(changes.where(F.col(batch_col).isin(todo)), key)
    run = uuid.uuid4().hex
    write_new(bad, f"{state_dir}/quarantine/{run}", [batch_col])
    if step.counts_rows:
        clean = clean.dropDuplicates([batch_col, seq_col])
    prepared = step.prepare(current, clean, todo[0])
    prepared = step.read(spark, step.write(prepared, f"{state_dir}/prepared/{run}"), prepared.schema)
    commits = len(list_names(spark, f"{state_dir}/ledger"))
    for n, batch in enumerate(todo, commits):
        path = step.write(step.apply(prepared, batch), f"{state_dir}/batches/{batch:06d}/{uuid.uuid4().hex}")
        write_marker(spark, f"{state_dir}/ledger/{n:09d}-{batch:06d}", path)
    return step.read(spark, path, step.schema)
