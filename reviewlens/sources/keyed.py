"""Tables with one row per key that outlive the jobs that merge batches into them."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 16
STATES = 4
REMEMBERED = 10_000
NOT_WRITTEN_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class State(NamedTuple):
    """One version of a table: the writes that make it up, and the batches merged so far."""

    number: int = 0
    live: tuple[int, ...] = ()
    applied: tuple[str, ...] = ()


class KeyedTable:
    """A stored table in which every merge adds a batch instead of rewriting what is there.

    ``folds`` says for each column how the values of one key become one, as an
    aggregation over stored rows that may be applied again to its own results
    (a sum, a minimum, the latest value). Column ``written``, the number of the
    write, serves to tell later rows from earlier ones. Readers fold the batches
    per key. After some batches, these are folded into a new base, so the table
    stays near the size of its current rows.

    Each write goes to a folder of its own and counts once the next version of
    the table names it. A job that dies before that leaves the table as it was.
    Folders are used in turn, and those of versions long replaced are written
    over. Merge into a table from one job at a time.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], folds: Mapping[str, Column]):
        self.spark, self.root, self.keys, self.folds = spark, root.rstrip("/"), list(keys), dict(folds)

    def state(self) -> State:
        try:
            row = self.spark.read.parquet(f"{self.root}/state").orderBy(F.desc("number")).first()
        except AnalysisException as error:
            if error.getCondition() not in NOT_WRITTEN_YET:
                raise
            row = None
        return State() if row is None else State(row["number"], tuple(row["live"]), tuple(row["applied"]))

    def merge(self, rows: DataFrame, batch: str | None = None) -> bool:
        """Merge ``rows`` (keys and folded columns), unless a batch of that name was merged before.

        Rows without a batch name are merged every time, which is right for
        columns that keep the latest value.
        """
        state = self.state()
        if batch is not None and batch in state.applied:
            return False
        if len(state.live) >= SLOTS // 2:
            state = self.compact()
        applied = state.applied if batch is None else (*state.applied, batch)[-REMEMBERED:]
        self._write(rows.select(*self.keys, *self.folds).withColumn("written", F.lit(state.number + 1).cast("long")), state, state.live, applied)
        return True

    def compact(self) -> State:
        """Fold all batches into one base."""
        state = self.state()
        return self._write(self._folded(state), state, (), state.applied) if len(state.live) > 1 else state

    def read(self) -> DataFrame:
        """One row per key. Fails before the first merge."""
        return self._folded(self.state()).drop("written")

    def newest(self) -> DataFrame:
        """The rows that the last merge wrote or changed."""
        state = self.state()
        return self._folded(state).where(F.col("written") == state.number).drop("written")

    def _folded(self, state: State) -> DataFrame:
        rows = self.spark.read.parquet(*(f"{self.root}/rows-{number % SLOTS}" for number in state.live))
        return rows.groupBy(*self.keys).agg(*(fold.alias(name) for name, fold in self.folds.items()), F.max("written").alias("written"))

    def _write(self, rows: DataFrame, state: State, live: tuple[int, ...], applied: tuple[str, ...]) -> State:
        number = state.number + 1
        rows.write.mode("overwrite").parquet(f"{self.root}/rows-{number % SLOTS}")
        new = State(number, (*live, number), applied)
        lists = (F.from_json(F.lit(json.dumps(value)), f"array<{kind}>") for value, kind in ((new.live, "long"), (applied, "string")))
        version = self.spark.range(1).select(F.lit(number).cast("long").alias("number"), *(c.alias(n) for c, n in zip(lists, ("live", "applied"))))
        # The last few versions are kept: if a write fails half-way, the one before it still stands.
        version.withColumn("turn", F.lit(number % STATES)).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "turn"
        ).parquet(f"{self.root}/state")
        return new


def latest(*columns: str) -> dict[str, Column]:
    """Folds that keep the row written last, as a whole."""
    return {name: F.max_by(name, "written") for name in columns}

