"""Sufficient statistics of a design matrix in one distributed pass.

Tasks form partial cross-product matrices of their rows with NumPy and emit
them as ``(slot, value)`` rows; a ``groupBy(slot)`` adds the partials up
(map-side first), so the driver receives one p x p matrix whatever the row
count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _numpy_block(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack(
        [batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns]
    ) if columns else np.zeros((batch.num_rows, 0))


def _emit(slots: np.ndarray):
    idx = np.arange(slots.size, dtype=np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(idx, pa.int32()), pa.array(slots.ravel(), pa.float64())],
        names=["slot", "value"],
    )


# Above this many partials x slots, several partials are added by a shuffle
# rather than on the driver. Fits take hundreds of steps, each with its partials,
# so what the driver receives in a step must not grow with the rows.
DRIVER_SUM_LIMIT = 20_000


# Most that one partition of a design table read once per iteration should hold.
PARTITION_BYTES = 64 * 1024 * 1024
# Least that is worth a partition of its own while tasks are free.
SHARE_BYTES = 8 * 1024 * 1024


def right_sized(df: DataFrame, values_per_row: int) -> DataFrame:
    """Deal a written or checkpointed table to as many partitions as its steps are worth.

    Iterative fits read their table once per step and emit one partial per
    partition, so a small table spread over many partitions costs many
    partials for nothing; ``coalesce`` merges them without a shuffle. A step
    does much work for each row, though, so a larger table gets a partition
    for every task that can run, of 8 to 64 MB each.
    """
    size = df.count() * max(values_per_row, 1) * 8
    tasks = df.sparkSession.sparkContext.defaultParallelism
    wanted = max(1, -(-size // PARTITION_BYTES), min(tasks, -(-size // SHARE_BYTES)))
    current = df.rdd.getNumPartitions()
    if current < wanted:
        return df.repartition(wanted).checkpoint(eager=True)
    return df.coalesce(wanted) if wanted < current else df


def sum_partials(df: DataFrame, fn, size: int) -> np.ndarray:
    """Run ``fn`` over every partition (it yields slot/value batches) and add the slots.

    The driver adds a few short vectors itself (one stage). Otherwise a
    ``groupBy(slot)`` adds them on the executors, so the driver receives one
    vector whatever the partition count.
    """
    partial = df.mapInArrow(fn, "slot int, value double")
    partitions = df.rdd.getNumPartitions()
    if partitions > 1 and partitions * size > DRIVER_SUM_LIMIT:
        partial = partial.groupBy("slot").agg(F.sum("value").alias("value"))
    table = partial.toArrow()
    out = np.zeros(size)
    if table.num_rows:
        np.add.at(out, table.column("slot").to_numpy(), table.column("value").to_numpy())
    return out


def cross_products(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray]:
    """``(n, Z'Z)`` for ``Z = [1, columns...]`` over rows with no null in ``columns``."""
    columns = list(columns)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    m = len(columns) + 1

    def run(batches):
        acc = np.zeros((m, m))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            z = np.column_stack([np.ones(batch.num_rows), _numpy_block(batch, columns)])
            acc += z.T @ z
        yield _emit(acc)

    g = sum_partials(data, run, m * m).reshape(m, m)
    return int(round(g[0, 0])), g
