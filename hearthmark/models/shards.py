"""Training data cached across the cluster as numpy blocks, for iterative models that make many passes over it.

This is the library's only use of RDDs. They suit workloads with hundreds of passes that carry per-row state from one to
the next, and Spark ML trains its own models the same way. Only model-sized results are ever collected to the driver.
"""

import copy
import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftrightunsigned, xxhash64

from hearthmark.functions.batches import to_matrix
from hearthmark.schemas import NUM_FOLDS
from hearthmark.sources.workspace import get_shared_dir

MAX_SHARD_ROWS = 200_000
MAX_TASK_ROWS = 1_000_000
SUMS_PER_TASK = 32
KEYS_PER_TASK = 10
MAX_KEYS_PER_TASK = 2000
UPDATES_PER_CHECKPOINT = 10

# Single precision halves the cache size and is sufficient for standardised features.
FEATURE_TYPE = np.float32
NEVER_HELD_OUT = -1

Sums = list[np.ndarray]


class Shard(NamedTuple):
    """A random subset of the rows. Fit ``k`` trains on the rows whose ``fold`` is not ``k``.

    ``ticket`` is a hash of the row id, used to make random sampling independent of the sharding.
    """

    number: int
    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray
    ticket: np.ndarray
    state: Any = None


def shard_count(rows: int) -> int:
    """Return the number of shards. Count and size both grow as sqrt(rows) until shards reach ``MAX_SHARD_ROWS``."""
    return max(2, round(math.sqrt(rows) / 30), math.ceil(rows / MAX_SHARD_ROWS))


def repartition_by_id(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition and sort by ``row_id``, so partitions are balanced and identical across runs and task retries."""
    return rows.repartition(num_partitions, "row_id").sortWithinPartitions("row_id")


def _build_shards(
    rows: DataFrame, features: Sequence[str], num_shards: int, num_tasks: int
) -> RDD:
    """Shard the rows as :func:`repartition_by_id` would, placing shard ``n`` in partition ``n % num_tasks``."""
    num_cols = len(features) + 4

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [to_matrix(batch.columns).tobytes()]})

    def to_shards(partition_id: int, blocks: Iterator) -> Iterator[tuple]:
        tables = (np.frombuffer(row.block).reshape(-1, num_cols) for row in blocks)
        rest = np.zeros((0, num_cols))
        for shard_id in range(partition_id, num_shards, num_tasks):
            chunks = [rest]
            while (
                not (chunks[-1][-1:, 0] > shard_id).any()
                and (chunk := next(tables, None)) is not None
            ):
                chunks.append(chunk)
            table = np.concatenate(chunks)
            table, rest = np.split(
                table, [table[:, 0].searchsorted(shard_id, side="right")]
            )
            y, fold, hashes = table[:, 1:4].T
            yield shard_id, table[:, 4:].astype(FEATURE_TYPE), y.copy(), fold.astype(
                np.int8
            ), hashes.astype(np.uint64)

    # Truncate the row hash to the 53 bits that a double can represent exactly.
    columns = [
        "_shard",
        "label",
        "fold",
        shiftrightunsigned(xxhash64("row_id"), 11).alias("ticket"),
        *features,
    ]
    keyed = rows.withColumn("_shard", pmod(F.hash("row_id"), lit(num_shards)))
    partitioned = keyed.repartitionById(
        num_tasks, col("_shard") % num_tasks
    ).sortWithinPartitions("_shard", "row_id")
    blocks = partitioned.select(*columns).mapInArrow(to_bytes, "block BINARY").rdd
    if blocks.getNumPartitions() != num_tasks:
        # Spark optimises away the shuffle when the input is empty.
        blocks = blocks.repartition(num_tasks)
    return blocks.mapPartitionsWithIndex(to_shards)


def _deserialize_shards(blocks: Iterable[tuple]) -> Iterator[Shard]:
    # Workers run the GC after every task. Freezing excludes imported modules, which saves more time than a pass takes.
    if not gc.get_freeze_count():
        gc.freeze()
    return (Shard(*block) for block in blocks)


def _coalesce_blocks(blocks: Iterable[tuple]) -> Iterator[tuple]:
    def concat_shards(shards: list[Shard]) -> tuple:
        return shards[0].number, *map(
            np.concatenate, zip(*(shard[1:-1] for shard in shards))
        )

    pending = []
    for shard in _deserialize_shards(blocks):
        if pending and sum(len(s.y) for s in (*pending, shard)) > MAX_SHARD_ROWS:
            yield concat_shards(pending)
            pending = []
        pending.append(shard)
    yield concat_shards(pending)


def _merge_by_key(
    merge: Callable[[Any, Any], Any], *told: Iterable[tuple[int, Any]]
) -> list[tuple[int, Any]]:
    merged = {}
    for key, value in chain(*told):
        merged[key] = merge(merged[key], value) if key in merged else value
    return list(merged.items())


def _reduce_task(
    function: Callable[[Shard], Any],
    add: Callable[[Any, Any], Any],
    _: int,
    blocks: Iterable,
) -> list:
    return [reduce(add, map(function, _deserialize_shards(blocks)))]


class _BroadcastFunction:
    """Serializes a function with cloudpickle so that a broadcast includes its code. Unpickles as the function itself."""

    def __init__(self, function: Callable):
        self._function = function

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._function),)


class Shards:
    """A cached, sharded dataset on which ``fits`` models are trained in the same passes. Use as a context manager.

    The cache holds plain tuples. A lost block is recomputed deterministically from the last checkpoint.
    Launching a task takes longer than a pass over a shard, so the ``count`` shards are packed into the fewest ``tasks``
    that keep every core busy.
    """

    def __init__(
        self, folded_df: DataFrame, features: Sequence[str], fits: int = NUM_FOLDS
    ):
        get_shared_dir(folded_df.sparkSession)
        stats = (
            folded_df.groupBy("fold")
            .agg(count("*"), F.sum("label"), F.sum(F.pow("label", 2)))
            .collect()
        )
        totals = np.array(
            [
                sum((row[1:] for row in stats if row.fold != fit), np.zeros(3))
                for fit in range(fits)
            ]
        )
        self.features, self.fits = tuple(features), fits
        self.train_rows = totals[:, 0]
        self.held_out_rows = sum(row[1] for row in stats) - self.train_rows
        self.label_mean, mean_square = totals[:, 1:].T / np.maximum(self.train_rows, 1)
        self.label_deviation = np.sqrt(np.maximum(mean_square - self.label_mean**2, 0))
        self.count = shard_count(int(self.train_rows.max()))
        cores = folded_df.sparkSession.sparkContext.defaultParallelism
        self.tasks = min(
            self.count,
            cores * max(1, math.ceil(self.train_rows.max() / MAX_TASK_ROWS / cores)),
        )
        self._blocks = _build_shards(
            folded_df, features, self.count, self.tasks
        ).persist(StorageLevel.MEMORY_AND_DISK)
        # Truncate the lineage; otherwise every task of every pass would carry the full upstream query plan.
        self._blocks.checkpoint()
        self._owned, self._updates, self._reduce_task = (
            [self._blocks],
            0,
            self.shipped(_reduce_task),
        )

    @classmethod
    def for_one_fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        validation: DataFrame | None = None,
    ) -> "Shards":
        """Build shards for a single model, with ``validation`` as its held-out set."""
        columns = ["row_id", "label", *features]
        df = train.select(*columns, lit(NEVER_HELD_OUT).alias("fold"))
        if validation is not None:
            df = df.unionByName(validation.select(*columns, lit(0).alias("fold")))
        return cls(df, features, fits=1)

    def __enter__(self) -> "Shards":
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def branch(self) -> "Shards":
        """Return a copy that shares the cached rows but is updated independently, so successive fits can reuse them."""
        branch = copy.copy(self)
        branch._owned = []
        return branch

    def shipped(self, function: Callable) -> Callable:
        """Broadcast ``function`` once and return a wrapper for it, so that each pass serializes only the arguments.

        Pickling the library's classes and functions takes longer than a pass, so the arguments should be plain data.
        """
        broadcast = self._blocks.context.broadcast(_BroadcastFunction(function))
        return lambda *args: broadcast.value(*args)

    def _reduced(
        self, function: Callable[[Shard], Any], add: Callable[[Any, Any], Any]
    ) -> Any:
        partials = self._blocks.mapPartitionsWithIndex(
            partial(self._reduce_task, function, add)
        )
        depth = math.ceil(math.log(self.tasks, SUMS_PER_TASK))
        result = (
            partials.treeReduce(add, depth)
            if depth > 1
            else reduce(add, partials.collect())
        )
        self._release(keep=1)
        return result

    def total(self, function: Callable[[Shard], Sums]) -> Sums:
        """Sum ``function`` over all shards. For sums that are too large to collect, see :meth:`exchange`."""
        return self._reduced(
            function,
            lambda left, right: [a + b for a, b in zip(left, right, strict=True)],
        )

    def gather(
        self,
        mapper: Callable[[Shard], Iterable[tuple[int, Any]]],
        merge: Callable[[Any, Any], Any],
    ) -> dict:
        """Aggregate by key like :meth:`exchange`, but without a shuffle. The aggregates must fit on the driver."""
        return dict(
            self._reduced(
                lambda shard: list(mapper(shard)), partial(_merge_by_key, merge)
            )
        )

    def exchange(
        self,
        topics: int,
        mapper: Callable[[Shard], Iterable[tuple[int, Any]]],
        merge: Callable[[Any, Any], Any],
        finalize: Callable[[int, Any], Any],
    ) -> dict[int, Any]:
        """Aggregate by key the plain-data (key, value) pairs that ``mapper`` emits for each shard.

        Keys lie in ``range(topics)``. Values are merged on the executors, and only ``finalize`` results are collected.
        """

        def map_partition(task_id: int, blocks: Iterable[tuple]) -> Iterator[tuple]:
            return (
                ((key, task_id), value)
                for shard in _deserialize_shards(blocks)
                for key, value in mapper(shard)
            )

        parallelism = min(
            self._blocks.context.defaultParallelism,
            max(2 * self.count, topics // KEYS_PER_TASK),
        )
        num_reducers = max(parallelism, self.tasks, topics // MAX_KEYS_PER_TASK)
        fan_in = self.tasks
        partials = self._blocks.mapPartitionsWithIndex(map_partition)
        while fan_in > SUMS_PER_TASK:
            fan_in = math.ceil(fan_in / SUMS_PER_TASK)
            rekeyed = partials.map(
                lambda kv: ((kv[0][0], kv[0][1] // SUMS_PER_TASK), kv[1])
            )
            partials = rekeyed.reduceByKey(merge, min(num_reducers, topics * fan_in))
        merged = partials.map(lambda kv: (kv[0][0], kv[1])).reduceByKey(
            merge, min(num_reducers, topics)
        )
        results = merged.map(lambda kv: (kv[0], finalize(*kv))).collectAsMap()
        self._release(keep=1)
        return results

    def pool(self) -> None:
        """Coalesce each partition's shards into full-size ones, for sharding-independent models. Drops shard state."""
        self._blocks = self._blocks.mapPartitions(_coalesce_blocks)

    def update(self, function: Callable[[Shard], Shard]) -> None:
        """Replace every shard with the result of ``function``. Evaluated lazily, during the next pass."""
        self._blocks = self._blocks.map(lambda block: tuple(function(Shard(*block))))
        self._owned.append(self._blocks.persist(StorageLevel.MEMORY_AND_DISK))
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._owned) > keep:
            self._owned.pop(0).unpersist()
