"""Store training data for boosted models as a DataFrame of binned blocks, and run aggregation passes over it.

Each row holds up to about ``BLOCK_ROWS`` orders from one cohort. The DataFrame is materialized once, shared by all
models of the cohort, and rewritten only to cache model scores. Each task computes partial sums over its blocks, which
are merged by tree aggregation so that no task receives more than a few of them. The task holding a model's totals
computes the final result, and only that result is collected to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from orderlake.ml.cells import deserialize_cell, serialize_cell
from orderlake.ml.models import make_binner, build_tree_inputs
from orderlake.ml.preparation import LabelledDataset
from orderlake.operators.joins import union_by_name
from orderlake.session import materialize

Arrays = Sequence[np.ndarray]

# Rows per block, blocks and models per task, and the fan-in of the tree aggregation.
BLOCK_ROWS = 50_000
BLOCKS_PER_TASK = 64
MODELS_PER_TASK = 8
FAN_IN = 16
# With at least this many blocks, the overhead of a task's partial sums is small relative to its compute time.
MIN_BLOCKS_PER_TASK = 12

SCHEMA = "number int, content binary"
BLOCK_COLUMNS = ("number", "content", "shard")


class Block(NamedTuple):
    """A block of orders: a features-by-rows matrix of bin codes, labels, and a stable hash bucket (0-99) per order.

    ``scores`` holds the scores cached for these orders by :meth:`Blocks.with_scores`, keyed by name.
    """

    codes: np.ndarray
    labels: np.ndarray
    lots: np.ndarray
    scores: Mapping[str, np.ndarray] = {}


class Step(Protocol):
    """One model's aggregation in a pass over the cohort with index ``cohort``. Both methods run on executors.

    A step only needs the cached scores stored under its ``name``.
    """

    cohort: int
    name: str | None

    def measure(self, block: Block) -> Arrays:
        """Compute partial sums over the orders in a block."""

    def conclude(self, totals: Arrays) -> Any:
        """Compute the final result from the totals over all blocks, as plain Python values."""


@dataclass(frozen=True)
class Blocks:
    """Materialized blocks, where cohort ``i`` has ``shards[i]`` blocks across ``tasks_per_cohort`` partitions."""

    frame: DataFrame
    shards: Sequence[int]
    tasks_per_cohort: int = 0

    @classmethod
    def pack(
        cls, dataset: LabelledDataset, cohorts: Sequence[str], n_models: int = 1
    ) -> Blocks:
        """Bin all features of each cohort's rows and shard the rows into blocks by a hash of ``order_id``."""
        shards = [
            math.ceil(dataset.preparation(cohort).rows / BLOCK_ROWS)
            for cohort in cohorts
        ]
        blocks_df = union_by_name(
            _pack_cohort(dataset, cohort, i, shards[i])
            for i, cohort in enumerate(cohorts)
        )
        return cls(blocks_df, shards).dealt_for(n_models)

    def dealt_for(self, n_models: int) -> Blocks:
        """Repartition the blocks into the fewest partitions that keep all cores busy with ``n_models`` models.

        Each extra partition adds a set of partial sums per model per pass. Large cohorts still get up to two tasks
        per core to balance the load between cheap and expensive models.
        Cached scores are dropped if the blocks are repartitioned.
        """
        n_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        max_shards = max(self.shards)
        min_tasks = max(
            math.ceil(max_shards / BLOCKS_PER_TASK),
            min(max_shards // MIN_BLOCKS_PER_TASK, 2 * n_cores // n_models),
        )
        candidates = range(
            min_tasks, max(min_tasks, min(max_shards, 2 * n_cores // n_models)) + 1
        )
        n_tasks = min(
            candidates,
            key=lambda n: math.ceil(n_models * n / n_cores) * math.ceil(max_shards / n),
        )
        if n_tasks == self.tasks_per_cohort:
            return self
        partition_id = col("number") * n_tasks + col("shard").cast("int") % n_tasks
        partitioned_df = self.frame.select(*BLOCK_COLUMNS).repartitionById(
            n_tasks * len(self.shards), partition_id
        )
        return Blocks(materialize(partitioned_df), self.shards, n_tasks)

    def with_scores(
        self, scorers: Mapping[str, tuple[int, Callable[[Block], np.ndarray]]]
    ) -> Blocks:
        """Apply each named scorer to its cohort's blocks and materialize them with the scores, without a shuffle."""

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row, block_cohort, block in _iter_blocks(batches):
                cells = (
                    serialize_cell(scorer(block)) if cohort == block_cohort else None
                    for cohort, scorer in scorers.values()
                )
                columns = [
                    *row.select(BLOCK_COLUMNS).columns,
                    *(pa.array([cell], pa.binary()) for cell in cells),
                ]
                yield pa.record_batch(columns, [*BLOCK_COLUMNS, *scorers])

        schema = ", ".join(
            [SCHEMA, "shard bigint", *(f"{name} binary" for name in scorers)]
        )
        return replace(
            self,
            frame=materialize(
                self._keeping(scorers).mapInArrow(score_partition, schema)
            ),
        )

    def has_scores(self, name: str | None) -> bool:
        return name in self.frame.columns

    def _keeping(self, score_names: Iterable[str | None]) -> DataFrame:
        """Select the block columns and any of the named score columns that exist."""
        columns = [*BLOCK_COLUMNS, *filter(self.has_scores, dict.fromkeys(score_names))]
        return (
            self.frame
            if columns == self.frame.columns
            else self.frame.selectExpr(*columns)
        )

    @property
    def spare_cores(self) -> int:
        """The number of tasks that can read each partition of a cohort concurrently."""
        return (
            self.frame.sparkSession.sparkContext.defaultParallelism
            // self.tasks_per_cohort
        )

    def flat_map(
        self, func: Callable[[Block], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows as a DataFrame."""

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, _, block in _iter_blocks(batches):
                yield from func(block)

        return self.frame.mapInArrow(map_partition, schema)

    def run(self, steps: Sequence[Step]) -> list[Any]:
        """Run one aggregation pass and return the final result of each step.

        Steps are assigned round-robin to parallel scans of the blocks, enough to keep tasks small and cores busy.
        """
        steps_by_id = dict(enumerate(steps))
        step_counts = Counter(step.cohort for step in steps)
        max_steps = max(step_counts.values())
        steps_per_task = max(
            MODELS_PER_TASK * self.tasks_per_cohort // max(self.shards), 1
        )
        n_scans = max(
            math.ceil(max_steps / steps_per_task),
            min(max_steps, math.ceil(self.spare_cores / len(step_counts))),
        )
        sorted_steps, n_partials = (
            sorted(steps_by_id.items(), key=lambda item: item[1].cohort),
            self.tasks_per_cohort,
        )
        df = union_by_name(
            self._keeping(step.name for step in scan_steps.values()).mapInArrow(
                _make_partition_aggregator(scan_steps, n_partials == 1), SCHEMA
            )
            for scan_steps in (dict(sorted_steps[i::n_scans]) for i in range(n_scans))
        )
        while n_partials > 1:
            n_partials = math.ceil(n_partials / FAN_IN)
            grouped = df.withColumn(
                "group", pmod(xxhash64("content"), n_partials)
            ).groupBy("number", "group")
            df = grouped.applyInArrow(
                _group_summer(steps_by_id, concludes=n_partials == 1), SCHEMA
            )
        return [deserialize_cell(row.content) for row in sorted(df.collect())]


def _pack_cohort(
    dataset: LabelledDataset, cohort: str, number: int, shards: int
) -> DataFrame:
    preparation = dataset.preparation(cohort)
    binner = make_binner(preparation, dataset.features)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        labels, hash_buckets = (
            shard[name].to_numpy().astype(np.int8) for name in ("label", "lot")
        )
        block = _serialize_batch(
            {number: (binner(shard["inputs"].combine_chunks()), labels, hash_buckets)}
        )
        return pa.Table.from_batches(
            [block.append_column("shard", pa.repeat(key[0], 1))]
        )

    cohort_df = preparation.with_slots(dataset.table.filter(cohort)).select(
        pmod(xxhash64("order_id"), shards).alias("shard"),
        xxhash64("order_id").alias("place"),
        pmod(F.hash("order_id"), 100).alias("lot"),
        "label",
        build_tree_inputs(preparation, dataset.features).alias("inputs"),
    )
    return cohort_df.groupBy("shard").applyInArrow(
        pack_shard, f"{SCHEMA}, shard bigint"
    )


def _make_partition_aggregator(steps: Mapping[int, Step], concludes: bool) -> Callable:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            (model_id, step.measure(block))
            for _, cohort, block in _iter_blocks(batches)
            for model_id, step in steps.items()
            if step.cohort == cohort
        )
        yield _merge_partial_sums(partials, steps, concludes)

    return aggregate_partition


def _group_summer(steps: Mapping[int, Step], concludes: bool) -> Callable:
    def aggregate_group(partials: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _merge_partial_sums(
                    _deserialize_batches(partials.to_batches()), steps, concludes
                )
            ]
        )

    return aggregate_group


def _merge_partial_sums(
    partials: Iterable[tuple[int, Arrays]], steps: Mapping[int, Step], concludes: bool
) -> pa.RecordBatch:
    totals: dict[int, Arrays] = {}
    for model_id, sums in partials:
        totals[model_id] = (
            list(map(np.add, totals[model_id], sums)) if model_id in totals else sums
        )
    return _serialize_batch(
        {model_id: steps[model_id].conclude(sums) for model_id, sums in totals.items()}
        if concludes
        else totals
    )


def _serialize_batch(values_by_id: Mapping[int, Any]) -> pa.RecordBatch:
    contents = pa.array(
        [serialize_cell(content) for content in values_by_id.values()], pa.binary()
    )
    return pa.record_batch(
        {"number": pa.array(list(values_by_id), pa.int32()), "content": contents}
    )


def _deserialize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Any]]:
    for batch in batches:
        for number, content in zip(batch["number"].to_pylist(), batch["content"]):
            yield number, deserialize_cell(content.as_buffer())


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int, Block]]:
    """Yield each stored row with its cohort index and deserialized block."""
    for batch in batches:
        for row_index, (cohort_index, arrays) in enumerate(
            _deserialize_batches([batch])
        ):
            cells = {
                name: batch[name][row_index]
                for name in batch.schema.names
                if name not in BLOCK_COLUMNS
            }
            scores = {
                name: deserialize_cell(cell.as_buffer())
                for name, cell in cells.items()
                if cell.is_valid
            }
            yield batch.slice(row_index, 1), cohort_index, Block(*arrays, scores)
