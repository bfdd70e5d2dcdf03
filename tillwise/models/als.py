"""Implicit-feedback matrix factorization by alternating least squares, as a chain of Spark shuffles.

MLlib's ALS optimises a different loss: it scales regularization by each row's interaction count and cannot give a
pair a confidence below 1, which BM25 weights need. It also accepts only 32-bit ids and does not support warm
starts. Here users and items are hash-partitioned into blocks of bounded size, and each half-step is one shuffle of
vectors followed by NumPy solves in the tasks. Training never collects or broadcasts vectors.

Replication of user vectors grows with the number of blocks. When it reduces shuffle volume, users are instead kept
in pools that pre-aggregate the items' normal equations; see `als_pools`.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import approx_count_distinct, broadcast, expr, lit, transform
from pyspark.sql.types import StructType

from tillwise.functions import draws
from tillwise.models import als_blocks, least_squares
from tillwise.models.als_blocks import GRAM, VECTORS, FactorSpec, BlockSolver
from tillwise.models.als_pools import ItemBlocks, UserPools
from tillwise.models.factor_model import FactorModel
from tillwise.runtime.arrays import to_list_column, to_matrix
from tillwise.runtime.frames import union_tables
from tillwise.runtime.joins import fits_broadcast, lookup_join
from tillwise.runtime.scratch import materialize, materialize_and_clean_shuffles
from tillwise.runtime.tasks import (
    by_task,
    map_values_concurrently,
    freeze_gc,
    task_count,
)

DEFAULT_ITERATIONS = 15

# Block size is the pair count times the vector length, which bounds the number of elements a block can receive.
BLOCK_NUMBERS = 64_000_000
MIN_BLOCK_ELEMENTS = 4_000_000
# Maximum number of partial sums per task; with more blocks, tree aggregation is used.
FAN_IN = 128
# Minimum pair count at which pooling is considered, maximum pairs per pool, and pairs per part of a pool.
POOLING_PAIRS = 1_000_000
PAIRS_PER_POOL = 16_000_000
PART_PAIRS = 500_000
# Maximum number of elements a pool may hold for the item catalog.
ELEMENTS_PER_POOL = 48_000_000
ITERATIONS_PER_CHECKPOINT = 5
FOLD_IN_PAIRS = 2_000_000
MIN_FOLD_IN_PAIRS = 30_000
# Approximate number of pairs a fold-in task holds in memory at a time.
FOLD_IN_PART_PAIRS = 200_000

_OPPOSITE_KEY = {"user_id": "item_id", "item_id": "user_id"}


class AlsProblem:
    """Interactions partitioned into blocks for training one or more models at once.

    `interactions` must be unique on `(user_id, item_id)` and contain the weight columns named in `specs`. Each
    model has its own blocks, and all share the shuffles. Vectors are DataFrames `(model, id, factors)`, where
    `model` is an index into `specs`. With `n_trainings` concurrent runs, each uses only its share of the cores,
    since fewer blocks mean less vector replication.
    """

    def __init__(
        self,
        interactions: DataFrame,
        specs: Sequence[FactorSpec],
        double_precision: bool = False,
        n_trainings: int = 1,
    ):
        spark = interactions.sparkSession
        self._specs = tuple(specs)
        self._widest = max(spec.factors for spec in specs)
        self._number = "double" if double_precision else "float"
        self._message = StructType.fromDDL(als_blocks.MESSAGE_SCHEMA)
        self._pairs = materialize(interactions)

        n_pairs = self._pairs.count()
        total_elements = n_pairs * sum(spec.factors for spec in specs)
        n_models = len(specs) * n_trainings
        n_tasks = task_count(spark, total_elements, MIN_BLOCK_ELEMENTS, BLOCK_NUMBERS)
        self._n_blocks = max(
            n_tasks // n_models,
            math.ceil(n_pairs * self._widest / BLOCK_NUMBERS),
            2 // len(specs),
            1,
        )

        total_pools = task_count(
            spark, total_elements, MIN_BLOCK_ELEMENTS, PAIRS_PER_POOL * self._widest
        )
        n_pools = max(total_pools // n_models, math.ceil(n_pairs / PAIRS_PER_POOL), 2)
        pooled_pairs = self._for_pools(n_pairs, n_pools)
        dtype = np.float64 if double_precision else np.float32
        if pooled_pairs is None:
            self._side = BlockSolver(
                self._specs, self._n_blocks, self._n_blocks <= FAN_IN, dtype
            )
            self._tasks = dict.fromkeys(_OPPOSITE_KEY, self._side)
            pack = partial(self._pack, self._with_heavy_flags(n_pairs))
            self._blocks = map_values_concurrently(
                spark, {key: key for key in _OPPOSITE_KEY}, pack
            )
        else:
            self._n_blocks, self._side = n_pools, BlockSolver(
                self._specs, n_pools, True, dtype
            )
            self._tasks = {
                "user_id": UserPools(self._side),
                "item_id": ItemBlocks(self._side),
            }
            self._blocks = {
                "user_id": self._pack_pools(
                    pooled_pairs, math.ceil(n_pairs / (n_pools * PART_PAIRS))
                )
            }

    def random_items(self, seed: int = draws.DEFAULT_SEED) -> DataFrame:
        """Return small random initial item vectors. A model's initial values do not depend on the other models."""
        indices = expr(f"sequence(1, {self._widest})")
        random_vector = transform(
            indices, lambda i: (draws.uniform(seed, "id", i) - 0.5) / 30
        )
        items = (
            self._pairs.selectExpr("item_id as id")
            .distinct()
            .repartition(self._n_tasks, "id")
        )
        items = items.withColumn("draw", random_vector.cast(f"array<{self._number}>"))
        init_exprs = ", ".join(
            f"slice(draw, 1, {spec.factors})" for spec in self._specs
        )
        return items.selectExpr(
            "id", f"posexplode(array({init_exprs})) as (model, factors)"
        )

    def solve_users(self, items: DataFrame) -> DataFrame:
        """Solve for the optimal user vectors given fixed item vectors."""
        return self._finish("user_id", self._announce(items))

    def iterate(self, items: DataFrame, iterations: int) -> DataFrame:
        """Solve for users and then items `iterations` times, and return the item vectors."""
        for completed in range(0, iterations, ITERATIONS_PER_CHECKPOINT):
            messages = self._step("user_id", self._announce(items))
            for _ in range(min(ITERATIONS_PER_CHECKPOINT, iterations - completed) - 1):
                messages = self._step("user_id", self._step("item_id", messages))
            items = materialize_and_clean_shuffles(self._finish("item_id", messages))
        return items

    def models(self, users: DataFrame, items: DataFrame) -> list[FactorModel]:
        """Split the combined vectors into one model per spec."""

        def select_model(vectors: DataFrame, model: int, key: str) -> DataFrame:
            return vectors.filter(f"model = {model}").selectExpr(
                f"id as {key}", "factors"
            )

        model_indices = range(len(self._specs))
        return [
            FactorModel(
                select_model(users, i, "user_id"), select_model(items, i, "item_id")
            )
            for i in model_indices
        ]

    @property
    def _n_tasks(self) -> int:
        return self._n_blocks * len(self._specs)

    def _block_of(self, key: str) -> str:
        return (
            f"int(model * {self._n_blocks} + pmod(xxhash64({key}), {self._n_blocks}))"
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        return by_task(df, "block", self._n_tasks)

    def _with_heavy_flags(self, n_pairs: int) -> DataFrame:
        """Add `heavy_user_id` and `heavy_item_id` to flag hot keys, whose pairs would fill over half a block."""
        max_pairs = BLOCK_NUMBERS // (2 * self._widest)
        flagged = self._pairs
        if n_pairs <= max_pairs:
            return flagged.withColumns(
                {f"heavy_{key}": lit(False) for key in _OPPOSITE_KEY}
            )
        for key in _OPPOSITE_KEY:
            heavy_keys = (
                self._pairs.groupBy(key)
                .count()
                .filter(f"count > {max_pairs}")
                .selectExpr(key, f"true as heavy_{key}")
            )
            flagged = lookup_join(flagged, heavy_keys, key).fillna(
                {f"heavy_{key}": False}
            )
        return materialize(flagged)

    def _pack(self, flagged: DataFrame, key: str) -> GroupedData:
        solver = self._side
        partner_key = _OPPOSITE_KEY[key]
        weight_exprs = ", ".join(f"double({spec.weight})" for spec in self._specs)
        block_pairs = flagged.selectExpr(
            "*", f"posexplode(array({weight_exprs})) as (model, confidence)"
        ).selectExpr(
            f"{self._block_of(key)} as block",
            f"{key} as id",
            f"{partner_key} as partner",
            f"{self._block_of(partner_key)} as partner_block",
            f"heavy_{partner_key} as partner_heavy",
            "confidence as weight",
            f"heavy_{key} and not heavy_{partner_key} as is_lent",
        )
        # For pairs of a heavy key with non-heavy partners, the key's own block only needs the partners' block ids.
        routes = (
            block_pairs.filter("is_lent")
            .select("block", "id", "partner_block", "partner_heavy")
            .distinct()
        )
        rows = (
            block_pairs.filter("not is_lent")
            .drop("is_lent")
            .unionByName(routes, allowMissingColumns=True)
        )
        packed = self._by_block(rows).applyInArrow(
            lambda block: solver.pack(block), als_blocks.BLOCK_SCHEMA
        )
        return self._by_block(materialize(packed))

    def _for_pools(self, n_pairs: int, n_pools: int) -> DataFrame | None:
        """Return the pairs with an array of per-model `heavy` item flags, or None if pooling is not worthwhile."""
        if n_pairs < POOLING_PAIRS:
            return None
        count_exprs = ", ".join(
            f"count_if(abs({spec.weight}) != 1) / {n_pools}" for spec in self._specs
        )
        items = materialize(
            self._pairs.groupBy("item_id").agg(expr(f"array({count_exprs}) as lines"))
        )
        # Per item, a pool exchanges the vector, the right-hand side, and the equation rows or their Gram matrix triangle.
        ranks = list(enumerate(spec.factors for spec in self._specs))
        size_exprs = (
            f"sum(2 + least(lines[{model}], {rank / 2}D)) * {rank + 1}"
            for model, rank in ranks
        )
        n_items, *pool_elements = items.selectExpr("count(*)", *size_exprs).first()
        n_users = self._pairs.select(approx_count_distinct("user_id")).first()[0]
        n_copies = min(n_pairs, n_users * self._n_blocks) + min(
            n_pairs, n_items * self._n_blocks
        )
        reduces_shuffle = n_pools * sum(pool_elements) < n_copies * sum(
            rank for _, rank in ranks
        )
        # With few items the system is rank-deficient, and rounding error in the sums would dominate the regularization.
        if (
            not reduces_shuffle
            or max(pool_elements) > ELEMENTS_PER_POOL
            or n_items < 4 * self._widest
        ):
            return None
        flag_exprs = ", ".join(
            f"lines[{model}] >= {rank / 2}D" for model, rank in ranks
        )
        return lookup_join(
            self._pairs,
            items.selectExpr("item_id", f"array({flag_exprs}) as heavy"),
            "item_id",
        )

    def _pack_pools(self, flagged: DataFrame, parts_per_pool: int) -> GroupedData:
        solver = self._side
        weight_exprs = ", ".join(f"double({spec.weight})" for spec in self._specs)
        n_parts = self._n_blocks * parts_per_pool
        models = range(len(self._specs))

        def pack_part(rows: pa.Table) -> pa.Table:
            part = rows["part"][0].as_py()
            zeros = np.zeros(len(rows), np.int32)
            shared_columns = {
                "id": rows["user_id"],
                "partner": rows["item_id"],
                "partner_block": zeros,
            }
            weights = to_matrix(rows["weights"])
            is_heavy = to_matrix(rows["heavy"], bool)
            packed = []
            for model in models:
                model_columns = {
                    "weight": weights[:, model],
                    "partner_heavy": is_heavy[:, model],
                }
                pool = zeros + model * solver.n_blocks + part % solver.n_blocks
                packed.append(
                    solver.pack(
                        pa.table({"block": pool, **shared_columns, **model_columns})
                    )
                )
            return pa.concat_tables(packed).append_column(
                "part", pa.repeat(rows["part"][0], len(models))
            )

        part_expr = f"int(pmod(xxhash64(user_id), {n_parts})) as part"
        rows = flagged.selectExpr(
            part_expr,
            "user_id",
            "item_id",
            f"array({weight_exprs}) as weights",
            "heavy",
        )
        parts = by_task(rows, "part", n_parts).applyInArrow(
            pack_part, f"{als_blocks.BLOCK_SCHEMA}, part int"
        )
        return self._by_block(materialize(parts))

    def _run(
        self, key: str, task: Callable, inputs: GroupedData, schema: StructType | str
    ) -> DataFrame:
        def run_task(group_key: tuple, *tables: pa.Table) -> pa.Table:
            freeze_gc()
            return task(group_key[0].as_py(), *tables)

        if key not in self._blocks:
            return inputs.applyInArrow(
                lambda group_key, rows: run_task(group_key, rows), schema
            )
        cogrouped = self._blocks[key].cogroup(inputs)
        return cogrouped.applyInArrow(
            lambda group_key, block, rows: run_task(group_key, block, rows), schema
        )

    def _announce(self, items: DataFrame) -> DataFrame:
        items_by_block = self._by_block(
            items.selectExpr(f"{self._block_of('id')} as block", "id", "factors")
        )
        return self._run(
            "item_id", self._tasks["item_id"].announce, items_by_block, self._message
        )

    def _step(self, key: str, messages: DataFrame) -> DataFrame:
        return self._run(
            key, self._tasks[key].step, self._deliver(messages), self._message
        )

    def _finish(self, key: str, messages: DataFrame) -> DataFrame:
        schema = f"model int, id bigint, factors array<{self._number}>, loss double, partner_penalty double"
        return self._run(key, self._tasks[key].finish, self._deliver(messages), schema)

    def _deliver(self, messages: DataFrame) -> GroupedData:
        """Group messages by destination block. With many blocks, tree-aggregate Gram matrices and normal equations."""
        if self._side.direct:
            return self._by_block(messages)
        solver = self._side
        messages = materialize_and_clean_shuffles(messages)
        sums = messages.filter(f"kind != {VECTORS}")
        n_senders = self._n_blocks
        while n_senders > 1:
            n_senders = math.ceil(n_senders / FAN_IN)
            sums = sums.withColumn("sender", expr(f"int(sender div {FAN_IN})"))
            grouped = sums.groupBy("block", "kind", "sender", "ids")
            sums = grouped.applyInArrow(
                lambda partial_sums: solver.add_up(partial_sums), self._message
            )
        destination = expr(
            f"explode(sequence(block, block + if(kind = {GRAM}, {self._n_blocks - 1}, 0)))"
        )
        return self._by_block(
            messages.filter(f"kind = {VECTORS}").unionByName(
                sums.withColumn("block", destination)
            )
        )


def fit(
    interactions: DataFrame,
    spec: FactorSpec = FactorSpec(),
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = draws.DEFAULT_SEED,
    n_trainings: int = 1,
) -> FactorModel:
    """Train a model as one of `n_trainings` concurrent runs. A weight is the confidence that the user wants the item."""
    return next(
        fit_in_stages(interactions, [spec], [iterations], seed, n_trainings=n_trainings)
    )[0]


def fit_models(
    interactions: DataFrame,
    specs: Sequence[FactorSpec],
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = draws.DEFAULT_SEED,
) -> list[FactorModel]:
    """Train several models on the same interactions, sharing the shuffles."""
    return next(fit_in_stages(interactions, specs, [iterations], seed))


def fit_in_stages(
    interactions: DataFrame,
    specs: Sequence[FactorSpec],
    stage_ends: Sequence[int],
    seed: int = draws.DEFAULT_SEED,
    resume_from: tuple[int, Sequence[DataFrame]] | None = None,
    n_trainings: int = 1,
) -> Iterator[list[FactorModel]]:
    """Yield the models of one training run at each of the increasing iteration counts in `stage_ends`.

    Users are solved once more against the final items, so their vectors are exact for the items served. `resume_from`
    takes an iteration count and each model's item vectors at that count; the result matches an uninterrupted run.
    """
    problem = AlsProblem(interactions, specs, n_trainings=n_trainings)
    items, completed = problem.random_items(seed), 0
    if resume_from:
        completed, vectors = resume_from
        items = union_tables(dict(enumerate(vectors)), "model").selectExpr(
            "model", "item_id as id", "factors"
        )
    for stage_end in stage_ends:
        items = problem.iterate(items, stage_end - completed)
        completed = stage_end
        yield problem.models(
            materialize_and_clean_shuffles(problem.solve_users(items)), items
        )


def fold_in(
    interactions: DataFrame, item_vectors: DataFrame, regularization: float = 0.0001
) -> DataFrame:
    """Solve for `(user_id, factors)` in double precision given fixed item vectors, ignoring pairs with unknown items.

    Item vectors whose measured size is small enough are broadcast, leaving a single shuffle by user. Each user's pair
    count is then bounded by the number of vectors. Otherwise the vectors are routed block by block, as in training.
    """
    if not fits_broadcast(item_vectors):
        problem, items = _prepare_warm_start(interactions, item_vectors, regularization)
        return problem.solve_users(items).selectExpr("id as user_id", "factors")

    spark = interactions.sparkSession
    item_table = item_vectors.toArrow().sort_by("item_id")
    broadcast_items = spark.sparkContext.broadcast(
        (item_table["item_id"].to_numpy(), to_matrix(item_table["factors"]))
    )

    def solve(pairs: pa.Table) -> pa.Table:
        item_ids, items = broadcast_items.value
        pairs = pairs.sort_by([("user_id", "ascending"), ("item_id", "ascending")])
        users, user_indices = np.unique(pairs["user_id"], return_inverse=True)
        gram = least_squares.gram_matrix(items) + regularization * np.eye(
            items.shape[1]
        )
        item_indices = np.searchsorted(item_ids, pairs["item_id"])
        vectors, _ = least_squares.solve_rows(
            gram,
            items,
            user_indices,
            item_indices,
            pairs["weight"].to_numpy(),
            len(users),
        )
        return pa.table({"user_id": users, "factors": to_list_column(vectors)})

    matched_pairs = materialize(
        interactions.join(
            broadcast(item_vectors.select("item_id")), "item_id", "left_semi"
        )
    )
    n_pairs = matched_pairs.count()
    n_tasks = task_count(spark, n_pairs, MIN_FOLD_IN_PAIRS, FOLD_IN_PAIRS)
    n_parts = n_tasks * max(math.ceil(n_pairs / (n_tasks * FOLD_IN_PART_PAIRS)), 1)
    bucketed = matched_pairs.selectExpr(
        "user_id",
        "item_id",
        "weight",
        f"int(pmod(xxhash64(user_id), {n_parts})) as part",
    )
    return by_task(bucketed, "part", n_tasks).applyInArrow(
        solve, "user_id bigint, factors array<double>"
    )


def refit(
    interactions: DataFrame,
    item_vectors: DataFrame,
    regularization: float = 0.0001,
    iterations: int = DEFAULT_ITERATIONS,
) -> tuple[FactorModel, list[float]]:
    """Warm-start training from stored item vectors in double precision. Return the model and per-iteration losses."""
    problem, items = _prepare_warm_start(interactions, item_vectors, regularization)
    previous_items, losses = items, []
    for _ in range(iterations):
        previous_items = items
        items = problem.iterate(items, 1)
        losses.append(
            items.selectExpr("zeroifnull(sum(loss) + max(partner_penalty))").first()[0]
        )
    # An item with no interactions has a zero right-hand side, so its optimal vector is zero.
    all_items = item_vectors.selectExpr(
        "item_id as id", "array_repeat(0D, size(factors)) as zero"
    )
    items = all_items.join(items, "id", "left")
    items = items.selectExpr("0 as model", "id", "coalesce(factors, zero) as factors")
    return (
        problem.models(materialize(problem.solve_users(previous_items)), items)[0],
        losses,
    )


def _prepare_warm_start(
    interactions: DataFrame, item_vectors: DataFrame, regularization: float
) -> tuple[AlsProblem, DataFrame]:
    """Return the problem restricted to the stored items' interactions, and their vectors as its initial values."""
    rank = item_vectors.selectExpr("coalesce(max(size(factors)), 1)").first()[0]
    matched_pairs = interactions.join(item_vectors, "item_id", "left_semi")
    problem = AlsProblem(
        matched_pairs, [FactorSpec(rank, regularization)], double_precision=True
    )
    return problem, item_vectors.selectExpr("0 as model", "item_id as id", "factors")
