"""Gradient-boosted trees with squared error loss, where every split is chosen from all training rows.

Spark ML's GBT lacks leaf regularization, bagging temperature and early stopping patience, and cannot share a pass
between fits. Here one Spark job, a *step*, serves all folds of all concurrent trials, as in PLANET (Panda et al., 2009):

1. Each shard sends its statistics for each open node to that node's task: a histogram, or raw rows if there are few.
2. That task splits the node using the merged histogram. If it received only rows, it grows the whole subtree locally.
3. The splits are collected, and the children that can split further become the open nodes of the next step.

While the open nodes are few and large, their histograms are summed and collected without a shuffle. This path uses
histogram subtraction: only the lower-weight sibling is aggregated, and the other is derived from the parent. Only the
bins that a feature uses are sent, packed into one block per fit. Fits that have grown deeper run in a separate job.

Bins are computed once, all sums are exact, and sampling depends only on row IDs. The trees are therefore identical
regardless of how the rows are sharded and whether node statistics are sent as histograms or as rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hearthmark.functions.batches import map_matrix_batches
from hearthmark.models.base import Model, Regressor
from hearthmark.models.forest import MAX_MODEL_ENTRIES, Forest
from hearthmark.models.shards import FEATURE_TYPE, SUMS_PER_TASK, Shard, Shards
from hearthmark.models.tree_growth import (
    BINS,
    GRID,
    Evidence,
    TreeRules,
    bin_thresholds,
    cell_counts,
    evidence_of,
    grow_stumps,
    grow_subtree,
    merge_cell_counts,
    merge_evidence,
    packed_histograms,
    to_bins,
    unpacked_histograms,
)
from hearthmark.schemas import SEED
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.versions import Version

MAX_ROUNDS = 999
EARLY_STOPPING_PATIENCE = 10

# After this many steps, cached residuals are refreshed when a tree ends. Until then, each step applies the newer trees.
STEPS_PER_RESIDUAL_UPDATE = 6

# A step skips the shuffle if it collects at most this many full histograms (40 MB) and nodes average enough rows.
MAX_COLLECTED_HISTOGRAMS = 1024
LEAST_ROWS_PER_COLLECTED_NODE = 10_000

# Shuffling this many rows costs about as much as an extra job, so fewer rows are added to a shuffle that runs anyway.
ROWS_SHUFFLED_PER_JOB = 2_000_000


@dataclass(frozen=True)
class BoostedModel(Model):
    """A tree ensemble that predicts the intercept plus the sum of a row's leaf values."""

    features: tuple[str, ...]
    intercept: float
    forest: Forest

    SCHEMA = "features ARRAY<STRING>, intercept DOUBLE"

    def predict(self, rows: DataFrame) -> DataFrame:
        forest_bc = rows.sparkSession.sparkContext.broadcast(tuple(self.forest))
        leaf_sum = map_matrix_batches(
            lambda x: Forest(*forest_bc.value).total(x.astype(FEATURE_TYPE)),
            self.features,
        )
        return rows.withColumn("prediction", self.intercept + leaf_sum)

    def save(self, version: Version) -> None:
        version.write(
            model=create_small_df(
                version.spark, [(self.features, self.intercept)], self.SCHEMA
            ),
            nodes=version.spark.createDataFrame(self.forest.to_nodes()),
        )

    @classmethod
    def load(cls, version: Version) -> "BoostedModel":
        row = version.read("model", cls.SCHEMA).first()
        return cls(
            tuple(row.features),
            row.intercept,
            Forest.from_nodes(version.read("nodes").toArrow()),
        )


@dataclass(frozen=True)
class BoostingRun:
    """A trial's result: one model of ``rounds`` trees per fit, and each fit's validation error per evaluated round."""

    models: list[BoostedModel]
    rounds: int
    squared_errors: np.ndarray
    absolute_errors: np.ndarray


@dataclass(frozen=True)
class BoostedTrees(Regressor):
    """Gradient boosting estimator. Each tree samples ``row_share`` of the rows and ``column_share`` of the features.

    With a nonzero ``temperature``, each tree also weights every row by an exponential sample raised to that power.
    """

    depth: int = 6
    learning_rate: float = 0.2
    row_share: float = 1.0
    column_share: float = 1.0
    min_leaf_weight: float = 1.0
    min_gain: float = 0.0
    squared_penalty: float = 1.0
    absolute_penalty: float = 0.0
    temperature: float = 0.0
    rounds: int = MAX_ROUNDS
    patience: int = EARLY_STOPPING_PATIENCE
    seed: int = SEED

    @property
    def rules(self) -> TreeRules:
        """The hyperparameters for growing a single tree."""
        return TreeRules(
            self.depth,
            self.min_leaf_weight,
            self.min_gain,
            self.squared_penalty,
            self.absolute_penalty,
        )

    def with_rounds(self, rounds: int) -> "BoostedTrees":
        """Return a copy with the given number of boosting rounds."""
        return replace(self, rounds=rounds)

    def fit(self, train: DataFrame, features: Sequence[str]) -> BoostedModel:
        with Shards.for_one_fit(train, features) as shards:
            return run_boosting([self], shards, stop_early=False)[0].models[0]

    def fit_folds(
        self, folds_df: DataFrame, features: Sequence[str]
    ) -> list[BoostedModel]:
        with Shards(folds_df, features) as shards:
            return run_boosting([self], shards, stop_early=False)[0].models

    def stop_early_on(
        self, train: DataFrame, validation: DataFrame, features: Sequence[str]
    ) -> BoostingRun:
        """Train until the error on ``validation`` has not improved for ``patience`` consecutive rounds."""
        with Shards.for_one_fit(train, features, validation) as shards:
            return run_boosting([self], shards)[0]


class _StepRequest(NamedTuple):
    """The state of one fit that is sent to the shards for one step.

    ``topics`` are the aggregation keys: one for the validation errors, then one per open node. If ``used_bins`` is set
    for the sampled columns, all nodes share a single key and are emitted as packed histograms.
    """

    trial: int
    fold: int
    intercept: float
    newer_trees: Forest
    salts: np.ndarray
    row_share: float
    temperature: float
    columns: np.ndarray
    tree: Forest
    open_nodes: np.ndarray
    topics: Sequence[int] = ()
    used_bins: np.ndarray | None = None

    def plain(self) -> tuple:
        """Convert to plain tuples, so that this library's classes do not have to be serialized with the request."""
        return tuple(
            self._replace(newer_trees=tuple(self.newer_trees), tree=tuple(self.tree))
        )

    def residuals(self, shard: Shard) -> np.ndarray:
        residuals = shard.state.get((self.trial, self.fold), shard.y - self.intercept)
        for leaves in self.newer_trees.leaves(shard.x):
            residuals = residuals - self.newer_trees.value.take(leaves)
        return residuals

    def _drawn(
        self, shard: Shard, residuals: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample this tree's training rows within ``mask``. Return their indices, weighted residuals and weights."""

        def uniform(salt_1: np.uint64, salt_2: np.uint64) -> np.ndarray:
            mixed = shard.ticket.take(rows) * salt_1
            return (((mixed ^ mixed >> 32) * salt_2 >> 12).view(np.int64) + 0.5) / 2**52

        rows = np.flatnonzero(mask & (shard.fold != self.fold))
        if self.row_share < 1:
            rows = rows.compress(uniform(*self.salts[:2]) < self.row_share)
        weights = (
            (-np.log(uniform(*self.salts[2:]))) ** self.temperature
            if self.temperature
            else np.ones(len(rows))
        )
        sums = (
            np.rint(np.array([residuals.take(rows) * weights, weights]) / GRID) * GRID
        )
        has_weight = sums[1] > 0
        return (
            (rows, sums)
            if has_weight.all()
            else (rows[has_weight], sums[:, has_weight])
        )

    def tell(self, shard: Shard) -> Iterator[tuple[int, Evidence]]:
        residuals = self.residuals(shard)
        is_root = len(self.tree.value) == 1
        validation_residuals = (
            residuals.compress(shard.fold == self.fold) if is_root else residuals[:0]
        )
        yield self.topics[0], np.array(
            [np.square(validation_residuals).sum(), np.abs(validation_residuals).sum()]
        )

        num_nodes = len(self.open_nodes)
        node_slots = np.full(
            len(self.tree.value), num_nodes, np.min_scalar_type(num_nodes)
        )
        node_slots[self.open_nodes] = np.arange(num_nodes)
        row_slots = node_slots.take(next(self.tree.leaves(shard.x)))
        rows, sums = self._drawn(shard, residuals, row_slots < num_nodes)
        row_slots = row_slots.take(rows)
        bins = shard.x.T[self.columns]
        if self.used_bins is not None:
            bins = bins.take(rows, axis=1)
            yield self.topics[1], packed_histograms(
                bins, sums, row_slots.astype(np.intp), num_nodes, self.used_bins
            )
            return
        ends = np.bincount(row_slots, minlength=num_nodes).cumsum().tolist()
        order = np.argsort(row_slots, kind="stable")
        bins = bins.take(rows.take(order), axis=1)
        sums = sums.take(order, axis=1)
        for key, (start, end) in zip(self.topics[1:], pairwise([0, *ends])):
            if start < end:
                yield key, evidence_of(
                    bins[:, start:end].copy(), sums[:, start:end].copy()
                )


def _deserialize_requests(orders: Sequence[tuple]) -> Iterator[_StepRequest]:
    for request in map(_StepRequest._make, orders):
        yield request._replace(
            newer_trees=Forest(*request.newer_trees), tree=Forest(*request.tree)
        )


def _compute_shard_stats(
    orders: Sequence[tuple], shard: Shard
) -> Iterator[tuple[int, Evidence]]:
    return (
        keyed_stats
        for request in _deserialize_requests(orders)
        for keyed_stats in request.tell(shard)
    )


def _finalize_stats(
    growers: Sequence[tuple], topic: int, evidence: Evidence
) -> tuple[tuple, bool] | np.ndarray:
    if topic >= len(growers):
        return evidence
    columns, tree_params = growers[topic]
    return tuple(grow_subtree(evidence, columns, TreeRules(*tree_params))), isinstance(
        evidence, list
    )


def _with_residuals(orders: Sequence[tuple], shard: Shard) -> Shard:
    return shard._replace(
        state={
            request[:2]: request.residuals(shard)
            for request in _deserialize_requests(orders)
        }
    )


class _TaskFunctions(NamedTuple):
    """Executor-side functions, shipped once and reused for all steps."""

    tell: Callable
    conclude: Callable
    with_residuals: Callable


@dataclass
class _FitState:
    """Training state of one model. ``errors[i]`` holds the validation error sums after ``i`` trees.

    ``derived`` maps each open node that uses histogram subtraction to its parent's histogram and its sibling.
    """

    trial: int
    fold: int
    settings: BoostedTrees
    shards: Shards
    used_bins: np.ndarray
    keeps_trees: bool
    trees: list[Forest] = field(default_factory=list)
    errors: np.ndarray = field(default_factory=lambda: np.zeros((0, 2)))
    newer_trees: list[Forest] = field(default_factory=list)
    grown: int = 0
    nodes: int = 0

    def __post_init__(self) -> None:
        self._begin_tree()

    def _begin_tree(self) -> None:
        rng = np.random.default_rng([self.settings.seed, self.grown])
        num_features = len(self.shards.features)
        self.columns = np.sort(
            rng.permutation(num_features)[
                : max(1, round(self.settings.column_share * num_features))
            ]
        )
        self.salts = rng.integers(2**64, size=4, dtype=np.uint64) | 1
        self.tree, self.level, self.derived = Forest.leaf(), 0, {}
        self.open_nodes = np.arange(int(self.grown < self.settings.rounds))

    def orders(self) -> _StepRequest:
        model_args = (
            self.trial,
            self.fold,
            self.shards.label_mean[self.fold],
            Forest.joined(self.newer_trees),
        )
        sampling_args = (
            self.salts,
            self.settings.row_share,
            self.settings.temperature,
            self.columns,
        )
        return _StepRequest(*model_args, *sampling_args, self.tree, self.open_nodes)

    def counted_nodes(self) -> np.ndarray:
        return np.array(
            [node for node in self.open_nodes.tolist() if node not in self.derived],
            np.intp,
        )

    def counted_cells(self) -> int:
        """Return the total number of bins in the packed histograms of :meth:`counted_nodes`."""
        return (len(self.open_nodes) - len(self.derived)) * int(
            self.used_bins[self.columns].sum()
        )

    def has_large_nodes(self) -> bool:
        """Return whether the open nodes are large enough to collect histograms instead of shuffling rows.

        At the last level, shuffling rows does not save a pass, so smaller nodes qualify.
        """
        num_nodes = len(self.open_nodes) - (
            len(self.derived) if self.level == self.settings.depth - 1 else 0
        )
        return (
            self.shards.train_rows[self.fold]
            >= max(num_nodes, 1) * LEAST_ROWS_PER_COLLECTED_NODE
        )

    def rules(self) -> TreeRules:
        """Return the tree hyperparameters for the open nodes' subtrees, limited to the remaining depth."""
        return self.settings.rules._replace(depth=self.settings.depth - self.level)

    def split(self, errors: np.ndarray, packed: np.ndarray) -> None:
        """Split the open nodes using the ``packed`` histograms of :meth:`counted_nodes`."""
        unpacked = unpacked_histograms(packed, self.used_bins[self.columns])
        histograms = dict(zip(self.counted_nodes().tolist(), unpacked))
        histograms |= {
            node: parent - histograms[sibling]
            for node, (parent, sibling) in self.derived.items()
        }
        open_hists = [histograms[node] for node in self.open_nodes.tolist()]
        params = self.rules()
        if self.level:
            subtrees = [grow_stumps(open_hists, self.columns, params)]
        else:
            subtrees = [
                (
                    grow_subtree(hist, self.columns, params)
                    if hist.any()
                    else Forest.leaf()
                )
                for hist in open_hists
            ]
        self.advance(errors, Forest.joined(subtrees), [False] * len(open_hists))
        for node, histogram in histograms.items() if self.level else ():
            left, right = self.tree.children[node].tolist()
            weights = histogram[1].reshape(-1, BINS)[
                self.columns.searchsorted(self.tree.feature[node])
            ]
            left_weight = weights[: int(self.tree.threshold[node])].sum()
            if left != right:
                smaller, larger = (
                    (left, right) if 2 * left_weight < weights.sum() else (right, left)
                )
                self.derived[larger] = histogram, smaller

    def advance(
        self, errors: np.ndarray, subtrees: Forest, is_final: Sequence[bool]
    ) -> None:
        """Apply a step's results: the validation error sums, and each open node's subtree and ``is_final`` flag."""
        if self.level == 0:
            self.errors = np.vstack([self.errors, errors])
        if not is_final:
            return
        self.tree, self.derived = (
            self.tree.grafted(self.open_nodes, subtrees, self.level),
            {},
        )
        children = self.tree.children[self.open_nodes[~np.array(is_final)]]
        self.open_nodes, self.level = (
            children[children[:, 0] != children[:, 1]].ravel(),
            self.level + 1,
        )
        if self.level >= self.settings.depth or not len(self.open_nodes):
            self._end_tree(
                self.tree._replace(value=self.settings.learning_rate * self.tree.value)
            )

    def _end_tree(self, tree: Forest) -> None:
        self.newer_trees.append(tree)
        self.grown, self.nodes = self.grown + 1, self.nodes + len(tree.value)
        if self.keeps_trees:
            if self.nodes > MAX_MODEL_ENTRIES:
                raise ValueError(
                    f"The model has outgrown {MAX_MODEL_ENTRIES:,} nodes; lower its depth or its rounds."
                )
            self.trees.append(tree)
        self._begin_tree()

    def model(self, rounds: int, thresholds: np.ndarray) -> BoostedModel:
        forest = Forest.joined(self.trees[:rounds])
        forest = forest._replace(
            threshold=thresholds[forest.feature, forest.threshold.astype(np.intp)]
        )
        return BoostedModel(
            self.shards.features, float(self.shards.label_mean[self.fold]), forest
        )


def _bin_features(shards: Shards) -> np.ndarray:
    """Replace feature values with bin indices and return the bin thresholds, computed over all training rows."""
    num_features = len(shards.features)
    has_folds = shards.fits > 1
    thresholds_by_feature = shards.exchange(
        num_features,
        lambda shard: enumerate(
            map(cell_counts, shard.x[(shard.fold != 0) | has_folds].T)
        ),
        merge_cell_counts,
        lambda _, counts: bin_thresholds(*counts),
    )
    thresholds = np.array(
        [thresholds_by_feature[feature] for feature in range(num_features)]
    )
    shards.pool()
    shards.update(
        lambda shard: shard._replace(x=to_bins(shard.x, thresholds), state={})
    )
    return thresholds


def _used_bins(shards: Shards) -> np.ndarray:
    """Return the number of bins per feature, up to and including the highest non-empty bin."""
    (max_bins,) = shards.gather(
        lambda shard: [(0, shard.x.max(axis=0, initial=0))], np.maximum
    ).values()
    return max_bins.astype(np.intp) + 1


def _run_step(shards: Shards, code: _TaskFunctions, fits: Sequence[_FitState]) -> None:
    """Advance all ``fits`` by one step. Those with large nodes collect histograms up to the limit; the rest shuffle."""
    fits = sorted(
        fits, key=lambda fit: (not fit.has_large_nodes(), fit.counted_cells())
    )
    cells = np.cumsum(
        [fit.counted_cells() for fit in fits if fit.has_large_nodes()]
    ) * min(shards.tasks, SUMS_PER_TASK)
    cutoff = np.count_nonzero(
        cells <= MAX_COLLECTED_HISTOGRAMS * len(shards.features) * BINS
    )
    if (
        cutoff < len(fits)
        and sum(shards.train_rows[fit.fold] for fit in fits[:cutoff])
        < ROWS_SHUFFLED_PER_JOB
    ):
        cutoff = 0
    if cutoff:
        _step_by_histograms(shards, code, fits[:cutoff])
    if cutoff < len(fits):
        _step_by_exchange(shards, code, fits[cutoff:])


def _step_by_histograms(
    shards: Shards, code: _TaskFunctions, fits: Sequence[_FitState]
) -> None:
    requests = []
    for index, fit in enumerate(fits):
        keys = (2 * index, 2 * index + 1)
        used_bins = fit.used_bins[fit.columns]
        requests.append(
            fit.orders()._replace(
                open_nodes=fit.counted_nodes(), topics=keys, used_bins=used_bins
            )
        )
    sums = shards.gather(
        partial(code.tell, [request.plain() for request in requests]), np.add
    )
    for fit, request in zip(fits, requests):
        fit.split(*(sums[key] for key in request.topics))


def _step_by_exchange(
    shards: Shards, code: _TaskFunctions, fits: Sequence[_FitState]
) -> None:
    """Run one step with a shuffle. Nodes get the lowest keys, which distributes them evenly across tasks."""
    specs = []
    requests = []
    num_nodes = sum(len(fit.open_nodes) for fit in fits)
    for error_key, fit in enumerate(fits, num_nodes):
        requests.append(
            fit.orders()._replace(
                topics=[error_key, *range(len(specs), len(specs) + len(fit.open_nodes))]
            )
        )
        specs += [(fit.columns, tuple(fit.rules()))] * len(fit.open_nodes)
    emit = partial(code.tell, [request.plain() for request in requests])
    finalize = partial(code.conclude, specs)
    results = shards.exchange(num_nodes + len(fits), emit, merge_evidence, finalize)
    empty_node = (Forest.leaf(), True)
    for fit, request in zip(fits, requests):
        node_results = [results.get(key, empty_node) for key in request.topics[1:]]
        subtrees = Forest.joined([Forest(*subtree) for subtree, _ in node_results])
        fit.advance(
            results[request.topics[0]],
            subtrees,
            [is_final for _, is_final in node_results],
        )


def _update_residuals(
    shards: Shards, code: _TaskFunctions, fits: Sequence[_FitState]
) -> None:
    shards.update(partial(code.with_residuals, [fit.orders().plain() for fit in fits]))
    for fit in fits:
        fit.newer_trees = []


def find_early_stop(errors: Sequence[float], patience: int) -> tuple[int, int]:
    """Return the 1-based round with the lowest error and the number of rounds evaluated before stopping."""
    best = 0
    for index, error in enumerate(errors):
        if error < errors[best]:
            best = index
        if index - best >= patience:
            return best + 1, index + 1
    return best + 1, len(errors)


class BatchedBoosting:
    """Train multiple trials on every fit of ``shards`` in shared passes. Trials can be added while others are active.

    With ``stop_early``, a trial ends when its mean validation RMSE across folds has not improved for ``patience``
    consecutive rounds. Hyperparameter search only needs the errors, so it can disable ``keep_models`` to retain just
    the last few trees.
    """

    def __init__(
        self, shards: Shards, stop_early: bool = True, keep_models: bool = True
    ):
        self._shards = shards
        self._stop_early = stop_early
        self._keep_models = keep_models
        self._thresholds = _bin_features(shards)
        self._steps = 0
        self._used_bins = _used_bins(shards)
        self._code = _TaskFunctions(
            *map(
                shards.shipped, (_compute_shard_stats, _finalize_stats, _with_residuals)
            )
        )
        self._trials: list[list[_FitState]] = []
        self._going: list[list[_FitState]] = []

    def add(self, trials: Sequence[BoostedTrees]) -> None:
        """Add trials, which start training at the next step."""
        for settings in trials:
            trial, folds = len(self._trials), range(self._shards.fits)
            shared_args = self._shards, self._used_bins, self._keep_models
            self._trials.append(
                [_FitState(trial, fold, settings, *shared_args) for fold in folds]
            )
            self._going.append(self._trials[-1])

    def run(self, rounds: float = math.inf) -> list[BoostingRun]:
        """Train until every trial has ended or evaluated ``rounds`` trees, and return each trial's current result."""
        while any(len(fit.errors) <= rounds for folds in self._going for fit in folds):
            fits = [
                fit
                for folds in self._going
                for fit in folds
                if len(fit.errors) <= fit.settings.rounds
            ]
            if self._steps >= STEPS_PER_RESIDUAL_UPDATE and any(
                fit.level == 0 for fit in fits
            ):
                _update_residuals(self._shards, self._code, fits)
                self._steps = 0
            _run_step(self._shards, self._code, fits)
            self._steps += 1
            self._going = [folds for folds in self._going if not self._has_ended(folds)]
        return [
            self._with_models(folds, self._standing(folds)) for folds in self._trials
        ]

    def _standing(self, folds: Sequence[_FitState]) -> BoostingRun:
        history_length = min(len(fit.errors) for fit in folds)
        error_sums = np.array([fit.errors[:history_length] for fit in folds]).T[:, 1:]
        mse, mae = error_sums / np.maximum(self._shards.held_out_rows, 1)
        best_round = last_round = len(mse)
        if self._stop_early and last_round:
            best_round, last_round = find_early_stop(
                np.sqrt(mse).mean(axis=1).tolist(), folds[0].settings.patience
            )
        return BoostingRun([], best_round, mse[:last_round], mae[:last_round])

    def _has_ended(self, folds: Sequence[_FitState]) -> bool:
        run = self._standing(folds)
        settings = folds[0].settings
        return len(run.squared_errors) >= min(
            settings.rounds, run.rounds + settings.patience
        )

    def _with_models(self, folds: Sequence[_FitState], run: BoostingRun) -> BoostingRun:
        return replace(
            run,
            models=[
                fit.model(run.rounds, self._thresholds)
                for fit in folds
                if self._keep_models
            ],
        )


def run_boosting(
    trials: Sequence[BoostedTrees],
    rows: Shards,
    stop_early: bool = True,
    keep_models: bool = True,
) -> list[BoostingRun]:
    """Run ``trials`` to completion with :class:`BatchedBoosting`, leaving ``rows`` unmodified."""
    with rows.branch() as shards:
        boosting = BatchedBoosting(shards, stop_early, keep_models)
        boosting.add(trials)
        return boosting.run()
