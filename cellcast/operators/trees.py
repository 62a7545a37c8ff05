"""Regression trees grown on binned features: boosted trees and forests that end as MLlib models.

``BoostedTrees`` and ``Forest`` take the parameters of MLlib's ``GBTRegressor`` and
``RandomForestRegressor`` and return their models. As there, each feature is cut into at most
``maxBins`` bins at quantiles of a sample, and trees grow level by level from sums per node, feature
and bin. Here a task holds its rows as blocks of one-byte bins and adds up a whole block at once, so a
level costs little more than reading the blocks.

Sums are merged per node before the best split is chosen. Where boosted trees have few nodes, rows are
counted in the smaller child of each split only; the other child has what is left of its parent's sums.
Several boosted fits on the same rows grow together, so that each level of a round reads the blocks once
for all of them. Leaves carry their mean and number of rows, but no impurity.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cellcast.session import fresh_subdir

BLOCK_ROWS = 16_384
# Most rows of a partition of blocks; there are fewer where that keeps all task slots busy.
PARTITION_ROWS = 4_000_000
# Rows whose values set the bins; MLlib takes 10,000.
BIN_SAMPLE_ROWS = 20_000
# Cells that a block's rows are counted in at once. Features are counted together as long as their combined bins fit.
COUNT_CELLS = 4_096
# Levels of a tree whose nodes, at most 127, are numbered in one byte.
TOP_LEVELS = 6
# Nodes whose sums travel together.
NODE_GROUP = 32
# Nodes of a level up to which boosted trees have their sums merged without a shuffle. Forests, whose nodes get
# small, don't: there, the rounding of remainders would decide between equally good splits.
MERGED_NODES = 128
# Blocks are bytes already: kept as objects, they needn't be compressed and unpacked for every level.
KEPT = StorageLevel.MEMORY_AND_DISK_DESER
# Rounds after which the remaining errors are computed anew from the binned rows, which keeps lineages short.
ROUNDS_KEPT = 20


class Rules(NamedTuple):
    """How the trees of a fit grow: levels, rows that a node needs, share of the features tried at each split,
    share of the rows drawn for each tree, whether a row can be drawn repeatedly, and the seed of all draws."""

    depth: int
    least: int
    features: float
    rows: float
    repeats: bool
    seed: int


class Tree:
    """A growing tree. Children stand side by side after their parent; a leaf is its own left child. Its name is
    the place of its fit among those that grow together, and its number in that fit. ``parents`` holds the sums
    of the nodes that the open ones come from, if they were merged here."""

    def __init__(self, fit: int, number: int):
        self.name, self.levels, self.open, self.parents = (fit, number), 0, [0], None
        self.feature, self.cut, self.child = [0], [255], [0]
        self.count, self.total, self.square, self.gain = [0.0], [0.0], [0.0], [-1.0]

    def split(self, node: int, feature: int, cut: int, gain: float, left: tuple, right: tuple) -> None:
        self.feature[node], self.cut[node], self.child[node], self.gain[node] = feature, cut, len(self.child), gain
        for count, total in (left, right):
            self.open.append(len(self.child))
            self.feature.append(0)
            self.cut.append(255)
            self.child.append(len(self.child))
            self.count.append(count)
            self.total.append(total)
            self.square.append(0.0)
            self.gain.append(-1.0)

    def top(self, depth: int) -> Tree:
        """The tree as it was when it had grown to this depth. Nodes are numbered level by level."""
        first, last = 0, 1
        for _ in range(depth):
            inner = [c for node, c in enumerate(self.child[first:last], first) if c != node]
            if not inner:
                break
            first, last = last, inner[-1] + 2
        tree = Tree(*self.name)
        tree.levels, tree.open = min(depth, self.levels), []
        tree.child = [c if c < last else node for node, c in enumerate(self.child[:last])]
        for name in ("feature", "cut", "count", "total", "square", "gain"):
            setattr(tree, name, getattr(self, name)[:last])
        return tree

    def values(self) -> np.ndarray:
        return np.array(self.total) / np.maximum(self.count, 1)

    def path(self) -> tuple:
        return np.array(self.feature), np.array(self.cut), np.array(self.child), self.levels

    def smaller(self) -> np.ndarray:
        """Which of the open nodes, that stand in pairs, have fewer rows than their sibling."""
        pairs = np.array([self.count[node] for node in self.open]).reshape(-1, 2)
        right = pairs[:, 1] < pairs[:, 0]
        return np.stack([~right, right], 1).ravel()

    def with_siblings(self, sums: np.ndarray, squares: np.ndarray) -> tuple:
        """Sums of all open nodes from those of the smaller ones."""
        counted, (above, squares_above) = self.smaller(), self.parents
        whole, all_squares = np.empty((*sums.shape[:2], len(counted), sums.shape[3])), np.empty(len(counted))
        whole[:, :, counted], whole[:, :, ~counted] = sums, above - sums
        all_squares[counted], all_squares[~counted] = squares, squares_above - squares
        return whole, all_squares


def places(path: tuple, bins: np.ndarray) -> np.ndarray:
    """The node that each row of a block has reached. The top levels compare whole columns, from the lowest
    nodes up; below them, each row looks up its own node."""
    feature, cut, child, levels = path

    def reached(node: int, below: int):
        left = child[node]
        if left == node or not below:
            return np.uint8(node)
        right = (bins[feature[node]] > np.uint8(cut[node])).view(np.uint8)
        low, high = reached(left, below - 1), reached(left + 1, below - 1)
        return low ^ ((low ^ high) & -right)  # bits of ``high`` where the row goes right; faster than choosing

    rows = np.arange(bins.shape[1])
    node = np.broadcast_to(reached(0, TOP_LEVELS), len(rows)).astype(np.int64)
    if levels > TOP_LEVELS:
        flat, start = bins.ravel(), feature * len(rows)
        for _ in range(levels - TOP_LEVELS):
            node = child[node] + (flat[start[node] + rows] > cut[node])
    return node


def bin_cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Cuts between neighbouring values: all of them if they are few, else those nearest to quantiles."""
    found, counts = np.unique(values, return_counts=True)
    below = np.arange(len(found) - 1)
    if len(found) > bins:
        below = np.unique(np.searchsorted(np.cumsum(counts), np.arange(1, bins) * len(values) / bins))
        below = below[below < len(found) - 1]
    return (found[below] + found[below + 1]) / 2


def _pack(cuts: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def block(parts: list, place: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()], "place": [place],
                                           "bins": [np.concatenate([b for b, _ in parts], axis=1).tobytes()],
                                           "label": [np.concatenate([y for _, y in parts]).tobytes()]})

    parts, rows, made = [], 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        y = batch.column(1).to_numpy(zero_copy_only=False)
        if not np.isfinite(x).all() or np.isnan(y).any():
            raise ValueError("features and labels of training rows must be numbers")
        parts.append((np.stack([np.searchsorted(c, x[:, i]) for i, c in cuts.items()]).astype(np.uint8), y))
        rows += len(y)
        if rows >= BLOCK_ROWS:
            yield block(parts, made)
            parts, rows, made = [], 0, made + 1
    if parts:
        yield block(parts, made)


def _arrays(row: Row) -> tuple:
    label = np.frombuffer(row["label"])
    return (row["task"], row["place"]), np.frombuffer(row["bins"], np.uint8).reshape(-1, len(label)), label


def binned(data: DataFrame, features: str, label: str, bins: int, seed: int) -> tuple[dict, int, RDD]:
    """The cuts of each feature that varies, the number of all features, and the rows as blocks (place,
    bins by varying feature, labels), dealt evenly over the task slots."""
    rows = data.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"))
    total = data.count()
    if not total:
        raise ValueError("there are no training rows")
    share = min(1.0, BIN_SAMPLE_ROWS / total)
    drawn = (rows if share == 1.0 else rows.sample(share, seed)).select("x").toArrow().column("x").combine_chunks()
    if not len(drawn):
        drawn = rows.limit(1).select("x").toArrow().column("x").combine_chunks()
    sample = drawn.flatten().to_numpy(zero_copy_only=False).reshape(len(drawn), -1)
    found = {i: bin_cuts(column, min(bins, 256)) for i, column in enumerate(sample.T)}
    cuts = {i: c for i, c in found.items() if len(c)} or {0: found[0]}
    slots = min(data.sparkSession.sparkContext.defaultParallelism, -(-total // BLOCK_ROWS))
    parts = max(slots, -(-total // PARTITION_ROWS))
    packed = rows.mapInArrow(partial(_pack, cuts), "task long, place long, bins binary, label binary")
    blocks = packed.repartition(parts).sortWithinPartitions("task", "place").rdd.map(_arrays)
    return cuts, sample.shape[1], blocks.persist(KEPT)


@lru_cache
def _poisson(share: float) -> np.ndarray:
    """Poisson counts for 65,536 equally likely draws."""
    chances = np.cumsum([math.exp(-share) * share ** k / math.factorial(k) for k in range(50)])
    return np.searchsorted(chances[:-1], (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)


def _draw(rules: list[Rules], name: tuple[int, int], place: tuple, rows: int) -> np.ndarray | None:
    """How often each row of a block counts in a tree; None if all count once."""
    fit, number = name
    _, _, _, share, repeats, seed = rules[fit]
    if not repeats and share >= 1.0:
        return None
    random = np.random.default_rng((seed, number, *place))
    if repeats:
        return _poisson(share)[random.integers(0, 65_536, rows, np.uint16)].astype(float)
    return (random.random(rows) < share).astype(float)


def together(sizes: list[int], most: int) -> list[list[int]]:
    """Groups of features whose combined bins are at most so many; a feature with more stands alone."""
    groups = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        group = next((g for g in groups if math.prod(sizes[j] for j in g) * sizes[i] <= most), None)
        if group is None:
            groups.append([i])
        else:
            group.append(i)
    return groups


def _level_sums(trees: list, sizes: list[int], draw, scale: float, blocks: Iterator[tuple]) -> Iterator[tuple]:
    """Counts and sums of the labels per wanted node, feature and bin, and sums of their squares per node."""
    sums, plans = {}, {}
    for name, path, nodes in trees:
        slots = np.full(len(path[0]), len(nodes))
        slots[nodes] = np.arange(len(nodes))
        groups = together(sizes, COUNT_CELLS // (len(nodes) + 1))
        plans[name] = slots, [(group, math.prod(sizes[i] for i in group)) for group in groups]
    for place, bins, labels in blocks:
        codes = {}
        for name, path, nodes in trees:
            slots, groups = plans[name]
            slot, label = slots[places(path, bins)], (labels if labels.ndim == 1 else labels[name[0]]) * scale
            if name not in sums:
                sums[name] = [np.zeros((2, len(nodes) * cells)) for _, cells in groups], np.zeros(len(nodes))
            found, squares = sums[name]
            weight = draw(name, place, len(label))
            counted = slot < len(nodes) if weight is None else (slot < len(nodes)) & (weight > 0)
            rows = None if counted.all() else np.flatnonzero(counted)
            if rows is not None:
                slot, label, weight = slot[rows], label[rows], None if weight is None else weight[rows]
            weighted = label if weight is None else label * weight
            squares += np.bincount(slot, weighted * label, len(squares))
            short = slot.astype(np.uint16 if len(nodes) * max(COUNT_CELLS // len(nodes), *sizes) < 65_536 else np.uint32)
            for (group, cells), (counts, totals) in zip(groups, found):
                if tuple(group) not in codes:
                    code = bins[group[0]].astype(np.uint16)
                    for i in group[1:]:
                        code = code * np.uint16(sizes[i]) + bins[i]
                    codes[tuple(group)] = code
                code = codes[tuple(group)] if rows is None else codes[tuple(group)][rows]
                cell = (short * short.dtype.type(cells) + code).astype(np.int64)
                counts += np.bincount(cell, weight, len(counts))
                totals += np.bincount(cell, weighted, len(counts))
    for name, _, nodes in trees:
        if name in sums:
            joint, squares = sums.pop(name)
            found = np.zeros((2, len(sizes), len(nodes), max(sizes)))
            for (group, _), cells in zip(plans[name][1], joint):
                cells = cells.reshape(2, len(nodes), *[sizes[i] for i in group])
                for axis, i in enumerate(group, 2):
                    found[:, i, :, :sizes[i]] = cells.sum(tuple(a for a in range(2, cells.ndim) if a != axis))
            for first in range(0, len(nodes), NODE_GROUP):
                last = min(first + NODE_GROUP, len(nodes))
                yield (name, first), (found[:, :, first:last].copy(), squares[first:last])


def _add(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


def _best_splits(rules: list[Rules], level: int, item: tuple) -> tuple:
    """For each node of a group: rows, sum, sum of squares, and its best split (feature, cut, gain, rows
    and sum on the left), whose gain is 0 if there is none."""
    ((fit, number), first), (sums, squares) = item
    _, least, share, _, _, seed = rules[fit]
    count, total = sums[:, 0].sum(-1)
    left, left_total = np.cumsum(sums, -1)[..., :-1]
    right, right_total = count[:, None] - left, total[:, None] - left_total
    fits = (left >= max(least, 1)) & (right >= max(least, 1))
    if share < 1.0:
        features = len(left)
        random = np.random.default_rng((seed, number, level, first))
        order = np.argsort(random.random((features, len(count))), axis=0).argsort(axis=0)
        fits &= (order < max(1, int(np.ceil(share * features))))[:, :, None]
    gain = np.where(fits, left_total ** 2 / np.maximum(left, 1) + right_total ** 2 / np.maximum(right, 1), -np.inf)
    by_node = gain.transpose(1, 0, 2).reshape(len(count), -1)
    best = by_node.argmax(1)
    node, (feature, cut) = np.arange(len(count)), np.divmod(best, gain.shape[2])
    gained = by_node[node, best] - total ** 2 / np.maximum(count, 1)
    gained = np.where(gained > 1e-12 * squares, gained / np.maximum(count, 1), 0.0)
    return item[0], np.stack([count, total, squares, feature, cut, gained, left[feature, node, cut], left_total[feature, node, cut]], 1)


def _merged(sums: RDD, batch: list[Tree]) -> Iterator[tuple]:
    """Sums of all open nodes of each tree, in groups, added up in the order of the partitions."""
    joint = {}
    for key, part in sums.collect():
        joint[key] = _add(joint[key], part) if key in joint else part
    for t in batch:
        groups = [joint[key] for key in sorted(joint) if key[0] == t.name]
        whole, squares = np.concatenate([g[0] for g in groups], axis=2), np.concatenate([g[1] for g in groups])
        if t.parents:
            whole, squares = t.with_siblings(whole, squares)
        t.parents = whole, squares
        for first in range(0, len(t.open), NODE_GROUP):
            yield (t.name, first), (whole[:, :, first:first + NODE_GROUP], squares[first:first + NODE_GROUP])


def grow(blocks: RDD, sizes: list[int], trees: list[Tree], rules: list[Rules], memory_mb: int, scale: float = 1.0) -> list[Tree]:
    """Grows the trees together, level by level, on features with so many bins and by the rules of their fits.
    As many trees share a pass as the memory for sums allows."""
    most = max(1, memory_mb * 2 ** 20 // (16 * len(sizes) * max(sizes)))
    for level in range(max(rule.depth for rule in rules)):
        waiting = [t for t in trees if t.open and level < rules[t.name[0]].depth]
        while waiting:
            batch = [waiting.pop()]
            while waiting and sum(len(t.open) for t in batch) + len(waiting[-1].open) <= most:
                batch.append(waiting.pop())
            few = sum(len(t.open) for t in batch) <= MERGED_NODES and not rules[0].repeats
            if not few:
                for t in batch:
                    t.parents = None
            task = [(t.name, t.path(), np.array(t.open)[t.smaller()] if t.parents else np.array(t.open)) for t in batch]
            sums = blocks.mapPartitions(partial(_level_sums, task, sizes, partial(_draw, rules), scale))
            choose = partial(_best_splits, rules, level)
            found = list(map(choose, _merged(sums, batch))) if few else sums.reduceByKey(_add).map(choose).collect()
            by_name = {t.name: (t, t.open, []) for t in batch}
            for t in batch:
                t.open, t.levels = [], level + 1
            for (name, first), rows in sorted(found, key=lambda item: item[0]):
                tree, nodes, inner = by_name[name]
                for at, (count, total, square, feature, cut, gain, left, left_total) in enumerate(rows.tolist(), first):
                    node = nodes[at]
                    tree.count[node], tree.total[node], tree.square[node] = count, total, square
                    if gain > 0:
                        inner.append(at)
                        tree.split(node, int(feature), int(cut), gain, (left, left_total), (count - left, total - left_total))
            for t, _, inner in by_name.values():
                if t.parents:
                    t.parents = t.parents[0][:, :, inner], t.parents[1][inner]
    for t in trees:
        t.parents = None
    return trees


def _less(fits: list[list], block: tuple) -> tuple:
    """A block whose labels are lowered, for each fit, by the predictions of its trees (path, values)."""
    place, bins, labels = block
    labels = np.array([labels] * len(fits) if labels.ndim == 1 else labels)
    for label, trees in zip(labels, fits, strict=True):
        for path, values in trees:
            label -= values[places(path, bins)]
    return place, bins, labels


NODE_TYPE = ("struct<id:int,prediction:double,impurity:double,impurityStats:array<double>,rawCount:bigint,gain:double,"
             "leftChild:int,rightChild:int,split:struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>>")


def as_model(estimator, model_class, data: DataFrame, trees: list[Tree], weights: list[float], cuts: dict,
             features: int):
    """An MLlib model of the trees, read from files in MLlib's own format."""
    spark, folder = data.sparkSession, fresh_subdir(data.sparkSession, "trees")

    def about(name: str, uid: str, params: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.regression.{name}", "timestamp": int(time.time() * 1000),
                           "sparkVersion": spark.version, "uid": uid, "paramMap": params, "defaultParamMap": {}, **more})

    params = {p.name: v for p, v in estimator.extractParamMap().items()}
    text = about(model_class.__name__, estimator.uid, params, numFeatures=features, numTrees=len(trees))
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/metadata")
    one = {name: params[name] for name in ("featuresCol", "labelCol", "predictionCol", "maxDepth", "maxBins", "seed")}
    spark.createDataFrame([(i, about("DecisionTreeRegressionModel", f"{estimator.uid}_{i}", one), float(w)) for i, w in enumerate(weights)],
                          "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    names = ("treeID", "id", "prediction", "count", "total", "square", "gain", "child", "feature", "threshold")
    varying = list(cuts)
    rows = [(i, node, value, t.count[node], t.total[node], t.square[node], t.gain[node], t.child[node], varying[t.feature[node]],
             float(cuts[varying[t.feature[node]]][t.cut[node]]) if t.child[node] != node else None)
            for i, t in enumerate(trees) for node, value in enumerate(t.values().tolist())]
    nodes = spark.createDataFrame(pa.table(dict(zip(names, map(list, zip(*rows))))))
    inner = F.col("threshold").isNotNull()
    impurity = F.when(inner, F.greatest(F.lit(0.0), F.col("square") / F.col("count") - F.col("prediction") ** 2)).otherwise(0.0)
    split = F.struct(F.when(inner, F.col("feature")).otherwise(-1), F.when(inner, F.array("threshold")).otherwise(F.array()), F.lit(-1))
    node = F.struct("id", "prediction", impurity, F.array("count", "total", "square"), "count", "gain",
                    F.when(inner, F.col("child")).otherwise(-1), F.when(inner, F.col("child") + 1).otherwise(-1), split)
    nodes.select(F.col("treeID").cast("int").alias("treeID"), node.cast(NODE_TYPE).alias("nodeData")).coalesce(1).write.parquet(f"{folder}/data")
    return model_class.load(folder)


class OnBinnedRows:
    """An estimator that bins its training rows, or takes them as ``binned`` made them for several fits."""

    rows: tuple | None = None

    def bin_rows(self, dataset: DataFrame) -> tuple[dict, int, RDD]:
        return binned(dataset, self.getFeaturesCol(), self.getLabelCol(), self.getMaxBins(), self.getSeed())


class Forest(OnBinnedRows, RandomForestRegressor):
    """Each tree sees every row as often as a Poisson draw says."""

    def _fit(self, dataset: DataFrame) -> RandomForestRegressionModel:
        return self.fit_sizes(dataset, [(self.getNumTrees(), self.getMaxDepth())])[0]

    def fit_sizes(self, dataset: DataFrame, sizes: list[tuple[int, int]]) -> list[RandomForestRegressionModel]:
        """A forest for each number of trees and depth. They are parts of one that has the most of both, since
        trees grow level by level and don't depend on each other."""
        cuts, features, blocks = self.rows or self.bin_rows(dataset)
        try:
            rules = Rules(max(depth for _, depth in sizes), self.getMinInstancesPerNode(), 1.0, self.getSubsamplingRate(),
                          self.getBootstrap(), self.getSeed())
            trees = grow(blocks, [len(c) + 1 for c in cuts.values()], [Tree(0, i) for i in range(max(n for n, _ in sizes))],
                         [rules], self.getMaxMemoryInMB())
        finally:
            if not self.rows:
                blocks.unpersist()
        return [as_model(self.copy({self.numTrees: n, self.maxDepth: depth}), RandomForestRegressionModel, dataset,
                         [tree.top(depth) for tree in trees[:n]], [1.0] * n, cuts, features) for n, depth in sizes]


class BoostedTrees(OnBinnedRows, GBTRegressor):
    """The first tree counts whole; each further one is fitted to twice the remaining errors and counts
    by the step size.

    ``grown`` can hold the trees of earlier fits on the same rows, by their settings. A best split that leaves
    enough rows on both sides is also the best of those that must, so a fit that asks for more rows per node
    starts with the trees of one that asked for fewer, up to the first tree with a smaller node."""

    grown: dict | None = None

    def _settings(self) -> tuple:
        free = ("maxIter", "minInstancesPerNode", "maxMemoryInMB")
        return tuple(sorted((p.name, str(v)) for p, v in self.extractParamMap().items() if p.name not in free))

    def _begun(self) -> list[Tree]:
        """The longest start that earlier fits have in common with this one."""
        least, begun = self.getMinInstancesPerNode(), []
        for asked, trees in (self.grown or {}).get(self._settings(), []):
            if asked <= least:
                same = takewhile(lambda tree: all(n >= least for n in tree.count[1:]), trees[:self.getMaxIter()])
                begun = max(begun, list(same), key=len)
        return begun

    def _rules(self) -> Rules:
        strategy = self.getFeatureSubsetStrategy()
        return Rules(self.getMaxDepth(), self.getMinInstancesPerNode(), 1.0 if strategy == "all" else float(strategy),
                     self.getSubsamplingRate(), False, self.getSeed())

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        cuts, features, blocks = self.rows or self.bin_rows(dataset)
        try:
            trees, = boost([self], cuts, blocks, self._begun())
        finally:
            if not self.rows:
                blocks.unpersist()
        if self.grown is not None:
            self.keep(trees)
        return as_model(self, GBTRegressionModel, dataset, trees, [1.0] + [self.getStepSize()] * (len(trees) - 1), cuts, features)

    def keep(self, trees: list[Tree]) -> None:
        """Leaves the trees to later fits."""
        self.grown.setdefault(self._settings(), []).append((self.getMinInstancesPerNode(), trees))

    @staticmethod
    def grow_ahead(fits: list[BoostedTrees]) -> None:
        """Grows the trees of fits that share their ``rows`` and ``grown`` together, for each of them to take over. Of
        those that differ only in the number of trees, the longest grows."""
        chosen = {}
        for fit in sorted(fits, key=lambda fit: -fit.getMaxIter()):
            chosen.setdefault((fit._settings(), fit.getMinInstancesPerNode()), fit)
        cuts, _, blocks = fits[0].rows
        for fit, trees in zip(chosen.values(), boost(list(chosen.values()), cuts, blocks)):
            fit.keep(trees)


def boost(fits: list[BoostedTrees], cuts: dict, blocks: RDD, begun: list[Tree] = ()) -> list[list[Tree]]:
    """The trees of each fit. All fits add their next tree at the same time, after those that they begin with."""
    sizes, rules = [len(c) + 1 for c in cuts.values()], [fit._rules() for fit in fits]
    trees = [list(begun) for _ in fits]

    def lowered(rows: RDD, first: int) -> RDD:
        """Rows whose labels are lowered by the trees from the first one on."""
        done = [[(tree.path(), tree.values() * (fit.getStepSize() if i else 1.0)) for i, tree in enumerate(own[first:], first)]
                for fit, own in zip(fits, trees)]
        return rows.map(partial(_less, done)).persist(KEPT)

    before, errors = blocks, lowered(blocks, 0) if begun else blocks
    try:
        for i in range(len(begun), max(fit.getMaxIter() for fit in fits)):
            growing = [Tree(place, i) for place, fit in enumerate(fits) if i < fit.getMaxIter()]
            for tree in grow(errors, sizes, growing, rules, min(fit.getMaxMemoryInMB() for fit in fits), 2.0 if i else 1.0):
                trees[tree.name[0]].append(tree)
            if before is not blocks:
                before.unpersist()
            before = errors
            errors = lowered(blocks, 0) if (i + 1) % ROUNDS_KEPT == 0 else lowered(before, i)
    finally:
        for rows in (before, errors):
            if rows is not blocks:
                rows.unpersist()
    return trees
