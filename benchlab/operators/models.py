"""Model fitting and inspection with Spark ML.

Logistic regression: binomial, elastic net (regularisation 0.01, mix 0.5),
standardised features, intercept, at most 100 iterations. The default tolerance
brings every weight, not only the objective, close to the minimiser's; runs that
only need scores and metrics can stop earlier.
Decision tree: Gini, depth 5, 32 bins, one row per leaf, no minimum gain.
Both run their optimisation as distributed aggregations; only coefficients
and tree nodes (at most 2^(depth+1) - 1) reach the Spark driver.
"""

from __future__ import annotations

import os
import threading
import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       LogisticRegression, LogisticRegressionModel)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlab.session import scratch_path

TREE_SEED = 42


def logistic(features: str = "features", label: str = "label", max_iter: int = 100, reg: float = 0.01,
             l1_ratio: float = 0.5, tol: float = 1e-8) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg,
                              elasticNetParam=l1_ratio, standardization=True, fitIntercept=True, tol=tol,
                              family="binomial")


def tree(features: str = "features", label: str = "label", max_depth: int = 5, max_bins: int = 32) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth, maxBins=max_bins,
                                  impurity="gini", minInstancesPerNode=1, minInfoGain=0.0, seed=TREE_SEED)


@dataclass
class Fitted:
    model: object
    fit_seconds: float


class CoreShares:
    """Lets jobs run at the same time as long as their partitions fit into a total.

    One that wants more than the total gets all of it, and runs alone.
    """

    def __init__(self):
        self._used = 0
        self._change = threading.Condition()

    @contextmanager
    def take(self, wanted: int, total: int):
        wanted = max(1, min(wanted, total))
        with self._change:
            self._change.wait_for(lambda: self._used + wanted <= total)
            self._used += wanted
        try:
            yield
        finally:
            with self._change:
                self._used -= wanted
                self._change.notify_all()


_CORES = CoreShares()
_CACHES = CoreShares()
# Partitions per core up to which two fits keep their rows in memory side by side.
SHARED_PARTITIONS = 8


def timed_fit(estimator, data: DataFrame) -> Fitted:
    """Fit once there is room for the data's partitions; the wait doesn't count.

    A fit is a hundred short passes or more, and cores idle while one ends and the next
    is sent out. So two fits that fill the cluster share it, and each one's wall-clock
    time includes what the other takes from it. A fit runs alone if its rows need the
    memory of both.
    """
    partitions, cores = data.rdd.getNumPartitions(), data.sparkSession.sparkContext.defaultParallelism
    with _CORES.take(min(partitions, cores) if partitions <= SHARED_PARTITIONS * cores else 2 * cores, 2 * cores):
        start = time.perf_counter()
        model = estimator.fit(data)
        return Fitted(model, time.perf_counter() - start)


@contextmanager
def cached_rows(train: DataFrame, test: DataFrame, partitions: int):
    """Keep the encoded sides of a split cached, so that no pass of a fit encodes them again.

    Splits are cached at the same time as long as no core has more than two partitions,
    so one can be encoded while another is fitted. Large ones take turns instead of
    pushing each other out of memory.
    """
    with _CACHES.take(partitions, 2 * train.sparkSession.sparkContext.defaultParallelism):
        train.persist(StorageLevel.MEMORY_AND_DISK)
        test.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            train.count()  # fills the cache, which the fits' times then leave out
            yield
        finally:
            train.unpersist()
            test.unpersist()


def score(model, data: DataFrame, keep: list[str]) -> DataFrame:
    """raw (positive-class raw score), probability (of class 1) and prediction."""
    out = model.transform(data)
    return out.select(*keep,
                      vector_to_array("rawPrediction")[1].alias("raw"),
                      vector_to_array("probability")[1].alias("probability"),
                      F.col("prediction").cast("int").alias("prediction"))


def coefficient_rows(model: LogisticRegressionModel) -> list[tuple[int, float]]:
    """(slot, weight) for every slot, with the intercept as slot -1."""
    w = model.coefficients.toArray().tolist()
    return [(-1, float(model.intercept))] + [(i, float(v)) for i, v in enumerate(w)]


def tree_nodes(spark: SparkSession, model: DecisionTreeClassificationModel,
               path: str | None = None) -> list[tuple]:
    """Nodes of a fitted tree in heap numbering (root 0, children 2i+1, 2i+2).

    The model is saved with Spark ML persistence, whose node table is read
    back; categorical splits on 0/1 slots become the threshold 0.5, with
    children swapped when category 1 is the left one. Rows are (node_id,
    depth, slot, threshold, n_pos, n_neg, prediction).
    """
    path = path or scratch_path(spark, "tree")
    model.write().save(path)
    data = [r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(path, "data")).collect()]
    by_id = {r["id"]: r for r in data}
    root = next(r for r in data if not any(r["id"] in (o["leftChild"], o["rightChild"]) for o in data))
    out = []

    def visit(node: dict, heap: int, depth: int) -> None:
        stats = node["impurityStats"] or [0.0, 0.0]
        n_neg = int(round(stats[0])) if len(stats) > 0 else 0
        n_pos = int(round(stats[1])) if len(stats) > 1 else 0
        if node["leftChild"] < 0:
            out.append((heap, depth, None, None, n_pos, n_neg, int(n_pos > n_neg)))
            return
        split = node["split"]
        left, right = by_id[node["leftChild"]], by_id[node["rightChild"]]
        values = split["leftCategoriesOrThreshold"]
        if split["numCategories"] >= 0:
            threshold = 0.5
            if list(values) == [1.0]:
                left, right = right, left
        else:
            threshold = float(values[0])
        out.append((heap, depth, int(split["featureIndex"]), threshold, n_pos, n_neg, int(n_pos > n_neg)))
        visit(left, 2 * heap + 1, depth + 1)
        visit(right, 2 * heap + 2, depth + 1)

    visit(root, 0, 0)
    return sorted(out)
