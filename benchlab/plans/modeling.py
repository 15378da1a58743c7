"""Model-facing jobs on the labelled connections: dictionaries, encoded
vectors, PCA, fitted models, scores and per-seed model details.

All of them share one preparation: the current row per conn_id with a valid
label and no missing continuous feature, checkpointed once to the shared
checkpoint folder so that every fit and split re-reads a compact table
instead of re-running the deduplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlab.functions.splits import split_side
from benchlab.operators import features as fx
from benchlab.operators import models as mx
from benchlab.operators import prepare as prep
from benchlab.operators.ranking import cumulative_below, score_class_counts
from benchlab.plans import capture
from benchlab.plans.capture import load_roles
from benchlab.session import materialize
from benchlab.sources.sidecar import Roles
from benchlab.sources.tables import read_table

SEEDS = prep.DEFAULT_SEEDS
FIRST_SEED = SEEDS[0]
PARALLEL_FITS = 10
# Rows that a task of a fit holds: encoded and binned, each takes several hundred bytes.
FIT_ROWS = 250_000


@dataclass
class Prepared:
    roles: Roles
    spec: fx.EncodingSpec
    base: DataFrame  # conn_id, features..., label (0/1 int), complete flag; checkpointed
    drawn: bool = False  # whether base holds a drawn side per seed, as train_<seed>

    def in_train(self, seed: int) -> Column:
        """Whether a row of ``base`` is on the seed's training side."""
        return F.col(f"train_{seed}") if self.drawn else split_side(seed, "conn_id") == "train"

    def split(self, seed: int) -> tuple[DataFrame, DataFrame]:
        return self.base.where(self.in_train(seed)), self.base.where(~self.in_train(seed))


def prepare(spark: SparkSession, tables_dir: str) -> Prepared:
    """Roles from the sidecar (checked against the table), the one-hot screen over
    the whole capture, and the materialised modelling rows."""
    conn = read_table(spark, tables_dir, "connections")
    roles = load_roles(spark, tables_dir, check_against=conn)
    return prepare_capture(spark, conn, roles)


def labelled_rows(conn: DataFrame, roles: Roles) -> DataFrame:
    """A capture's current rows with a valid label, and whether no continuous feature is missing."""
    elig = prep.eligible_connections(conn.select("conn_id", "received_at", *roles.features, "label"))
    complete = ~prep.any_missing(elig, roles.continuous)
    return elig.select("conn_id", *roles.features, F.col("label_int").alias("label"), complete.alias("complete"))


def prepare_capture(spark: SparkSession, conn: DataFrame, roles: Roles) -> Prepared:
    """The same preparation for any capture DataFrame with conn_id, received_at,
    the sidecar's features and label (for example one read from CSV)."""
    screen = prep.cardinality_screen(conn, list(roles.symbolic) + [roles.label])
    rows = labelled_rows(conn, roles)
    # The one-hot screen and the modelling table are independent scans; run them together.
    encoded_names, base = in_parallel(
        lambda task: task(), [lambda: set(prep.encoded_columns(screen)),
                              lambda: materialize(spark, rows, "modelling-rows")], 2)
    encoded = tuple(c for c in roles.symbolic if c in encoded_names)
    spec = fx.EncodingSpec(roles.features, roles.symbolic, encoded)
    return Prepared(roles, spec, base)


def draw_sides(spark: SparkSession, p: Prepared, seeds, train_share: float = 0.7) -> Prepared:
    """Assign each row a random side per seed, independent of its key and of other rows.

    The draws are written, so that both models and any repeated task see the same sides.
    """
    # Spark adds the partition number to a seed; the factor keeps the seeds' draws apart.
    sides = [(F.rand(seed * 1_000_003) < train_share).alias(f"train_{seed}") for seed in seeds]
    return replace(p, base=materialize(spark, p.base.select("*", *sides), "drawn-sides"), drawn=True)


def fit_partitions(rows: DataFrame) -> int:
    """How many partitions keep a fit's tasks at about FIT_ROWS; ``rows`` are written, so counting them is cheap."""
    return max(1, -(-rows.count() // FIT_ROWS))


def spread(rows: DataFrame, partitions: int) -> DataFrame:
    """Deal rows out by key for a fit. Repetitive captures make small files, whose
    sizes say little about the memory that their encoded rows take."""
    return rows.repartition(partitions, "conn_id") if partitions > 1 else rows


@dataclass
class SeedRun:
    seed: int
    encoder: object
    train: DataFrame
    test: DataFrame
    levels: dict
    partitions: int

    def cached(self):
        """A context in which both encoded sides stay cached."""
        return mx.cached_rows(self.train, self.test, self.partitions)

    def layout(self, spec: fx.EncodingSpec):
        return fx.slot_layout(spec, self.levels)

    def weights(self, model) -> list[float]:
        """A linear model's weights in the order of ``layout``."""
        return model.coefficients.toArray().tolist()


def encode_seed(p: Prepared, seed: int, dictionary_rows: str = "eligible") -> SeedRun:
    """Fit the seed's dictionaries once on its training rows and encode the complete
    rows of both sides. ``dictionary_rows`` is 'eligible' (every labelled
    training row) or 'complete' (only rows that are also encoded)."""
    train, test = p.split(seed)
    fit_rows = train if dictionary_rows == "eligible" else train.where("complete")
    encoder = fx.encoding_pipeline(p.spec).fit(fit_rows)
    keep = ["conn_id", "label", "features"]
    partitions = fit_partitions(p.base)
    return SeedRun(seed, encoder, encoder.transform(spread(train.where("complete"), partitions)).select(*keep),
                   encoder.transform(spread(test.where("complete"), partitions)).select(*keep), fx.dictionaries(encoder, p.spec), partitions)


@dataclass
class SharedRun(SeedRun):
    """A split whose rows are encoded and cached together with those of other seeds.

    The vectors have a slot for every level of the capture. ``places`` tells where
    the slots of the split's own layout lie in them.
    """

    places: list[int] = field(default_factory=list)

    def cached(self):
        return nullcontext()

    def weights(self, model) -> list[float]:
        return model.coefficients.toArray()[self.places].tolist()


def levels_by_seed(rows: DataFrame, symbolic, seeds) -> dict[int, dict[str, list[str]]]:
    """Each seed's levels per column, most frequent first among its training rows, ties by value.

    ``rows`` tell a seed's training side in ``train_<seed>``. One pass serves all seeds.
    """
    if not symbolic:
        return {seed: {} for seed in seeds}
    counts = rows.groupBy(*symbolic).agg(*[F.count_if(f"train_{s}").alias(f"n_{s}") for s in seeds])
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in symbolic])
    found = (counts.select(F.explode(values).alias("v"), *[f"n_{s}" for s in seeds]).where("v.value is not null")
             .groupBy("v").agg(*[F.sum(f"n_{s}").alias(f"n_{s}") for s in seeds]).select("v.*", *[f"n_{s}" for s in seeds]).collect())
    return {s: {c: [v for _, v in sorted((-r[f"n_{s}"], r["value"]) for r in found if r["column"] == c and r[f"n_{s}"])]
                for c in symbolic} for s in seeds}


@contextmanager
def encoded_splits(p: Prepared, seeds) -> Iterator[dict[int, SharedRun]]:
    """Encode the complete rows once for the splits of all ``seeds``, and keep them cached meanwhile.

    A level that a split's training side lacks has an empty slot there, which no model
    uses. Test rows with such a level are encoded as if it were null, like any unseen value.
    """
    spec, rows = p.spec, p.base.where("complete")
    encoder = fx.encoding_pipeline(spec).fit(rows)
    partitions = fit_partitions(p.base)
    shared = encoder.transform(spread(rows, partitions)).select(
        "conn_id", "label", "features", *spec.symbolic, *[p.in_train(s).alias(f"train_{s}") for s in seeds])
    shared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        every, own = fx.dictionaries(encoder, spec), levels_by_seed(shared, spec.symbolic, seeds)
        slots = {(feature, level): slot for slot, feature, level in fx.slot_layout(spec, every)}
        keep = ["conn_id", "label", "features"]

        def run(seed: int) -> SharedRun:
            levels = own[seed]
            unseen = {c: sorted(set(every[c]) - set(levels[c])) for c in spec.symbolic}
            is_unseen = {c: F.coalesce(F.col(c).cast("string").isin(v), F.lit(False)) for c, v in unseen.items() if v}
            test = shared.where(~F.col(f"train_{seed}"))
            if is_unseen:
                any_unseen = reduce(Column.__or__, is_unseen.values())
                blanked = rows.where(any_unseen).where(~p.in_train(seed)).withColumns(
                    {c: F.when(~unknown, F.col(c)) for c, unknown in is_unseen.items()})
                test = test.where(~any_unseen).select(*keep).unionByName(encoder.transform(blanked).select(*keep))
            return SharedRun(seed, encoder, shared.where(f"train_{seed}").select(*keep), test.select(*keep), levels, partitions,
                             [slots[feature, level] for _, feature, level in fx.slot_layout(spec, levels)])

        yield {seed: run(seed) for seed in seeds}
    finally:
        shared.unpersist()


def in_parallel(fn, items, parallel: int = PARALLEL_FITS):
    """Apply ``fn`` to each item from a thread pool, so independent Spark jobs
    (seeds, models, scans) are scheduled at the same time; results keep order."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(items)))) as pool:
        return list(pool.map(fn, items))


# ------------------------------------------------------------------ encodings

def category_dictionaries(spark: SparkSession, tables_dir: str, seed: int = FIRST_SEED) -> DataFrame:
    """Each categorical column's dictionary on the seed's training rows."""
    p = prepare(spark, tables_dir)
    run = encode_seed(p, seed)
    return spark.createDataFrame(fx.dictionary_rows(p.spec, run.levels), fx.DICTIONARY_SCHEMA)


def encoded_slots(spark: SparkSession, tables_dir: str, seed: int = FIRST_SEED) -> DataFrame:
    """Non-zero slots of every row's encoded vector (both sides of the seed's split)."""
    p = prepare(spark, tables_dir)
    run = encode_seed(p, seed)
    return fx.sparse_slots(run.train.unionByName(run.test))


def normalized_slots(spark: SparkSession, tables_dir: str, seed: int = FIRST_SEED) -> DataFrame:
    """Non-zero slots of the encoded vectors scaled to unit Euclidean length."""
    p = prepare(spark, tables_dir)
    run = encode_seed(p, seed)
    both = fx.normalizer().transform(run.train.unionByName(run.test))
    return fx.sparse_slots(both, vector="normalized")


def _fit_pca(p: Prepared, run: SeedRun, k: int = 5):
    return fx.pca(k).fit(run.train)


def principal_components(spark: SparkSession, tables_dir: str, seed: int = FIRST_SEED, k: int = 5) -> DataFrame:
    """Top-k principal directions of the seed's training vectors with their variances."""
    p = prepare(spark, tables_dir)
    run = encode_seed(p, seed)
    with run.cached():
        model = _fit_pca(p, run, k)
        var = run.train.select(Summarizer.variance(F.col("features")).alias("v")).first()["v"].toArray()
    total = float(var.sum())
    pc = model.pc.toArray()
    explained = model.explainedVariance.toArray()
    rows = [(j, i, float(pc[i, j]), float(explained[j] * total)) for j in range(pc.shape[1]) for i in range(pc.shape[0])]
    schema = "component int, slot int, loading double, variance double"
    return spark.createDataFrame(rows, schema)


def projected_rows(spark: SparkSession, tables_dir: str, seed: int = FIRST_SEED, k: int = 5) -> DataFrame:
    """Every encoded row projected onto the k principal directions, without centring."""
    p = prepare(spark, tables_dir)
    run = encode_seed(p, seed)
    with run.cached():
        model = _fit_pca(p, run, k)
    proj = model.transform(run.train.unionByName(run.test))
    return (proj.select("conn_id", F.posexplode(vector_to_array("projected")).alias("component", "value"))
            .select("conn_id", F.col("component").cast("int"), "value"))


# ------------------------------------------------------------------ models

def logistic_weights(spark: SparkSession, tables_dir: str, seed: int = FIRST_SEED) -> DataFrame:
    """Intercept (slot -1) and coefficients of the elastic-net LR on the seed's training rows."""
    p = prepare(spark, tables_dir)
    run = encode_seed(p, seed)
    with run.cached():
        fitted = mx.timed_fit(mx.logistic(), run.train)
    return spark.createDataFrame(mx.coefficient_rows(fitted.model), "slot int, weight double")


TREE_NODE_SCHEMA = T.StructType([
    T.StructField("node_id", T.LongType()), T.StructField("depth", T.IntegerType()),
    T.StructField("slot", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("n_pos", T.LongType()), T.StructField("n_neg", T.LongType()),
    T.StructField("prediction", T.IntegerType())])


def tree_node_table(spark: SparkSession, tables_dir: str, seed: int = FIRST_SEED) -> DataFrame:
    """Nodes of the depth-5 Gini tree on the seed's training rows."""
    p = prepare(spark, tables_dir)
    run = encode_seed(p, seed)
    with run.cached():
        fitted = mx.timed_fit(mx.tree(), run.train)
    return spark.createDataFrame(mx.tree_nodes(spark, fitted.model), TREE_NODE_SCHEMA)


def scored_test_rows(spark: SparkSession, tables_dir: str, seed: int = FIRST_SEED) -> DataFrame:
    """LR and DT scores of the seed's test rows: raw score, probability, class."""
    p = prepare(spark, tables_dir)
    run = encode_seed(p, seed)
    with run.cached():
        lr, dt = in_parallel(lambda est: mx.timed_fit(est, run.train), [mx.logistic(), mx.tree()], 2)
    return (mx.score(lr.model, run.test, ["conn_id"]).select(F.lit("LR").alias("model"), "*")
            .unionByName(mx.score(dt.model, run.test, ["conn_id"]).select(F.lit("DT").alias("model"), "*")))


def named_coefficients(spark: SparkSession, tables_dir: str, seeds=SEEDS) -> DataFrame:
    """Non-zero LR weights per seed, named by feature and category level."""
    p = prepare(spark, tables_dir)

    def one(seed: int):
        run = encode_seed(p, seed)
        with run.cached():
            fitted = mx.timed_fit(mx.logistic(), run.train)
        layout = {s: (f, lv) for s, f, lv in run.layout(p.spec)}
        rows = []
        for slot, w in mx.coefficient_rows(fitted.model):
            if slot == -1:
                rows.append((int(seed), -1, "intercept", None, w))
            elif w != 0.0:
                f, lv = layout[slot]
                rows.append((int(seed), slot, f, lv, w))
        return rows

    rows = [r for rs in in_parallel(one, list(seeds)) for r in rs]
    return spark.createDataFrame(rows, "seed bigint, slot int, feature string, level string, weight double")


def tree_shapes(spark: SparkSession, tables_dir: str, seeds=SEEDS) -> DataFrame:
    """Depth and node count of each seed's tree."""
    p = prepare(spark, tables_dir)

    def one(seed: int):
        run = encode_seed(p, seed)
        with run.cached():
            m = mx.timed_fit(mx.tree(), run.train).model
        return (int(seed), int(m.depth), int(m.numNodes))

    return spark.createDataFrame(in_parallel(one, list(seeds)), "seed bigint, tree_depth int, num_nodes int")


def logistic_training_fit(spark: SparkSession, tables_dir: str, seeds=SEEDS) -> DataFrame:
    """The LR's accuracy and AUC on its own training rows, per seed."""
    p = prepare(spark, tables_dir)

    def one(seed: int):
        run = encode_seed(p, seed)
        with run.cached():
            s = mx.timed_fit(mx.logistic(), run.train).model.summary
            return (int(seed), float(s.accuracy), float(s.areaUnderROC))

    return spark.createDataFrame(in_parallel(one, list(seeds)), "seed bigint, train_accuracy double, train_roc_auc double")


def calibration_bins(spark: SparkSession, tables_dir: str, seeds=SEEDS, parallel: int = 4) -> DataFrame:
    """Predicted against observed attack share of the test rows, in ten probability bins per seed and model."""
    p = prepare(spark, tables_dir)
    tenth = sum((F.col("probability") >= b / 10).cast("int") for b in range(1, 10))

    def one(seed: int) -> list[tuple]:
        run = encode_seed(p, seed)
        rows = []
        with run.cached():
            for name, estimator in (("LR", mx.logistic()), ("DT", mx.tree())):
                scored = mx.score(mx.timed_fit(estimator, run.train).model, run.test, ["label"])
                bins = scored.groupBy(tenth.alias("bin")).agg(
                    F.count("*").alias("n"), F.sum("label").alias("n_attack"), F.avg("probability").alias("mean"))
                rows += [(int(seed), name, r["bin"], r["n"], r["n_attack"], r["mean"], r["n_attack"] / r["n"]) for r in bins.collect()]
        return rows

    return spark.createDataFrame([r for rows in in_parallel(one, list(seeds), parallel) for r in rows],
                                 "seed bigint, model string, bin int, n bigint, n_attack bigint, "
                                 "mean_probability double, attack_share double")


def score_drifts(spark: SparkSession, tables_dir: str, seeds=SEEDS, parallel: int = 4) -> DataFrame:
    """How each seed's LR and DT scores shift from the training capture to the later one.

    ``ks`` is the greatest gap between the shares of rows that score at most s.
    Both captures count in full, labelled or not, but for rows with a missing feature.
    """
    p = prepare(spark, tables_dir)

    def complete(table: str, later: int) -> DataFrame:
        rows = prep.current_connections(read_table(spark, tables_dir, table).select("conn_id", "received_at", *p.roles.features))
        return rows.where(~prep.any_missing(rows, p.roles.continuous)).select("conn_id", F.lit(later).alias("later"), *p.roles.features)

    both = materialize(spark, complete("connections", 0).unionByName(complete("eval_connections", 1)), "both-captures")
    # Spread and encoded once per seed for both models; a long capture can be a single small file.
    both = spread(both, fit_partitions(both))

    def one(seed: int) -> list[tuple]:
        run = encode_seed(p, seed)
        encoded, rows = run.encoder.transform(both).select("later", "features"), []
        with mx.cached_rows(run.train, encoded, run.partitions):
            for name, estimator in (("LR", mx.logistic()), ("DT", mx.tree())):
                scored = mx.score(mx.timed_fit(estimator, run.train).model, encoded, ["later"]).withColumn("model", F.lit(name))
                counts = materialize(spark, score_class_counts(scored, ["model"], "probability", "later"), "score-counts")
                n = counts.agg(F.sum("neg").alias("base"), F.sum("pos").alias("eval"),
                               F.try_divide(F.sum(F.col("probability") * F.col("neg")), F.sum("neg")).alias("mean_base"),
                               F.try_divide(F.sum(F.col("probability") * F.col("pos")), F.sum("pos")).alias("mean_eval")).first()
                if not n["base"] or not n["eval"]:
                    rows.append((int(seed), name, n["base"] or 0, n["eval"] or 0, n["mean_base"], n["mean_eval"], None, None))
                    continue
                below = cumulative_below(counts, ["model"], "probability", ["neg", "pos"])
                gap = F.expr("neg_below + neg") / n["base"] - F.expr("pos_below + pos") / n["eval"]
                rows.append((int(seed), name, n["base"], n["eval"], n["mean_base"], n["mean_eval"],
                             n["mean_eval"] - n["mean_base"], below.agg(F.max(F.abs(gap))).first()[0]))
        return rows

    return spark.createDataFrame([r for rows in in_parallel(one, list(seeds), parallel) for r in rows],
                                 "seed bigint, model string, n_base bigint, n_eval bigint, mean_base double, "
                                 "mean_eval double, shift double, ks double")


# ------------------------------------------------------------------ SQL statements

_SYMBOLIC = ["protocol_type", "service", "flag", "land", "logged_in", "is_host_login", "is_guest_login"]
_TRAIN_296 = f"(SELECT * FROM {capture._ELIGIBLE} e WHERE " + capture._SIDE.replace("s.seed", "296") + " = 'train')"

CATEGORY_DICTIONARIES_SQL = f"""
WITH v AS ({capture._unpivot(_TRAIN_296)}),
c AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT "column", (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1)::INTEGER AS idx, value
      FROM c)
SELECT "column", idx, value FROM r
UNION ALL
SELECT "column", count(*)::INTEGER, NULL FROM c GROUP BY "column"
"""

# Encoded vectors of seed 296's complete rows (both sides), slot by slot: the
# dictionary above, the one-hot screen over the whole capture, and the layout
# continuous -> 1 slot, encoded -> levels + 1 slots, other categorical -> 1 slot.
_FEATURE_ORDER = ", ".join(f"('{c}', {i})" for i, c in enumerate(capture.FEATURES))
ENCODED_SLOTS_SQL = f"""
WITH dict AS ({CATEGORY_DICTIONARIES_SQL}),
screen AS ({capture.CATEGORY_CARDINALITY_SQL}),
feat AS (SELECT * FROM (VALUES {_FEATURE_ORDER}) f(name, pos)),
kinds AS (SELECT f.name, f.pos,
                 CASE WHEN f.name NOT IN ({", ".join(f"'{c}'" for c in _SYMBOLIC)}) THEN 'continuous'
                      WHEN s.encode THEN 'onehot' ELSE 'index' END AS kind,
                 (SELECT count(*) FROM dict d WHERE d."column" = f.name) AS width_cat
          FROM feat f LEFT JOIN screen s ON s."column" = f.name),
widths AS (SELECT *, CASE WHEN kind = 'onehot' THEN width_cat ELSE 1 END AS width FROM kinds),
offs AS (SELECT *, coalesce(sum(width) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                   AS off FROM widths),
rows AS (SELECT e.* FROM {capture._ELIGIBLE} e
         WHERE NOT ({" OR ".join(capture._missing(c) for c in capture._CONTINUOUS)})),
cont AS ({" UNION ALL ".join(f"SELECT conn_id, '{c}' AS name, {c}::DOUBLE AS value FROM rows"
                             for c in capture._CONTINUOUS)}),
cat AS ({capture._unpivot("rows").replace("SELECT '", "SELECT conn_id, '")}),
catidx AS (SELECT c.conn_id, c."column" AS name,
                  coalesce(d.idx, (SELECT max(idx) FROM dict d2 WHERE d2."column" = c."column")) AS idx
           FROM cat c LEFT JOIN dict d ON d."column" = c."column" AND d.value = c.value),
slots AS (SELECT c.conn_id, (o.off)::INTEGER AS slot, c.value FROM cont c JOIN offs o USING (name)
          UNION ALL
          SELECT x.conn_id, (o.off + CASE WHEN o.kind = 'onehot' THEN x.idx ELSE 0 END)::INTEGER,
                 CASE WHEN o.kind = 'onehot' THEN 1.0 ELSE x.idx::DOUBLE END
          FROM catidx x JOIN offs o USING (name))
SELECT conn_id, slot, value FROM slots WHERE value <> 0
"""

NORMALIZED_SLOTS_SQL = f"""
WITH s AS ({ENCODED_SLOTS_SQL})
SELECT conn_id, slot, value / sqrt(sum(value * value) OVER (PARTITION BY conn_id)) AS value FROM s
"""
