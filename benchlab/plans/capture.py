"""Jobs over the raw connection captures: current state, cleaning, validation,
roles, keyed splits and data-quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlab.functions.text import clean_label_text, label_int, norm_category
from benchlab.operators import prepare as prep
from benchlab.operators import profiles as prof
from benchlab.operators.current import current_connections
from benchlab.operators.keyed_table import KeyedTable
from benchlab.session import materialize, scratch_path
from benchlab.sources.sidecar import Roles, check_names, collect_roles, dtype_roles, sidecar_roles
from benchlab.sources.tables import FEATURES, read_table, table_path

SEEDS = prep.DEFAULT_SEEDS


def load_roles(spark: SparkSession, tables_dir: str, check_against: DataFrame | None = None) -> Roles:
    """Parse the sidecar and (optionally) check its names against a table's features."""
    roles = collect_roles(sidecar_roles(read_table(spark, tables_dir, "schema_lines")))
    if check_against is not None:
        capture_cols = ("conn_id", "ts", "received_at", "sensor", "src_host", "dst_host")
        check_names(roles, check_against, skip=capture_cols)
    return roles


def _conn(spark: SparkSession, tables_dir: str, name: str = "connections") -> DataFrame:
    return read_table(spark, tables_dir, name)


def connections_current_state(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the capture into the stored table of current connections and return it.

    One row per conn_id: the latest delivery, and how many distinct deliveries
    it had. ``state_dir`` holds the table from call to call; without it the
    table starts empty.
    """
    table = KeyedTable(spark, state_dir or scratch_path(spark, "connections-state"), ["conn_id"], "received_at",
                       ["ts", "dst_bytes", "label"])
    table.merge(_conn(spark, tables_dir))
    return table.read()


def connection_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's label as an integer class: attack 1, normal 0, else null."""
    return _conn(spark, tables_dir).select("conn_id", "received_at", label_int("label").alias("label_int"))


def complete_connection_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by the given-split cleaning: serror_rate dropped, then rows with any
    null or NaN feature or label dropped."""
    return prep.drop_incomplete(_conn(spark, tables_dir), FEATURES).select("conn_id", "received_at")


def roles_from_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column roles inferred from the stored types (string means categorical)."""
    stored = spark.read.parquet(table_path(tables_dir, "connections"))
    rows = dtype_roles(stored, [c for c in FEATURES + ["label"] if c in stored.columns])
    schema = T.StructType([T.StructField("ordinal", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("kind", T.StringType())])
    return spark.createDataFrame(rows, schema)


def positional_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional names (c0, c1, ...) and label of the stored columns after cleaning."""
    stored = spark.read.parquet(table_path(tables_dir, "connections"))
    kept = [c for c in FEATURES + ["label"] if c in stored.columns and c != "serror_rate"]
    rows = [(i, c, f"c{i}" if c != "label" else "label") for i, c in enumerate(kept)]
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("source", T.StringType()),
                           T.StructField("target", T.StringType())])
    return spark.createDataFrame(rows, schema)


def sidecar_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed sidecar, after checking its names against the connections table."""
    load_roles(spark, tables_dir, check_against=_conn(spark, tables_dir))
    return sidecar_roles(read_table(spark, tables_dir, "schema_lines"))


def category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct counts of the categorical columns and the one-hot decision."""
    roles = load_roles(spark, tables_dir)
    return prep.cardinality_screen(_conn(spark, tables_dir), list(roles.symbolic) + [roles.label])


TEXT_COLUMNS = ["sensor", "src_host", "dst_host", "protocol_type", "service", "flag", "label"]


def approx_text_cardinality(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of the text columns (relative error ~rsd)."""
    conn = _conn(spark, tables_dir)
    one = conn.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in TEXT_COLUMNS])
    stack = ", ".join(f"'{c}', `{c}`" for c in TEXT_COLUMNS)
    return one.selectExpr(f"stack({len(TEXT_COLUMNS)}, {stack}) as (column, approx_distinct)").select(
        "column", F.col("approx_distinct").cast("bigint"))


def validated_rows(spark: SparkSession, tables_dir: str, strict: bool = True) -> DataFrame:
    """Status, reason and integer label of every row, read with the declared schema."""
    conn = read_table(spark, tables_dir, "connections", strict=strict)
    roles = load_roles(spark, tables_dir)
    return prep.validate_connections(conn, roles).select("conn_id", "received_at", "status", "reason", "label_int")


def ingest_connections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict:
    """Validate the capture and write every row once, to ``<out>/rows``.

    The table is partitioned by status: valid rows, and quarantined ones with
    their reason. Row counts per status and reason go to ``<out>/counts``.
    Returns both paths.
    """
    out = out_dir or scratch_path(spark, "ingest")
    conn = read_table(spark, tables_dir, "connections", strict=True)
    checked = prep.validate_connections(conn, load_roles(spark, tables_dir))
    paths = {"rows": f"{out}/rows", "counts": f"{out}/counts"}
    checked.write.mode("errorifexists").partitionBy("status").parquet(paths["rows"])
    written = spark.read.schema(checked.schema).parquet(paths["rows"])
    written.groupBy("status", "reason").agg(F.count("*").alias("n")).write.mode("errorifexists").parquet(paths["counts"])
    return paths


def ingested_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the ingestion and returns the written table's verdict on each row."""
    schema = "conn_id bigint, received_at timestamp, status string, reason string, label_int int"
    return spark.read.schema(schema).parquet(ingest_connections(spark, tables_dir)["rows"]).select(
        "conn_id", "received_at", "status", "reason", "label_int")


def continuous_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, NaN and negative counts and value ranges of the continuous features."""
    roles = load_roles(spark, tables_dir)
    cur = current_connections(_conn(spark, tables_dir).select("conn_id", "received_at", *roles.continuous))
    return prof.feature_profile(cur, roles.continuous)


def conflicting_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical feature vectors seen with both labels: a floor under any model's error."""
    elig = prep.eligible_connections(_conn(spark, tables_dir))
    return prof.conflicting_duplicates(elig, FEATURES)


def unseen_eval_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values of the evaluation capture that the training capture never had."""
    roles = load_roles(spark, tables_dir)
    cols = list(roles.symbolic)
    train = current_connections(_conn(spark, tables_dir).select("conn_id", "received_at", *cols))
    ev = current_connections(_conn(spark, tables_dir, "eval_connections").select("conn_id", "received_at", *cols))
    return prof.category_drift(train, ev, cols)


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per sensor and lateness bucket."""
    return prof.arrival_lateness(_conn(spark, tables_dir)).select(
        "sensor", "bucket", F.col("n").cast("bigint"), "max_lag_s")


def top_destination_hosts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k destination hosts with the most current connections, with attack share.

    The per-host table is written once to the checkpoint folder; the share's denominator is its
    sum, and the top k come from a per-partition top-k merge.
    """
    cur = current_connections(_conn(spark, tables_dir).select("conn_id", "received_at", "dst_host", "label"))
    hosts = cur.groupBy("dst_host").agg(
        F.count("*").alias("n"),
        F.sum(F.when(clean_label_text("label") == "attack", 1).otherwise(0)).cast("bigint").alias("n_attack"))
    hosts = materialize(spark, hosts, "host-counts")
    total = hosts.agg(F.sum("n")).first()[0] or 0
    top = hosts.orderBy(F.col("n").desc(), F.col("dst_host").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("dst_host").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "dst_host", F.col("n").cast("bigint"),
                      "n_attack", (F.col("n") / F.lit(float(total) if total else None)).alias("share"))


def service_attack_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and attack share per protocol and service, training and evaluation captures."""
    cols = ["conn_id", "received_at", "protocol_type", "service", "label"]
    train = prep.eligible_connections(_conn(spark, tables_dir).select(*cols))
    ev = prep.eligible_connections(_conn(spark, tables_dir, "eval_connections").select(*cols))
    both = prof.attack_profile(train, "train").unionByName(prof.attack_profile(ev, "eval"))
    return both.select("capture", "protocol_type", "service", F.col("n").cast("bigint"),
                       F.col("n_attack").cast("bigint"), (F.col("n_attack") / F.col("n")).alias("attack_share"))


def test_errors_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split error rate per run and connection service."""
    pred = (read_table(spark, tables_dir, "predictions")
            .where((F.col("split") == "test") & F.col("prediction").isNotNull())
            .dropDuplicates(["run_id", "conn_id"]))
    cur = current_connections(_conn(spark, tables_dir).select("conn_id", "received_at", "service"))
    j = pred.join(cur.select("conn_id", norm_category("service").alias("service")), "conn_id", "inner")
    g = j.groupBy("run_id", "service").agg(
        F.count("*").alias("n"), F.sum((F.col("prediction") != F.col("label")).cast("int")).alias("n_errors"))
    return g.select("run_id", "service", F.col("n").cast("bigint"), F.col("n_errors").cast("bigint"),
                    (F.col("n_errors") / F.col("n")).alias("error_rate"))


def redelivery_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How re-deliveries change a record's label, which the latest-wins rule adopts.

    For every conn_id delivered at more than one received_at: the cleaned label
    of its first and of its latest delivery ('attack', 'normal' or 'invalid'),
    counted per pair. One keyed aggregate; copies collapse map-side.
    """
    conn = _conn(spark, tables_dir).select("conn_id", "received_at", "label")
    per = conn.groupBy("conn_id").agg(
        F.min_by("label", "received_at").alias("first"), F.max_by("label", "received_at").alias("latest"),
        F.count_distinct("received_at").alias("versions"))

    def cls(c: str):
        t = clean_label_text(c)
        return F.when(t.isin("attack", "normal"), t).otherwise(F.lit("invalid"))

    return (per.where(F.col("versions") > 1)
            .groupBy(cls("first").alias("first_label"), cls("latest").alias("latest_label"))
            .agg(F.count("*").alias("n")))


def _eligible_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.eligible_connections(_conn(spark, tables_dir).select("conn_id", "received_at", "label"))


def keyed_split_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test side of every eligible conn_id for seeds 296 to 305."""
    return prep.keyed_splits(_eligible_ids(spark, tables_dir), SEEDS).select("conn_id", "seed", "split")


def test_side_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many conn_ids fall on the test side for exactly k of the ten seeds."""
    sp = prep.keyed_splits(_eligible_ids(spark, tables_dir), SEEDS)
    per = sp.groupBy("conn_id").agg(F.sum((F.col("split") == "test").cast("int")).alias("k"))
    counts = per.groupBy("k").agg(F.count("*").alias("n_conn"))
    ks = spark.range(0, len(SEEDS) + 1).select(F.col("id").cast("int").alias("k"))
    return ks.join(counts, "k", "left").select("k", F.coalesce("n_conn", F.lit(0)).cast("bigint").alias("n_conn"))


def split_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts and shares per seed and side of the split."""
    elig = _eligible_ids(spark, tables_dir)
    sp = prep.keyed_splits(elig, SEEDS, keep=["label_int"])
    g = sp.groupBy("seed", "split", "label_int").agg(F.count("*").alias("n"))
    w = Window.partitionBy("seed", "split")
    return g.select("seed", "split", "label_int", F.col("n").cast("bigint"),
                    (F.col("n") / F.sum("n").over(w)).alias("share"))


def label_index_by_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which class the frequency-ordered label index makes positive, per seed."""
    elig = _eligible_ids(spark, tables_dir).withColumn("label_text", clean_label_text("label"))
    sp = prep.keyed_splits(elig, SEEDS, keep=["label_text"]).where(F.col("split") == "train")
    g = sp.groupBy("seed").agg(
        F.sum((F.col("label_text") == "attack").cast("int")).cast("bigint").alias("a"),
        F.sum((F.col("label_text") == "normal").cast("int")).cast("bigint").alias("b"))
    # The larger class gets index 0; on a tie the smaller text ('attack') does.
    attack_positive = F.col("a") < F.col("b")
    return g.select("seed",
                    F.when(attack_positive, "attack").otherwise("normal").alias("positive"),
                    F.when(attack_positive, F.col("a")).otherwise(F.col("b")).alias("n_positive"),
                    F.when(attack_positive, F.col("b")).otherwise(F.col("a")).alias("n_negative"))


def encoded_width_by_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width of the encoded vector under each seed's training dictionary."""
    roles = load_roles(spark, tables_dir)
    conn = _conn(spark, tables_dir)
    encoded = prep.encoded_columns(prep.cardinality_screen(conn, list(roles.symbolic) + [roles.label]))
    n_plain = len([c for c in roles.symbolic if c not in encoded])
    elig = prep.eligible_connections(conn.select("conn_id", "received_at", "label", *encoded))
    sp = prep.keyed_splits(elig, SEEDS, keep=encoded).where(F.col("split") == "train")
    vals = sp.select("seed", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in encoded])).alias("cv")) \
        if encoded else sp.select("seed", F.struct(F.lit("").alias("column"), F.lit(None).cast("string")
                                                   .alias("value")).alias("cv"))
    levels = (vals.where(F.col("cv.value").isNotNull()).select("seed", "cv.column", "cv.value").distinct()
              .groupBy("seed").agg(F.count("*").alias("n_levels")))
    seeds = spark.createDataFrame([(int(s),) for s in SEEDS], "seed bigint")
    fixed = len(roles.continuous) + len(encoded) + n_plain
    return seeds.join(levels, "seed", "left").select(
        "seed", F.coalesce("n_levels", F.lit(0)).cast("bigint").alias("n_levels"),
        (F.coalesce("n_levels", F.lit(0)) + F.lit(fixed)).cast("bigint").alias("width"))


def random_split_sides(spark: SparkSession, tables_dir: str, seeds=SEEDS, train_share: float = 0.7) -> DataFrame:
    """Unkeyed seeded random 70/30 split of all rows, one draw per seed.

    Like a seeded randomSplit, a row's side depends on its partition, so the
    draw repeats only on the same input layout. All seeds are drawn in one
    scan: one uniform column per seed, then exploded.
    """
    conn = _conn(spark, tables_dir).select("conn_id", "received_at")
    # Spark adds the partition number to a seed; the factor keeps the seeds' draws apart.
    draws = F.array(*[F.struct(F.lit(int(s)).cast("bigint").alias("seed"),
                               F.when(F.rand(int(s) * 1_000_003) < train_share, "train").otherwise("test").alias("split"))
                      for s in seeds])
    return conn.select("conn_id", "received_at", F.explode(draws).alias("d")).select(
        "d.seed", "conn_id", "received_at", "d.split")


# ------------------------------------------------------------------ SQL statements

_WS = r"'^\s+|\s+$'"
_CLEAN = f"regexp_replace(lower(regexp_replace(label, {_WS}, '', 'g')), '\\.$', '')"
_LABEL_INT = f"CASE {_CLEAN} WHEN 'attack' THEN 1 WHEN 'normal' THEN 0 END"


def _latest(table: str, cols: str = "*") -> str:
    return (f"(SELECT {cols} FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY conn_id ORDER BY received_at DESC) = 1)")


_ELIGIBLE = f"(SELECT *, {_LABEL_INT} AS label_int FROM {_latest('connections')} WHERE {_LABEL_INT} IS NOT NULL)"
_SIDE = ("CASE WHEN ('0x' || substr(md5(s.seed::VARCHAR || ':' || e.conn_id::VARCHAR), 1, 8))::BIGINT"
         " / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END")
_SPLITS = (f"(SELECT e.conn_id, s.seed, {_SIDE} AS split FROM {_ELIGIBLE} e,"
           " (SELECT unnest(range(296, 306))::BIGINT AS seed) s)")

CONNECTIONS_CURRENT_STATE_SQL = f"""
SELECT l.conn_id, l.received_at, l.ts, l.dst_bytes, l.label, v.versions
FROM {_latest('connections')} l
JOIN (SELECT conn_id, count(DISTINCT received_at)::BIGINT AS versions FROM connections GROUP BY conn_id) v
USING (conn_id)
"""

CONNECTION_LABELS_SQL = f"SELECT conn_id, received_at, ({_LABEL_INT})::INTEGER AS label_int FROM connections"

_KEPT = [c for c in FEATURES if c != "serror_rate"]


def _isnan(c: str) -> str:
    # Compared as text: DuckDB's isnan misses NaNs whose sign or payload bits are set.
    return f"(lower({c}::VARCHAR) IN ('nan', '-nan'))"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {_isnan(c)})" if c.endswith("_rate") else f"{c} IS NULL"


COMPLETE_CONNECTION_ROWS_SQL = ("SELECT conn_id, received_at FROM connections WHERE NOT ("
                                + " OR ".join(_missing(c) for c in _KEPT + ["label"]) + ")")

CATEGORY_CARDINALITY_SQL = "WITH t AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT"
    f" AS n_distinct FROM connections"
    for c in ["protocol_type", "service", "flag", "land", "logged_in", "is_host_login", "is_guest_login", "label"]
) + ") SELECT \"column\", n_distinct, n_distinct > 1 AND \"column\" <> 'label' AS encode FROM t"

_CONTINUOUS = [c for c in FEATURES if c not in ("protocol_type", "service", "flag", "land", "logged_in",
                                                "is_host_login", "is_guest_login")]
_LONGS = [c for c in _CONTINUOUS if not c.endswith("_rate")]
_RATES = [c for c in _CONTINUOUS if c.endswith("_rate")]

VALIDATED_ROWS_SQL = f"""
WITH r AS (
  SELECT conn_id, received_at, {_LABEL_INT} AS li,
    CASE WHEN ({_LABEL_INT}) IS NULL THEN 'bad_label'
         WHEN {' OR '.join(_missing(c) for c in _CONTINUOUS)} THEN 'missing_feature'
         WHEN {' OR '.join(f'{c} < 0' for c in _LONGS)} OR {' OR '.join(f'{c} < 0 OR {c} > 1' for c in _RATES)}
           THEN 'bad_value' END AS reason
  FROM connections)
SELECT conn_id, received_at, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason,
       (CASE WHEN reason IS NULL THEN li END)::INTEGER AS label_int
FROM r
"""

CONTINUOUS_FEATURE_PROFILE_SQL = "WITH cur AS " + _latest("connections") + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null,"
    f" count(*) FILTER (WHERE {_isnan(c)})::BIGINT AS n_nan,"
    f" count(*) FILTER (WHERE {c} < 0 AND NOT {_isnan(c)})::BIGINT AS n_negative,"
    f" min({c}::DOUBLE) FILTER (WHERE NOT {_isnan(c)}) AS min,"
    f" max({c}::DOUBLE) FILTER (WHERE NOT {_isnan(c)}) AS max,"
    f" avg({c}::DOUBLE) FILTER (WHERE NOT {_isnan(c)}) AS mean,"
    f" stddev_pop({c}::DOUBLE) FILTER (WHERE NOT {_isnan(c)}) AS std_pop FROM cur"
    for c in _CONTINUOUS)

CONFLICTING_VECTORS_SQL = f"""
WITH v AS (SELECT {', '.join(FEATURES)}, sum(label_int) AS a, sum(1 - label_int) AS b
           FROM {_ELIGIBLE} e GROUP BY ALL)
SELECT sum(a + b)::BIGINT AS n_rows, count(*)::BIGINT AS n_vectors,
       count(*) FILTER (WHERE a > 0 AND b > 0)::BIGINT AS n_conflicting,
       coalesce(sum(a + b) FILTER (WHERE a > 0 AND b > 0), 0)::BIGINT AS n_rows_conflicting,
       coalesce(sum(least(a, b)) FILTER (WHERE a > 0 AND b > 0), 0)::BIGINT AS min_errors
FROM v
"""

_SYM = ["protocol_type", "service", "flag", "land", "logged_in", "is_host_login", "is_guest_login"]


def _unpivot(src: str) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c}::VARCHAR AS value FROM {src}" for c in _SYM)


UNSEEN_EVAL_CATEGORIES_SQL = f"""
WITH tr AS (SELECT DISTINCT "column", value FROM ({_unpivot(_latest('connections'))})),
ev AS (SELECT "column", value, count(*) AS n_eval FROM ({_unpivot(_latest('eval_connections'))}) GROUP BY ALL),
tot AS (SELECT count(*) AS total FROM {_latest('eval_connections')})
SELECT ev."column", ev.value, ev.n_eval::BIGINT AS n_eval, ev.n_eval / tot.total AS share
FROM ev, tot
WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr."column" = ev."column" AND tr.value IS NOT DISTINCT FROM ev.value)
"""

ARRIVAL_LATENESS_SQL = """
WITH l AS (SELECT sensor, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag FROM connections)
SELECT sensor,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag < 60 THEN '<1m' WHEN lag < 3600 THEN '1m-1h'
            WHEN lag < 21600 THEN '1h-6h' WHEN lag < 86400 THEN '6h-24h' ELSE '>=24h' END AS bucket,
       count(*)::BIGINT AS n, max(lag)::DOUBLE AS max_lag_s
FROM l GROUP BY ALL
"""

TOP_DESTINATION_HOSTS_SQL = f"""
WITH h AS (SELECT dst_host, count(*) AS n, sum(CASE WHEN {_CLEAN} = 'attack' THEN 1 ELSE 0 END) AS n_attack
           FROM {_latest('connections')} GROUP BY dst_host),
t AS (SELECT sum(n) AS total FROM h)
SELECT row_number() OVER (ORDER BY n DESC, dst_host)::INTEGER AS rank, dst_host, n::BIGINT AS n,
       n_attack::BIGINT AS n_attack, n / total AS share
FROM h, t ORDER BY n DESC, dst_host LIMIT 20
"""

_NORM = "coalesce(lower(regexp_replace({c}, " + _WS + ", '', 'g')), 'unknown')"

SERVICE_ATTACK_SHARES_SQL = " UNION ALL ".join(
    f"SELECT '{cap}' AS capture, {_NORM.format(c='protocol_type')} AS protocol_type,"
    f" {_NORM.format(c='service')} AS service, count(*)::BIGINT AS n, sum(li)::BIGINT AS n_attack,"
    f" sum(li) / count(*) AS attack_share"
    f" FROM (SELECT *, {_LABEL_INT} AS li FROM {_latest(tab)}) WHERE li IS NOT NULL GROUP BY ALL"
    for cap, tab in [("train", "connections"), ("eval", "eval_connections")])

TEST_ERRORS_BY_SERVICE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM predictions WHERE split = 'test' AND prediction IS NOT NULL)
SELECT p.run_id, {_NORM.format(c='c.service')} AS service, count(*)::BIGINT AS n,
       sum(CASE WHEN p.prediction <> p.label THEN 1 ELSE 0 END)::BIGINT AS n_errors,
       sum(CASE WHEN p.prediction <> p.label THEN 1 ELSE 0 END) / count(*) AS error_rate
FROM p JOIN {_latest('connections')} c ON p.conn_id = c.conn_id
GROUP BY ALL
"""

KEYED_SPLIT_ASSIGNMENTS_SQL = f"SELECT conn_id, seed, split FROM {_SPLITS}"

TEST_SIDE_OVERLAP_SQL = f"""
WITH per AS (SELECT conn_id, count(*) FILTER (WHERE split = 'test') AS k FROM {_SPLITS} GROUP BY conn_id),
c AS (SELECT k, count(*) AS n FROM per GROUP BY k)
SELECT ks.k::INTEGER AS k, coalesce(c.n, 0)::BIGINT AS n_conn
FROM (SELECT unnest(range(0, 11)) AS k) ks LEFT JOIN c ON ks.k = c.k
"""

SPLIT_LABEL_BALANCE_SQL = f"""
WITH j AS (SELECT s.seed, s.split, e.label_int FROM {_SPLITS} s JOIN {_ELIGIBLE} e USING (conn_id)),
g AS (SELECT seed, split, label_int, count(*) AS n FROM j GROUP BY ALL)
SELECT seed, split, label_int::INTEGER AS label_int, n::BIGINT AS n,
       n / sum(n) OVER (PARTITION BY seed, split) AS share FROM g
"""

LABEL_INDEX_BY_SEED_SQL = f"""
WITH j AS (SELECT s.seed, e.label_int FROM {_SPLITS} s JOIN {_ELIGIBLE} e USING (conn_id) WHERE s.split = 'train'),
g AS (SELECT seed, sum(label_int) AS a, sum(1 - label_int) AS b FROM j GROUP BY seed)
SELECT seed, CASE WHEN a < b THEN 'attack' ELSE 'normal' END AS positive,
       (CASE WHEN a < b THEN a ELSE b END)::BIGINT AS n_positive,
       (CASE WHEN a < b THEN b ELSE a END)::BIGINT AS n_negative
FROM g
"""

ENCODED_WIDTH_BY_SEED_SQL = f"""
WITH screen AS ({CATEGORY_CARDINALITY_SQL}),
enc AS (SELECT "column" FROM screen WHERE encode AND "column" <> 'label'),
tr AS (SELECT e.*, s.seed FROM {_ELIGIBLE} e, (SELECT unnest(range(296, 306))::BIGINT AS seed) s
       WHERE {_SIDE} = 'train'),
v AS ({" UNION ALL ".join(f"SELECT seed, '{c}' AS col, {c}::VARCHAR AS value FROM tr" for c in _SYM)}),
lv AS (SELECT seed, count(DISTINCT (col, value)) AS n_levels FROM v
       WHERE value IS NOT NULL AND col IN (SELECT "column" FROM enc) GROUP BY seed)
SELECT seed, n_levels::BIGINT AS n_levels,
       (n_levels + {len(_CONTINUOUS)} + (SELECT count(*) FROM enc)
        + ({len(_SYM)} - (SELECT count(*) FROM enc)))::BIGINT AS width
FROM lv
"""

SIDECAR_COLUMN_ROLES_SQL = r"""
WITH t AS (SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM schema_lines),
f AS (SELECT (row_number() OVER (ORDER BY line_no) - 1)::INTEGER AS ordinal,
             regexp_replace(split_part(text, ':', 1), '^\s+|\s+$', '', 'g') AS name,
             regexp_replace(lower(regexp_replace(substr(text, strpos(text, ':') + 1), '^\s+|\s+$', '', 'g')),
                            '\.$', '') AS kind
      FROM t WHERE text <> '')
SELECT ordinal, name, kind FROM f
UNION ALL
SELECT count(*)::INTEGER, 'label', 'symbolic' FROM f
"""

_CAPTURE_COLS = "('conn_id', 'ts', 'received_at', 'sensor', 'src_host', 'dst_host')"

POSITIONAL_NAMES_SQL = f"""
WITH c AS (SELECT column_name, ordinal_position FROM information_schema.columns
           WHERE table_name = 'connections' AND column_name NOT IN {_CAPTURE_COLS} AND column_name <> 'serror_rate'),
r AS (SELECT (row_number() OVER (ORDER BY ordinal_position) - 1)::INTEGER AS position, column_name AS source FROM c)
SELECT position, source, CASE WHEN source = 'label' THEN 'label' ELSE 'c' || position END AS target FROM r
"""

ROLES_FROM_TYPES_SQL = f"""
WITH c AS (SELECT column_name, data_type, ordinal_position FROM information_schema.columns
           WHERE table_name = 'connections' AND column_name NOT IN {_CAPTURE_COLS})
SELECT (row_number() OVER (ORDER BY ordinal_position) - 1)::INTEGER AS ordinal, column_name AS name,
       CASE WHEN data_type = 'VARCHAR' THEN 'symbolic' ELSE 'continuous' END AS kind
FROM c
"""

_CLS = "CASE WHEN x IN ('attack', 'normal') THEN x ELSE 'invalid' END"

REDELIVERY_LABEL_CHANGES_SQL = f"""
WITH o AS (SELECT conn_id, label,
                  row_number() OVER (PARTITION BY conn_id ORDER BY received_at) AS r_first,
                  row_number() OVER (PARTITION BY conn_id ORDER BY received_at DESC) AS r_last,
                  count(DISTINCT received_at) OVER (PARTITION BY conn_id) AS versions
           FROM connections),
p AS (SELECT conn_id, max(label) FILTER (WHERE r_first = 1) AS first, max(label) FILTER (WHERE r_last = 1) AS latest,
             max(versions) AS versions, bool_or(r_first = 1 AND label IS NULL) AS first_null,
             bool_or(r_last = 1 AND label IS NULL) AS latest_null
      FROM o GROUP BY conn_id),
c AS (SELECT CASE WHEN first_null THEN NULL ELSE {_CLEAN.replace('label', 'first')} END AS f,
             CASE WHEN latest_null THEN NULL ELSE {_CLEAN.replace('label', 'latest')} END AS l
      FROM p WHERE versions > 1)
SELECT {_CLS.replace('x', 'f')} AS first_label, {_CLS.replace('x', 'l')} AS latest_label, count(*)::BIGINT AS n
FROM c GROUP BY ALL
"""
