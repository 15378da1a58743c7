"""Dictionary order, one-hot layout and keyed splits on hand-built rows."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from benchlab.operators import features as fx
from benchlab.operators.prepare import keyed_splits


def test_dictionary_and_one_hot(spark):
    train = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("c", 3.0), ("c", 4.0), (None, 5.0)], "cat string, x double")
    spec = fx.EncodingSpec(("cat", "x"), ("cat",), ("cat",))
    model = fx.encoding_pipeline(spec).fit(train)
    assert fx.dictionaries(model, spec) == {"cat": ["c", "a", "b"]}
    test = spark.createDataFrame([("c", 0.0), ("b", 0.0), ("zzz", 0.0), (None, 0.0)], "cat string, x double")
    got = [r["v"] for r in model.transform(test).select(vector_to_array("features").alias("v")).collect()]
    assert got == [[1.0, 0.0, 0.0, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0, 0.0], [0.0, 0.0, 0.0, 1.0, 0.0],
                   [0.0, 0.0, 0.0, 1.0, 0.0]]
    assert fx.slot_layout(spec, fx.dictionaries(model, spec))[3] == (3, "cat", fx.UNSEEN)


def test_empty_string_and_numeric_categories(spark):
    train = spark.createDataFrame([("", 0), ("", 1), ("x", 1)], "s string, flag int")
    spec = fx.EncodingSpec(("s", "flag"), ("s", "flag"), ("s",))
    model = fx.encoding_pipeline(spec).fit(train)
    assert fx.dictionaries(model, spec) == {"s": ["", "x"], "flag": ["1", "0"]}


def test_keyed_split_is_a_pure_function_of_seed_and_key(spark):
    ids = spark.range(0, 2000).select(F.col("id").alias("conn_id"))
    a = {(r["conn_id"], r["seed"]): r["split"] for r in keyed_splits(ids, (296, 297)).collect()}
    b = {(r["conn_id"], r["seed"]): r["split"] for r in keyed_splits(ids.repartition(7), (296, 297)).collect()}
    assert a == b and len(a) == 4000
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.65 < share < 0.75
