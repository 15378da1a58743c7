"""Feature encoding with Spark ML stages, fitted on training rows only.

Layout of the encoded vector, in sidecar order: a continuous feature takes
one slot with its value; a categorical column chosen for one-hot encoding
takes one slot per training level (most frequent first, ties by value) plus
one slot for null or unseen values; any other categorical column takes one
slot holding its index. Dictionaries are learned by one multi-column
StringIndexer fit (one aggregate job), and only the dictionaries reach the
Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, Normalizer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNSEEN = "__unseen"


@dataclass(frozen=True)
class EncodingSpec:
    """Which columns are features, which are categorical, which get one-hot."""

    features: tuple[str, ...]
    symbolic: tuple[str, ...]
    encoded: tuple[str, ...]

    def txt(self, c: str) -> str:
        return f"{c}__txt"

    def idx(self, c: str) -> str:
        return f"{c}__idx"

    def vec(self, c: str) -> str:
        return f"{c}__vec"

    def assembled_inputs(self) -> list[str]:
        out = []
        for c in self.features:
            if c in self.encoded:
                out.append(self.vec(c))
            elif c in self.symbolic:
                out.append(self.idx(c))
            else:
                out.append(c)
        return out


# Category values are indexed as '=' + value: ML attribute metadata rejects an
# empty name, and a common prefix keeps both the frequency and the value order.
VALUE_PREFIX = "="


def encoding_pipeline(spec: EncodingSpec, output: str = "features") -> Pipeline:
    """Prefix categories -> StringIndexer (all at once) -> OneHotEncoder -> VectorAssembler."""
    stages = []
    if spec.symbolic:
        texts = ", ".join(f"concat('{VALUE_PREFIX}', CAST(`{c}` AS STRING)) AS `{spec.txt(c)}`" for c in spec.symbolic)
        stages.append(SQLTransformer(statement=f"SELECT *, {texts} FROM __THIS__"))
        stages.append(StringIndexer(inputCols=[spec.txt(c) for c in spec.symbolic],
                                    outputCols=[spec.idx(c) for c in spec.symbolic],
                                    handleInvalid="keep", stringOrderType="frequencyDesc"))
    if spec.encoded:
        stages.append(OneHotEncoder(inputCols=[spec.idx(c) for c in spec.encoded],
                                    outputCols=[spec.vec(c) for c in spec.encoded],
                                    handleInvalid="keep", dropLast=True))
    stages.append(VectorAssembler(inputCols=spec.assembled_inputs(), outputCol=output, handleInvalid="error"))
    return Pipeline(stages=stages)


def dictionaries(model: PipelineModel, spec: EncodingSpec) -> dict[str, list[str]]:
    """Column -> levels in index order, from the fitted indexer."""
    if not spec.symbolic:
        return {}
    indexer = model.stages[1]
    return {c: [v[len(VALUE_PREFIX):] for v in lv] for c, lv in zip(spec.symbolic, indexer.labelsArray)}


def slot_layout(spec: EncodingSpec, levels: dict[str, list[str]]) -> list[tuple[int, str, str | None]]:
    """(slot, feature, level) for every slot of the encoded vector."""
    out: list[tuple[int, str, str | None]] = []
    for c in spec.features:
        if c in spec.encoded:
            for lv in levels[c]:
                out.append((len(out), c, lv))
            out.append((len(out), c, UNSEEN))
        else:
            out.append((len(out), c, None))
    return out


def dictionary_rows(spec: EncodingSpec, levels: dict[str, list[str]]) -> list[tuple[str, int, str | None]]:
    """(column, idx, value) rows, plus the null-or-unseen row of each column."""
    rows = []
    for c in spec.symbolic:
        lv = levels[c]
        rows += [(c, i, v) for i, v in enumerate(lv)]
        rows.append((c, len(lv), None))
    return rows


DICTIONARY_SCHEMA = T.StructType([T.StructField("column", T.StringType()), T.StructField("idx", T.IntegerType()),
                                  T.StructField("value", T.StringType())])


def sparse_slots(df: DataFrame, key: str = "conn_id", vector: str = "features") -> DataFrame:
    """One row per non-zero slot: (key, slot, value)."""
    return (df.select(key, F.posexplode(vector_to_array(vector)).alias("slot", "value"))
            .where(F.col("value") != 0)
            .select(key, F.col("slot").cast("int"), "value"))


def normalizer(input_col: str = "features", output_col: str = "normalized") -> Normalizer:
    """Scales each row to unit Euclidean length; an all-zero row stays zero."""
    return Normalizer(p=2.0, inputCol=input_col, outputCol=output_col)


def pca(k: int = 5, input_col: str = "features", output_col: str = "projected") -> PCA:
    """Top-k principal directions of the (uncentred on projection) feature vectors.

    The covariance is aggregated on the executors; the width x width matrix
    and its eigen-decomposition live on the Spark driver, bounded by the
    vector width, not by the row count.
    """
    return PCA(k=k, inputCol=input_col, outputCol=output_col)


