"""The model input: label, split and a numeric feature vector free of leaks.

Numeric inputs are every numeric column of the feature table except the
label, the label-derived censoring count and audit columns; the service date
enters as days since the epoch.  Categorical inputs are the text columns
(except the id): those with a fixed set of values are indexed and one-hot
encoded, with a slot for unseen values, and open ones (names of models, makers
and depots) are hashed to a fixed number of slots, whatever the number of their
values.  NULL numerics are replaced by train-row means.  The
preparation is an MLlib ``PipelineModel`` fitted on train rows only and saved
with the classifier, so training and scoring encode identically.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.schemas import NON_FEATURE_COLUMNS

LABEL = "failure_within_30d"
FEATURES = "features"


def feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric, categorical) input columns of a feature table."""
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name in NON_FEATURE_COLUMNS:
            continue
        if isinstance(f.dataType, T.StringType):
            categorical.append(f.name)
        elif isinstance(f.dataType, (T.NumericType, T.DateType)):
            numeric.append(f.name)
    return numeric, categorical


def numeric_inputs(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Cast numeric inputs to double (dates as days since the epoch)."""
    cols = {}
    for f in df.schema.fields:
        if f.name in numeric:
            if isinstance(f.dataType, T.DateType):
                cols[f"n_{f.name}"] = F.datediff(F.col(f.name), F.lit("1970-01-01").cast("date")).cast("double")
            else:
                cols[f"n_{f.name}"] = F.col(f.name).cast("double")
    return df.withColumns(cols)


OPEN_TEXT = ("asset_subtype_model", "manufacturer", "depot_location")
HASH_SLOTS = 32


def fit_preparation(features: DataFrame) -> tuple[PipelineModel, list[str], dict[str, float]]:
    """Fit imputation and category encoding on labelled train rows.

    Returns the fitted stages, the numeric inputs and their train means, which
    replace NULLs.  Means are kept to 9 significant digits, so that the order in
    which partial sums meet does not show."""
    numeric, categorical = feature_columns(features)
    train = numeric_inputs(labelled(features).where(F.col("data_split") == "train"), numeric)
    found = train.agg(*(F.avg(f"n_{c}").alias(c) for c in numeric)).first()
    means = {c: float(f"{found[c] or 0.0:.9g}") for c in numeric}
    filled = ", ".join(f"coalesce(`n_{c}`, {means[c]!r}D) AS `i_{c}`" for c in numeric)
    stages = [SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")]
    inputs = [f"i_{c}" for c in numeric]
    fixed = [c for c in categorical if c not in OPEN_TEXT]
    opened = [c for c in categorical if c in OPEN_TEXT]
    if fixed:
        index = [f"ix_{c}" for c in fixed]
        indexer = StringIndexer(inputCols=fixed, outputCols=index, handleInvalid="keep",
                                stringOrderType="alphabetAsc").fit(train)
        one_hot = OneHotEncoder(inputCols=index, outputCols=[f"oh_{c}" for c in fixed], handleInvalid="keep",
                                dropLast=True).fit(indexer.transform(train))
        stages += [indexer, one_hot]
        inputs += [f"oh_{c}" for c in fixed]
    if opened:
        stages.append(FeatureHasher(inputCols=opened, outputCol="hashed", numFeatures=HASH_SLOTS))
        inputs.append("hashed")
    stages.append(VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="error"))
    return PipelineModel(stages=stages), numeric, means


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNotNull()).withColumn("label", F.col(LABEL).cast("double"))


def training_matrix(features: DataFrame) -> DataFrame:
    """(asset_id, data_split, label, features array<double>) for labelled rows."""
    prep, numeric, _ = fit_preparation(features)
    rows = numeric_inputs(labelled(features), numeric)
    return prep.transform(rows).select(
        "asset_id", "data_split", F.col(LABEL).cast("smallint").alias("label"),
        vector_to_array(F.col(FEATURES)).alias("features"))


def vector_slot_names(df: DataFrame, col: str = FEATURES) -> list[str]:
    """Names of the assembled vector's slots, from the ML attribute metadata."""
    meta = df.schema[col].metadata.get("ml_attr", {})
    attrs = meta.get("attrs", {})
    slots = {}
    for group in attrs.values():
        for a in group:
            slots[a["idx"]] = a["name"]
    return [slots.get(i, f"slot_{i}") for i in range(meta.get("num_attrs", len(slots)))]
