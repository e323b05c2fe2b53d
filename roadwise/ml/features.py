"""Preparation of the model input: columns, trainable rows, defaults, label, feature
vector, category ranks, and the partition-independent train/test split and folds."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwise.ml.transformers import CyclicalTimeFeatures, EcefFeatures
from roadwise.schema import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    POSITION_FEATURE_COLUMNS,
    REQUIRED_COLUMNS,
    TIME_FEATURE_COLUMNS,
)

UNKNOWN = "unknown"


@dataclass
class Roles:
    """Which columns play which part in the model input."""

    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL_COLUMNS))
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_COLUMNS))
    flags: list[str] = field(default_factory=lambda: list(FLAG_COLUMNS))

    def indexed(self) -> list[str]:
        return [f"{c}_idx" for c in self.categorical]

    def feature_columns(self) -> list[str]:
        """Assembly order: category indexes, time, position, numerics, flags."""
        return self.indexed() + TIME_FEATURE_COLUMNS + POSITION_FEATURE_COLUMNS + self.numeric + self.flags


def select_features(df: DataFrame, key: str | None = "id") -> tuple[DataFrame, Roles]:
    """Keep ``key``, the required columns and whichever feature columns exist.

    Raises ``ValueError`` naming any missing required column.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    roles = Roles(
        categorical=[c for c in CATEGORICAL_COLUMNS if c in df.columns],
        numeric=[c for c in NUMERIC_COLUMNS if c in df.columns],
        flags=[c for c in FLAG_COLUMNS if c in df.columns],
    )
    keep = ([key] if key and key in df.columns else []) + REQUIRED_COLUMNS
    return df.select(*keep, *roles.categorical, *roles.numeric, *roles.flags), roles


def trainable(df: DataFrame) -> DataFrame:
    """Rows with all required values present and severity in 1-4; NaN is a value."""
    cond = F.col("severity").between(1, 4)
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def impute_defaults(df: DataFrame, roles: Roles) -> DataFrame:
    """Null category to 'unknown', null or NaN number to 0.0, null flag to false."""
    return (
        df.na.fill(UNKNOWN, subset=roles.categorical)
        .na.fill(0.0, subset=roles.numeric)
        .na.fill(False, subset=roles.flags)
    )


def label_column(severity: str = "severity") -> Column:
    """Class label ``severity - 1`` as a double, so severities 1-4 become 0-3."""
    return (F.col(severity) - F.lit(1.0)).cast("double")


def flags_to_numbers(df: DataFrame, roles: Roles) -> DataFrame:
    """Flags to doubles: true 1.0, false 0.0, null stays null."""
    return df.withColumns({f: F.col(f).cast("double") for f in roles.flags})


def encode_label_and_flags(df: DataFrame, roles: Roles) -> DataFrame:
    """Flags to doubles and ``label = severity - 1``."""
    return flags_to_numbers(df, roles).withColumn("label", label_column())


def training_frame(df: DataFrame, key: str = "id") -> tuple[DataFrame, Roles]:
    """Selected columns, trainable rows, defaults filled, flags as numbers, label added."""
    selected, roles = select_features(df, key)
    ready = encode_label_and_flags(impute_defaults(trainable(selected), roles), roles)
    order = ([key] if key in ready.columns else []) + roles.categorical + roles.numeric + roles.flags
    return ready.select(*order, "severity", "label", "start_time", "start_lat", "start_lng"), roles


def category_ranks(df: DataFrame, columns: list[str]) -> DataFrame:
    """``feature, value, idx, value_count`` of every categorical value.

    ``idx`` ranks values by count descending, ties by value ascending, as the string
    indexer numbers them. The window runs over the aggregated (feature, value) rows,
    whose number is bounded by the distinct values, not by the data.
    """
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    counts = (
        df.selectExpr(f"stack({len(columns)}, {stack}) AS (feature, value)")
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("value_count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("feature").orderBy(F.col("value_count").desc(), F.col("value").asc())
    )
    return counts.select("feature", "value", (rank - 1).cast("int").alias("idx"), "value_count")


def stateless_feature_steps() -> list:
    """Time and position encodings; fixed formulas, nothing to fit."""
    return [CyclicalTimeFeatures(inputCol="start_time"), EcefFeatures(inputCols=["start_lat", "start_lng"])]


def category_indexer(roles: Roles) -> StringIndexer:
    """Index each categorical column by frequency rank (ties by value); values unseen at
    fitting get the number of known values."""
    return StringIndexer(
        inputCols=roles.categorical,
        outputCols=roles.indexed(),
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def feature_assembler(roles: Roles) -> VectorAssembler:
    """Assemble the features in the fixed order; rows with a null or NaN input are dropped."""
    return VectorAssembler(inputCols=roles.feature_columns(), outputCol="features", handleInvalid="skip")


def feature_scaler() -> StandardScaler:
    """Divide each feature by its sample standard deviation, without centring; a constant
    feature becomes 0.0."""
    return StandardScaler(inputCol="features", outputCol="scaledFeatures", withMean=False, withStd=True)


def fitted_feature_steps(roles: Roles, scale: bool = True) -> list:
    """Category indexing, assembly and scaling; these learn from the rows they are fitted on."""
    steps = [category_indexer(roles), feature_assembler(roles)]
    if scale:
        steps.append(feature_scaler())
    return steps


def feature_pipeline(roles: Roles, classifier=None, scale: bool = True) -> Pipeline:
    """All feature steps, optionally followed by a classifier."""
    stages = stateless_feature_steps() + fitted_feature_steps(roles, scale)
    if classifier is not None:
        stages.append(classifier)
    return Pipeline(stages=stages)


def as_array(c: str) -> Column:
    """A vector column as an array of doubles."""
    return vector_to_array(F.col(c), "float64")


def _unit_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by the key and the seed alone."""
    h = F.xxhash64(F.lit(seed), key)
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))


def split_column(key: str = "id", seed: int = 17, train_share: float = 0.6) -> Column:
    """'train' or 'test' from a hash of the key and seed: independent of partitioning,
    row order and reruns."""
    return F.when(_unit_hash(F.col(key), seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def fold_column(key: str = "id", seed: int = 91, folds: int = 3) -> Column:
    """Fold number 0..folds-1 from a hash of the key and seed."""
    return F.floor(_unit_hash(F.col(key), seed) * F.lit(folds)).cast("int")


def train_test_split(
    df: DataFrame, train_share: float = 0.6, seed: int = 17, key: str | None = "id"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into a train and a test part.

    With ``key`` the part of each row is fixed by a hash of the key and the seed, so it
    does not change with partitioning or reruns; without it, ``randomSplit`` is used,
    whose assignment depends on how the rows are partitioned.
    """
    if key is None:
        train, test = df.randomSplit([train_share, 1.0 - train_share], seed=seed)
        return train, test
    part = split_column(key, seed, train_share)
    marked = df.withColumn("_part", part)
    return (
        marked.where(F.col("_part") == "train").drop("_part"),
        marked.where(F.col("_part") == "test").drop("_part"),
    )
