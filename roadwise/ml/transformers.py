"""Persistable feature steps made of column expressions.

Both are stateless ``Transformer``s, so a saved pipeline that contains them loads again
wherever this module can be imported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwise.functions.cyclical import DEFAULT_PERIODS, cyclical_columns
from roadwise.functions.geo import ecef_columns


class CyclicalTimeFeatures(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``year_num`` and sine/cosine pairs of month, day of month and hour."""

    periods = Param(
        Params._dummy(), "periods", "periods of month, day and hour", typeConverter=TypeConverters.toListInt
    )

    @keyword_only
    def __init__(self, inputCol: str = "start_time", periods: list[int] | None = None):
        super().__init__()
        self._setDefault(inputCol="start_time", periods=list(DEFAULT_PERIODS))
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        periods = tuple(self.getOrDefault(self.periods))
        return dataset.withColumns(cyclical_columns(F.col(self.getInputCol()), periods))


class EcefFeatures(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``ecef_x, ecef_y, ecef_z`` from two columns, latitude and longitude in degrees (WGS84)."""

    def __init__(self, inputCols: Sequence[str] = ("start_lat", "start_lng")):
        super().__init__()
        self.set(self.inputCols, list(inputCols))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(ecef_columns(*map(F.col, self.getInputCols())))
