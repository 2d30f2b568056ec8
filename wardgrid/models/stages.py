"""`pyspark.ml` pipeline stages that wrap a single group's fitted models.

All model state is stored in Params, so `PipelineModel.save` and `load` persist it in full.
Predictions exactly match those of the tree tables, which should still be used to score many groups
in one job.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.models.trees import Tree
from wardgrid.operators.scaling import MinMaxScale


class _BaseStage(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    def __init__(self, **kwargs: object) -> None:
        super().__init__()
        self._set(**kwargs)


class RangeScaler(_BaseStage, HasOutputCols):
    """Min-max scales each input from its training range to [0, 1]. Constant features map to 0."""

    ranges = Param(
        Params._dummy(), "ranges", "the least and greatest value of each input"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_ranges = zip(
            self.getInputCols(), self.getOrDefault(self.ranges), strict=True
        )
        scaled = (
            MinMaxScale(name, 1, flat=0).between(*map(F.lit, bounds))
            for name, bounds in input_ranges
        )
        return dataset.withColumns(dict(zip(self.getOutputCols(), scaled, strict=True)))


class TreeEnsembles(_BaseStage, HasPredictionCol):
    """Averages the predictions of additive tree ensembles and clips the result to `bounds`."""

    models = Param(
        Params._dummy(), "models", "for each model its trees, each as four lists"
    )
    bounds = Param(
        Params._dummy(), "bounds", "the least and greatest prediction, or None"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        serialized_models = self.getOrDefault(self.models)
        bounds = self.getOrDefault(self.bounds)
        models = [
            [Tree(*map(np.array, tree)) for tree in model]
            for model in serialized_models
        ]

        @F.arrow_udf("double")
        def predict_udf(features: pa.Array) -> pa.Array:
            matrix = (
                features.flatten()
                .to_numpy()
                .reshape(len(features), -1)
                .astype(float, order="F")
            )
            predictions = [
                sum(tree.predict(matrix) for tree in model) for model in models
            ]
            return pa.array(np.mean(predictions, axis=0).clip(*bounds))

        float_cols = (F.col(name).cast("float") for name in self.getInputCols())
        return dataset.withColumn(
            self.getPredictionCol(), predict_udf(F.array(*float_cols))
        )
