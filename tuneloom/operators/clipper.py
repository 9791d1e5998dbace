"""Outlier clipping as a `pyspark.ml` stage: fit IQR fences on one DataFrame, save them and apply them to others."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tuneloom.defaults import IQR_MULTIPLIER
from tuneloom.operators.clipping import Fences, fit_fences


class _ClipperParams(
    HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    whisker = Param(
        Params._dummy(),
        "whisker",
        "interquartile ranges between box and fence",
        TypeConverters.toFloat,
    )


class FenceClipperModel(Model, _ClipperParams):
    """Model that clips each input column to its fitted IQR fences."""

    bounds = Param(
        Params._dummy(),
        "bounds",
        "lower and upper fence per input column",
        TypeConverters.toList,
    )

    @property
    def fences(self) -> dict[str, Fences]:
        return {
            name: Fences(*pair)
            for name, pair in zip(self.getInputCols(), self.getOrDefault(self.bounds))
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        clipped_cols = [self.fences[name].clamp(name) for name in self.getInputCols()]
        return dataset.withColumns(
            dict(
                zip(
                    self.getOutputCols() or self.getInputCols(),
                    clipped_cols,
                    strict=True,
                )
            )
        )


class FenceClipper(Estimator, _ClipperParams):
    """Estimator that fits exact IQR fences for `inputCols`. Without `outputCols`, the model overwrites its inputs."""

    def __init__(
        self,
        *,
        inputCols: Sequence[str] = (),
        outputCols: Sequence[str] = (),
        whisker: float = IQR_MULTIPLIER
    ):
        super().__init__()
        self._set(
            inputCols=list(inputCols), outputCols=list(outputCols), whisker=whisker
        )

    def _fit(self, dataset: DataFrame) -> FenceClipperModel:
        fences = fit_fences(
            dataset, self.getInputCols(), self.getOrDefault(self.whisker)
        )
        model = self._copyValues(FenceClipperModel())
        return model._set(bounds=[list(fences[name]) for name in self.getInputCols()])
