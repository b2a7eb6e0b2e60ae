"""Streaming model inference for scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.scoring import (
    load_logged_predictions,
    score_and_log,
    load_serving_model,
)
from tillwatch.models.registry import ModelRegistry
from tillwatch.streaming.base import StreamJob


class RequestScoringJob(StreamJob):
    """Run the batch scoring step on each micro-batch, using a saved model or a registry's production model.

    The model is loaded once and reloaded when a promotion or rollback changes the production version. Invalid
    payloads are logged with their validation errors and never fail the stream.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: str | ModelRegistry
    ) -> None:
        super().__init__(spark, folder)
        self._registry = model if isinstance(model, ModelRegistry) else None
        self.model = load_serving_model(spark, model)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._registry and self._registry.production_version() != self.model.version:
            self.model = self._registry.production_model()
        score_and_log(self.model, batch_df, self.folder)

    def results(self) -> DataFrame:
        return load_logged_predictions(self.spark, self.folder)
