"""Unsupervised anomaly detection for payments using histogram-based outlier scores (HBOS)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.models.bins import explode_field_bins, with_weight_sum
from tillwatch.sources.storage import materialize


@dataclass(frozen=True)
class AnomalyModel:
    """Per-bin log-count weights (``familiarity``, 0 if unseen) and a payment's maximum total weight (``most``)."""

    familiarity: DataFrame
    most: float

    @classmethod
    def fit(cls, history: DataFrame) -> "AnomalyModel":
        """Fit the model by counting the bins of each request field in a single pass."""
        bin_weights = materialize(
            explode_field_bins(history)
            .groupBy("field", "bin")
            .agg(F.log1p(F.count("*")).alias("weight"))
        )
        max_weights = bin_weights.groupBy("field").agg(F.max("weight")).collect()
        return cls(bin_weights, sum(weight for _, weight in sorted(max_weights)) or 1.0)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, from 0 (every field is in its most frequent bin) to 1 (every bin is unseen)."""
        summed = with_weight_sum(payments, "anomaly_score", self.familiarity)
        return summed.withColumn(
            "anomaly_score",
            F.greatest(1 - F.col("anomaly_score") / self.most, F.lit(0.0)),
        )
