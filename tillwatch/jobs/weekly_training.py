"""Weekly training job: split, preprocess, balance classes, train, evaluate and save.

Output layout: ``training_data``, partitioned by run date, and ``experiments/DATE`` with the models and one
record of parameters and metrics per model.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.models.classifier import BOOSTED_KINDS
from tillwatch.models.experiment import Experiment
from tillwatch.models.registry import ModelRegistry
from tillwatch.operators.evaluation import METRICS
from tillwatch.operators.sampling import with_split
from tillwatch.sources.partitions import read_partitions, replace_partitions


@dataclass(frozen=True)
class WeeklyRun:
    """A run date's persisted train/test ``split`` and the models trained on it. ``data_version`` is the split's path."""

    run_date: date
    data_version: str
    split: DataFrame
    experiment: Experiment

    @classmethod
    def of(
        cls, transactions: DataFrame, output: str, run_date: date | None = None
    ) -> "WeeklyRun":
        """Split and persist the labelled transactions, or reuse the date's split if a model was already trained on it."""
        spark = transactions.sparkSession
        run_date = run_date or transactions.agg(F.max("batch_date")).first()[0]
        if run_date is None:
            raise ValueError("There are no transactions to train on")
        experiment = Experiment(spark, f"{output}/experiments/{run_date}")
        data_path = f"{output}/training_data"

        split_df = with_split(transactions).withColumn("run_date", F.lit(run_date))
        if not experiment.records():
            replace_partitions(split_df, data_path, ["run_date"], arranged=True)
        stored_df = read_partitions(spark, data_path, split_df.schema).filter(
            F.col("run_date") == run_date
        )
        return cls(run_date, f"{data_path}/run_date={run_date}", stored_df, experiment)

    def train(
        self,
        kinds: Sequence[str] = BOOSTED_KINDS,
        overrides: Mapping[str, dict] | None = None,
    ) -> None:
        """Train the model types that have not completed yet. Only the training set is balanced with synthetic rows."""
        self.experiment.run(self.split, kinds, balance=True, overrides=overrides)

    def stage_best(self, registry: ModelRegistry) -> int:
        """Stage the model with the best test average precision and return its version. Registration is idempotent."""
        kind = self.experiment.best_kind()
        record = self.experiment.records()[kind]
        path = f"{self.experiment.folder}/{record['model_path']}"
        metrics = {name: record[name] for name in METRICS}
        run_key = f"weekly training of {self.run_date}"
        return registry.register(
            kind, path, metrics, run_key, record["params"], self.data_version
        )


def run_weekly_training(
    transactions: DataFrame,
    output: str,
    run_date: date | None = None,
    kinds: Sequence[str] = BOOSTED_KINDS,
    overrides: Mapping[str, dict[str, Any]] | None = None,
    registry: ModelRegistry | None = None,
) -> DataFrame:
    """Train on the labelled transactions and return each model's test metrics. Stage the best if a registry is given.

    ``run_date`` defaults to the latest batch date. A retry keeps the completed models and trains the remaining ones on
    the same persisted split.
    """
    weekly_run = WeeklyRun.of(transactions, output, run_date)
    weekly_run.train(kinds, overrides)
    if registry:
        weekly_run.stage_best(registry)
    return weekly_run.experiment.results()
