"""A file-based streaming source, and helpers to replay a stored table through it."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.schema import TABLE_SCHEMAS, to_ddl
from tillwatch.session import apply_default_conf

REPLAY_BATCH_COUNT = 3


class FileStreamSource:
    """A streaming source backed by a folder that receives batches of a declared table as Parquet files."""

    def __init__(self, spark: SparkSession, folder: str, table: str) -> None:
        self.spark = apply_default_conf(spark)
        self.folder = folder
        self.types = TABLE_SCHEMAS[table]

    def deliver(self, batch_df: DataFrame) -> None:
        """Append a batch to the source folder."""
        batch_df.select(*self.types).write.mode("append").parquet(self.folder)

    def stream(self) -> DataFrame:
        """Read the folder as a stream with the table's declared schema."""
        return self.spark.readStream.schema(to_ddl(self.types)).parquet(self.folder)

    def replay(
        self,
        batches: list[DataFrame],
        start_query: Callable[[DataFrame], StreamingQuery],
    ) -> None:
        """Write the batches one at a time, resuming the query from its checkpoint to process each one."""
        for batch_df in batches:
            self.deliver(batch_df)
            start_query(self.stream()).awaitTermination()


def split_into_batches(
    df: DataFrame, order_col: Column, n_batches: int = REPLAY_BATCH_COUNT
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches of similar size by ``order_col``, which must be numeric and non-null."""
    quantiles = df.select(
        F.percentile_approx(
            order_col, [i / n_batches for i in range(1, n_batches)], 100
        )
    ).first()[0]
    bounds = [None, *sorted(set(quantiles or [])), None]

    def filter_range(low: int | None, high: int | None) -> DataFrame:
        filtered_df = df if low is None else df.filter(order_col > low)
        return filtered_df if high is None else filtered_df.filter(order_col <= high)

    return [filter_range(low, high) for low, high in pairwise(bounds)]
