"""Label encoders stored as a DataFrame, so they scale to ID and name columns with billions of distinct values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import quoted
from tillwatch.plans.joins import (
    can_broadcast,
    find_hot_keys,
    join_on,
    row_bytes_sql,
    salted_join,
)
from tillwatch.plans.ordering import numbered
from tillwatch.plans.reshape import unpivot_columns

NULL_PLACEHOLDER = "nan"
UNSEEN_CODE = -1


def encoded_name(column: str) -> str:
    """Return the name of the encoded output column for a string column."""
    return f"{column}_encoded"


@dataclass(frozen=True)
class Encoders:
    """Fitted label encoders. ``table`` has the columns ``by``, ``column_name``, ``text_value``, ``code`` and ``n_rows``.

    ``sizes`` holds the measured size in bytes of each column's mapping, which determines the join strategy.
    """

    table: DataFrame
    sizes: dict[str, int]
    by: Sequence[str] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add an encoded column for each string column. Unseen values get -1. The input is shuffled at most once."""
        large_columns = [
            name for name, size in self.sizes.items() if not can_broadcast(df, size)
        ]
        encoded = keyed = (
            df.withColumn("_tag", self._tag(df, large_columns))
            if len(large_columns) > 1
            else df
        )
        # Run the broadcast joins first, so that string columns not needed later are pruned before the shuffle.
        for index, name in enumerate(
            name for name in self.sizes if name not in large_columns
        ):
            with_join_key = encoded.selectExpr(
                "*", f"{_fill_null_text_sql(name)} as _text_{index}"
            )
            encoded = join_on(
                with_join_key,
                F.broadcast(self._entries(name, f"_text_{index}")),
                [*self.by, f"_text_{index}"],
            )
        if len(large_columns) == 1:
            encoded = self._joined_on_text(encoded, df, *large_columns)
        elif large_columns:
            encoded = encoded.join(
                self._codes_by_tag(keyed, large_columns), "_tag", "left"
            )
        code_columns = [quoted(encoded_name(name)) for name in self.sizes]
        code_exprs = [
            f"coalesce({code_column}, {UNSEEN_CODE}) as {code_column}"
            for code_column in code_columns
        ]
        return encoded.selectExpr(*map(quoted, df.columns), *code_exprs)

    def _entries(self, column: str, text_alias: str) -> DataFrame:
        return self.table.filter(F.col("column_name") == column).selectExpr(
            *self.by,
            f"text_value as {text_alias}",
            f"code as {quoted(encoded_name(column))}",
        )

    def _joined_on_text(
        self, encoded: DataFrame, df: DataFrame, column: str
    ) -> DataFrame:
        """Encode the only large column. The single shuffle is keyed on its value, so no surrogate key is needed."""
        join_keys = [*self.by, "_text"]
        text = F.expr(_fill_null_text_sql(column))
        hot_keys = find_hot_keys(df.withColumn("_text", text), join_keys)
        salt_columns = [*join_keys, *({"row_id"} & set(df.columns))]
        with_join_key = encoded.withColumn("_text", text)
        return salted_join(
            with_join_key,
            self._entries(column, "_text"),
            join_keys,
            hot_keys,
            spread_by=salt_columns,
        )

    def _tag(self, df: DataFrame, columns: Sequence[str]) -> Column:
        """Build a surrogate key that rows share only if they get the same codes.

        The key is shuffled with every value and code, so the compact ``row_id`` is used if it is unique and non-null.
        Otherwise the key is a hash that includes ``row_id``, if present, to spread identical rows across partitions.
        """
        if _has_unique_row_ids(df):
            return F.col("row_id")
        hash_columns = [*self.by, *columns, *({"row_id"} & set(df.columns))]
        return F.unhex(F.sha2(F.to_json(F.struct(*map(quoted, hash_columns))), 224))

    def _codes_by_tag(self, keyed: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Look up the codes for all the columns in one join, on narrow rows of a surrogate key and one value."""
        unpivoted = unpivot_columns(
            keyed,
            [*self.by, "_tag"],
            {name: _fill_null_text_sql(name) for name in columns},
            "column_name",
        )
        join_keys = [*self.by, "column_name", "value"]
        mappings = self.table.filter(
            F.col("column_name").isin(columns)
        ).withColumnRenamed("text_value", "value")
        matched = salted_join(
            unpivoted,
            mappings,
            join_keys,
            find_hot_keys(unpivoted, join_keys),
            "inner",
            spread_by=["_tag"],
        )
        # Use conditional aggregation because a pivot would shuffle the codes twice.
        codes = {
            encoded_name(name): F.when(F.col("column_name") == name, F.col("code"))
            for name in columns
        }
        return matched.groupBy("_tag").agg(
            *[F.max(code).alias(name) for name, code in codes.items()]
        )


def fit_encoders(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> Encoders:
    """Assign zero-based codes to each column's distinct values in code point order, separately per ``by`` group."""
    if not columns:
        schema_template = df.selectExpr(
            *by, "'' column_name", "'' text_value", "0L code", "0L n_rows"
        )
        return Encoders(schema_template.filter("false"), {}, by)
    counts = (
        unpivot_columns(
            df, by, {name: _fill_null_text_sql(name) for name in columns}, "column_name"
        )
        .groupBy(*by, "column_name", F.col("value").alias("text_value"))
        .agg(F.count("*").alias("n_rows"))
    )
    table = numbered(
        counts, [*by, "column_name"], ["text_value"], "position"
    ).selectExpr(*by, "column_name", "text_value", "position - 1 as code", "n_rows")
    sizes = dict(
        table.groupBy("column_name").agg(F.sum(F.expr(row_bytes_sql(table)))).collect()
    )
    return Encoders(table, {name: sizes.get(name, 0) for name in columns}, by)


def _has_unique_row_ids(df: DataFrame) -> bool:
    return (
        "row_id" in df.columns
        and df.groupBy("row_id").count().filter("count > 1 or row_id is null").isEmpty()
    )


def _fill_null_text_sql(name: str) -> str:
    return f"coalesce({quoted(name)}, '{NULL_PLACEHOLDER}')"
