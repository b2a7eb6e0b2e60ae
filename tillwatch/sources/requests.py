"""Parse JSON scoring requests and validate them against the request schema, without Python UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import strict_cast_sql
from tillwatch.schema import (
    REQUEST_FIELDS,
    REQUEST_BOOLEAN_FIELDS,
    REQUEST_NUMERIC_FIELDS,
    REQUEST_TYPES,
)
from tillwatch.session import apply_default_conf

# Range constraints for numeric request fields. Fields declared as integers must also be whole numbers.
_FIELD_CONSTRAINTS = {
    "amount": "> 0",
    "hour_of_day": "between 0 and 23",
    "day_of_week": "between 0 and 6",
    "transactions_last_24h": ">= 0",
    "total_amount_last_24h": ">= 0",
    "transactions_last_1h": ">= 0",
    "distance_from_home": ">= 0",
}


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with a ``verdict``, the validation errors and the typed ``items``.

    A payload must be a JSON object or an array of objects; otherwise it is 'malformed'. One invalid item marks
    the whole request 'rejected'. This is a projection, so it also works on streaming DataFrames.
    """
    apply_default_conf(requests_df.sparkSession)
    passthrough_columns = [name for name in requests_df.columns if name != "payload"]
    # Spark's parser stops after the first JSON value and ignores trailing content. Append a checksum as a
    # sentinel: if it is parsed directly after the payload, there was no trailing content.
    wrapped_df = requests_df.selectExpr(
        *passthrough_columns,
        "xxhash64(payload) as seal",
        "try_parse_json(concat('[', payload, ',', string(seal), ']')) as envelope",
        r"regexp_extract(payload, r'\A\s*(.)', 1) as opener",
    )
    elements_expr = """case when (try_variant_get(envelope, '$[1]', 'bigint') = seal) is not true then null
        when opener = '{' then array(variant_get(envelope, '$[0]'))
        when opener = '[' then variant_get(envelope, '$[0]', 'array<variant>') end"""
    item_schema = ", ".join(
        f"{name}: {'string' if name in REQUEST_NUMERIC_FIELDS else 'variant'}"
        for name in REQUEST_FIELDS
    )
    raw_items_expr = f"transform({elements_expr}, element -> try_cast(element as struct<{item_schema}>))"
    items_expr = _map_fields(
        _map_fields(raw_items_expr, _cast_variant), _null_if_invalid
    )

    is_invalid = " or ".join(f"item.{name} is null" for name in REQUEST_FIELDS)
    error_exprs = [
        f"if(exists(items, item -> item.{name} is null), '{name}', null)"
        for name in sorted(REQUEST_FIELDS)
    ]
    bad_fields_expr = f"concat_ws(',', {', '.join(error_exprs)})"
    validated_df = wrapped_df.selectExpr(
        *passthrough_columns,
        f"{items_expr} as items",
        f"array_size(filter(items, item -> {is_invalid})) as n_invalid",
    )
    return validated_df.selectExpr(
        *passthrough_columns,
        "case when items is null then 'malformed' when n_invalid > 0 then 'rejected' else 'accepted' end as verdict",
        "array_size(items) as n_items",
        "n_invalid",
        f"case when n_invalid = 0 then '' when n_invalid > 0 then {bad_fields_expr} end as bad_fields",
        "items",
    )


def explode_accepted_items(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per item, with its request fields. All numeric fields are doubles."""
    items_df = parsed_df.filter("verdict = 'accepted'").select(
        "request_id", "received_at", F.posexplode("items").alias("item_no", "item")
    )
    return items_df.select("request_id", "item_no", "received_at", "item.*")


def get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected and malformed requests with their validation errors."""
    return parsed_df.filter("verdict != 'accepted'").drop("items")


def _map_fields(items_expr: str, convert) -> str:
    field_exprs = ", ".join(
        f"{convert(name, f'item.{name}')} as {name}" for name in REQUEST_FIELDS
    )
    return f"transform({items_expr}, item -> struct({field_exprs}))"


def _cast_variant(name: str, value: str) -> str:
    if name in REQUEST_NUMERIC_FIELDS:
        return strict_cast_sql(value, "double")
    dtype = "BOOLEAN" if name in REQUEST_BOOLEAN_FIELDS else "STRING"
    return f"if(schema_of_variant({value}) = '{dtype}', cast({value} as {dtype}), null)"


def _null_if_invalid(name: str, value: str) -> str:
    if name not in REQUEST_NUMERIC_FIELDS:
        return value
    conditions = [
        f"{value} {_FIELD_CONSTRAINTS[name]}",
        f"{value} < double('Infinity')",
    ]
    if REQUEST_TYPES[name] != "double":
        conditions.append(f"{value} = rint({value})")
    return f"if({' and '.join(conditions)}, {value}, null)"
