"""Features derived from a payment's own fields or from the cardholder's home location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null_sql, null_as_false
from tillwatch.plans.joins import lookup
from tillwatch.policy import HOME_COUNTRY
from tillwatch.schema import REQUEST_BOOLEAN_FIELDS, REQUEST_NUMERIC_FIELDS

# Each {field} placeholder is replaced with SQL that returns the field's value, or null if it is not finite.
_NUMERIC_FEATURES = {
    "amount_squared": "{amount} * {amount}",
    "amount_cubed": "{amount} * {amount} * {amount}",
    "amount_sqrt": "sqrt({amount})",
    "velocity_ratio": "try_divide({transactions_last_1h}, {transactions_last_24h} + 1)",
    "amount_velocity_ratio": "try_divide({amount}, {total_amount_last_24h} + 1)",
}
_FLAG_FEATURES = {
    "is_night": "hour_of_day >= 22 or hour_of_day <= 6",
    "is_business_hours": "hour_of_day >= 9 and hour_of_day <= 17",
    "is_domestic": f"merchant_country = '{HOME_COUNTRY}'",
    "is_foreign": f"merchant_country is distinct from '{HOME_COUNTRY}'",
}
_INTERACTION_FEATURES = {
    "amount_x_hour": "{amount} * {hour_of_day}",
    "amount_x_is_weekend": "{amount} * {is_weekend}",
    "amount_x_is_online": "{amount} * {is_online}",
    "velocity_x_amount": "{amount} * {transactions_last_24h}",
    "distance_x_amount": "{amount} * {distance_from_home}",
}
ENGINEERED_FEATURES = [*_NUMERIC_FEATURES, *_FLAG_FEATURES, *_INTERACTION_FEATURES]


def with_engineered_features(
    payments: DataFrame, interactions: bool = True
) -> DataFrame:
    """Add the model features in one projection. Flags are 0 or 1; other features are null if not finite."""
    field_exprs = {
        name: finite_or_null_sql(name)
        for name in (*REQUEST_NUMERIC_FIELDS, *REQUEST_BOOLEAN_FIELDS)
    }

    def build_numeric_exprs(formulas: dict[str, str]) -> list[str]:
        return [
            f"{finite_or_null_sql(formula.format(**field_exprs))} as {name}"
            for name, formula in formulas.items()
        ]

    flag_exprs = [
        f"if({condition}, 1, 0) as {name}" for name, condition in _FLAG_FEATURES.items()
    ]
    interaction_exprs = (
        build_numeric_exprs(_INTERACTION_FEATURES) if interactions else []
    )
    return payments.drop(*ENGINEERED_FEATURES).selectExpr(
        "*", *build_numeric_exprs(_NUMERIC_FEATURES), *flag_exprs, *interaction_exprs
    )


def with_calendar_features(payments: DataFrame, time_column: str = "ts") -> DataFrame:
    """Add the hour of day, the day of week (Monday is 0) and the weekend flag."""
    return payments.withColumns(
        {
            "hour_of_day": F.hour(time_column),
            "day_of_week": F.weekday(time_column),
            "is_weekend": F.weekday(time_column) >= 5,
        }
    )


def format_padded_id(prefix: str, number_column: str, width: int) -> Column:
    """Format an ID as a prefix followed by a zero-padded number. Longer numbers are not truncated."""
    return F.format_string(f"{prefix}%0{width}d", number_column)


def device_fingerprint() -> Column:
    """Hash the user agent and device number into 16 hex digits. The result is null if either is null."""
    return F.expr("left(md5(concat(user_agent, '_', string(device_no))), 16)")


def with_home_location_features(
    auths: DataFrame, cardholders: DataFrame, with_name: bool = False
) -> DataFrame:
    """Add the cardholder's home location, whether the payment was made there, and the distance from it."""
    name_columns = [F.col("full_name").alias("cardholder_name")] if with_name else []
    home_lookup = cardholders.filter("cardholder_no is not null").select(
        "cardholder_no", "home_location", *name_columns, F.lit(True).alias("_known")
    )
    home_location = F.when(F.col("_known"), F.col("home_location")).otherwise("Unknown")
    at_home = null_as_false(
        (F.col("merchant_country") == HOME_COUNTRY)
        & (F.col("merchant_city") == home_location)
    )
    distance = F.when(at_home, 0.0).otherwise(F.col("geo_km"))
    return (
        lookup(auths, home_lookup, ["cardholder_no"], spread_by=["auth_id"])
        .withColumns(
            {
                "home_location": home_location,
                "at_home": at_home,
                "distance_from_home": distance,
            }
        )
        .drop("_known")
    )
