"""Strict parsing of raw text: split CSV lines into fields and cast fields to typed values.

Spark's CSV reader and casts are permissive: they repair stray quotes, trim whitespace and accept
"NaN" or "yes". Validation must report those cases, so the accepted formats are defined explicitly here.
The ``*_sql`` functions take and return SQL strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER_CANDIDATE_PATTERN = (
    rf"[+-]?(?:[0-9]++\.?0*+|\.0++)|(?=.*[eE]){_DECIMAL_PATTERN}"
)
_ZERO_PATTERN = r"[+-]?[0.]++(?:[eE].*)?"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-5][0-9](?:\.[0-9]{1,6})?"


def string_literal_sql(value: str) -> str:
    """Return the value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def full_match_sql(text: str, pattern: str) -> str:
    """Return SQL that checks whether the entire string matches the regular expression."""
    return rf"{text} rlike r'\A(?:{pattern})\z'"


def csv_fields_sql(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields, or yields null for a null, empty or malformed line."""
    is_well_formed = full_match_sql(
        line, f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
    )
    fields = (
        rf"regexp_extract_all(concat({line}, ','), r'\G({_CSV_FIELD_PATTERN}),', 1)"
    )
    unquote = """field -> if(startswith(field, '"'),
        replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    return (
        f"if({line} != '' and {is_well_formed}, transform({fields}, {unquote}), null)"
    )


def strict_cast_sql(text: str, data_type: str) -> str:
    """Return SQL that casts a string to ``data_type``, or yields null if it is not in that type's format."""
    if data_type == "string":
        return text
    if data_type == "boolean":
        return f"if({full_match_sql(text, '(?i)true|false')}, boolean({text}), null)"
    if pattern := {"date": _DATE_PATTERN, "timestamp_ntz": _TIMESTAMP_PATTERN}.get(
        data_type
    ):
        return f"if({full_match_sql(text, pattern)}, try_cast({text} as {data_type}), null)"
    if data_type == "double":
        return f"if({full_match_sql(text, _DECIMAL_PATTERN)}, double({text}), null)"
    if data_type in ("int", "bigint"):
        decimal_sql = f"try_cast({text} as decimal(38, 18))"
        # Check the magnitude as a double first, because a decimal cast would fully expand any exponent.
        return f"""case when not {full_match_sql(text, _INTEGER_CANDIDATE_PATTERN)} then null
            when abs(double({text})) between 1 and 1e19 then if({decimal_sql} % 1 = 0, try_cast({decimal_sql} as {data_type}), null)
            when {full_match_sql(text, _ZERO_PATTERN)} then 0 end"""
    raise ValueError(f"No conversion from text to {data_type}")


def join_distinct_names(names: Column) -> Column:
    """Deduplicate an array of names, sort it by code point and join it with commas."""
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")
