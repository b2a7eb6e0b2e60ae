"""Table schemas for the payment domain and column groups shared across jobs."""

LABEL_COLUMN = "is_fraud"
PROBABILITY_COLUMN = "fraud_probability"

# Model version lifecycle stages.
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"

RAW_TYPES = {
    "transaction_id": "string",
    "ts": "timestamp_ntz",
    "cardholder_id": "string",
    "cardholder_name": "string",
    "amount": "double",
    "merchant_name": "string",
    "merchant_category": "string",
    "merchant_city": "string",
    "merchant_country": "string",
    "card_last4": "string",
    "device_fingerprint": "string",
    "ip_address": "string",
    "user_agent": "string",
    "is_online": "boolean",
    "hour_of_day": "int",
    "day_of_week": "int",
    "is_weekend": "boolean",
    "transactions_last_24h": "bigint",
    "total_amount_last_24h": "double",
    "transactions_last_1h": "bigint",
    "amount_log": "double",
    "distance_from_home": "double",
    LABEL_COLUMN: "int",
}
RAW_COLUMNS = list(RAW_TYPES)
RAW_STRING_COLUMNS = [name for name, dtype in RAW_TYPES.items() if dtype == "string"]
RAW_NUMERIC_COLUMNS = [
    name
    for name, dtype in RAW_TYPES.items()
    if dtype in ("int", "bigint", "double") and name != LABEL_COLUMN
]

# Fields of a scoring request payload.
REQUEST_FIELDS = [
    "amount",
    "merchant_category",
    "merchant_country",
    "hour_of_day",
    "day_of_week",
    "is_online",
    "is_weekend",
    "transactions_last_24h",
    "total_amount_last_24h",
    "transactions_last_1h",
    "distance_from_home",
]
REQUEST_TYPES = {name: RAW_TYPES[name] for name in REQUEST_FIELDS}
REQUEST_STRING_FIELDS = [name for name in REQUEST_FIELDS if name in RAW_STRING_COLUMNS]
REQUEST_NUMERIC_FIELDS = [
    name for name in REQUEST_FIELDS if name in RAW_NUMERIC_COLUMNS
]
REQUEST_BOOLEAN_FIELDS = [
    name for name in REQUEST_FIELDS if RAW_TYPES[name] == "boolean"
]

TABLE_SCHEMAS = {
    "card_transactions": {"row_id": "bigint", "batch_date": "date", **RAW_TYPES},
    "card_auths": {
        "auth_id": "bigint",
        "received_at": "timestamp_ntz",
        "ts": "timestamp_ntz",
        "cardholder_no": "bigint",
        "amount": "double",
        "merchant_name": "string",
        "merchant_category": "string",
        "merchant_city": "string",
        "merchant_country": "string",
        "card_last4": "string",
        "ip_address": "string",
        "user_agent": "string",
        "device_no": "int",
        "is_online": "boolean",
        "geo_km": "double",
        LABEL_COLUMN: "int",
    },
    "cardholders": {
        "cardholder_no": "bigint",
        "full_name": "string",
        "email": "string",
        "phone": "string",
        "home_location": "string",
        "home_country": "string",
    },
    "landing_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "caller": "string",
        "payload": "string",
    },
    "prediction_log": {
        "prediction_id": "bigint",
        "transaction_id": "string",
        "scored_at": "timestamp_ntz",
        "model_version": "bigint",
        "cardholder_id": "string",
        **REQUEST_TYPES,
        PROBABILITY_COLUMN: "double",
        "prediction": "int",
    },
    "fraud_labels": {
        "label_id": "bigint",
        "transaction_id": "string",
        "labeled_at": "timestamp_ntz",
        LABEL_COLUMN: "int",
        "label_source": "string",
    },
    "holdout_scores": {
        "example_id": "bigint",
        "model_version": "bigint",
        LABEL_COLUMN: "int",
        PROBABILITY_COLUMN: "double",
    },
    "model_versions": {
        "model_version": "bigint",
        "model_kind": "string",
        "model_stage": "string",
        "registered_at": "timestamp_ntz",
    },
    "api_calls": {
        "call_id": "bigint",
        "started_at": "timestamp_ntz",
        "endpoint": "string",
        "http_method": "string",
        "status_code": "int",
        "latency_seconds": "double",
        "model_version": "bigint",
    },
    "gauge_samples": {
        "replica_name": "string",
        "metric_name": "string",
        "scraped_at": "timestamp_ntz",
        "reading": "double",
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
