"""Exception types that callers may want to handle separately."""


class NotFittedError(ValueError):
    """A preprocessor or model was used before it was fitted, or was not found at the expected path."""


class SchemaError(ValueError):
    """A table is missing required columns or has unexpected columns."""
