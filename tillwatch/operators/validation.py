"""Validation of incoming orders and risk-list updates. A row is valid if its ``errors`` column is null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.evaluation import pushdown_barrier
from tillwatch.functions.json_objects import (
    STRING,
    json_field_type,
    extract_json_fields,
)
from tillwatch.functions.labels import label
from tillwatch.schemas import ORDER_TEXT_FIELDS

COUNTRY_CODE_LENGTH = 2

ERROR_MESSAGES = {
    "json_invalid": "The body must be one JSON object.",
    "missing": "This field is required.",
    "string_type": "This field must be a string.",
    "string_too_short": "A country code has two characters; this one has fewer.",
    "string_too_long": "A country code has two characters; this one has more.",
    "float_parsing": 'An amount given as text must be a plain decimal such as "12.50".',
    "float_type": "The amount must be a number.",
    "greater_than": "The amount must be above 0.",
    "finite_number": "The amount must be finite.",
}


def validate_orders(requests: DataFrame) -> DataFrame:
    """Parse the five order fields from ``body`` and add an ``errors`` map with each field's first error."""
    orders = extract_json_fields(
        requests, F.col("body"), strings=ORDER_TEXT_FIELDS, amounts=["amount"]
    )
    amount = F.col("amount")
    checks = {
        name: F.when(F.col(name).isNull(), "string_type") for name in ORDER_TEXT_FIELDS
    }
    checks["country_code"] = checks["country_code"].otherwise(_code_length_error())
    checks["amount"] = (
        F.when(
            amount.isNull(),
            F.when(json_field_type("amount") == STRING, "float_parsing").otherwise(
                "float_type"
            ),
        )
        .when(F.isnan(amount) | (amount <= 0), "greater_than")
        .when(amount == float("inf"), "finite_number")
    )
    by_field = {
        name: F.when(json_field_type(name).isNull(), "missing").otherwise(check)
        for name, check in checks.items()
    }
    errors = F.when(F.col("is_object"), _build_error_map(by_field)).otherwise(
        _build_error_map({"body": F.lit("json_invalid")})
    )
    return orders.withColumn("errors", pushdown_barrier(errors)).drop(
        "kinds", "is_object"
    )


def validate_risk_updates(updates: DataFrame) -> DataFrame:
    """Add an ``errors`` map. A valid update has a two-character ``country_code`` and a non-null ``is_risk``."""
    checks = {
        "country_code": F.when(F.col("country_code").isNull(), "missing").otherwise(
            _code_length_error()
        ),
        "is_risk": F.when(F.col("is_risk").isNull(), "missing"),
    }
    return updates.withColumn("errors", _build_error_map(checks))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``errors`` column."""
    return validated.where(F.col("errors").isNull()).drop("errors")


def field_errors(validated: DataFrame) -> DataFrame:
    """Explode ``errors`` into one row per invalid field, with ``field_name``, ``error_type`` and ``message``."""
    exploded = validated.select(
        "*", F.explode("errors").alias("field_name", "error_type")
    ).drop("errors")
    error_type = F.col("error_type")
    return exploded.where(error_type.isNotNull()).withColumn(
        "message", label(error_type, ERROR_MESSAGES)
    )


def _code_length_error() -> Column:
    length = F.char_length("country_code")
    return F.when(length < COUNTRY_CODE_LENGTH, "string_too_short").when(
        length > COUNTRY_CODE_LENGTH, "string_too_long"
    )


def _build_error_map(errors_by_field: dict[str, Column]) -> Column:
    """Build a map from field name to error type, or null if all fields are valid."""
    error_map = F.map_from_arrays(
        F.lit(list(errors_by_field)), F.array(*errors_by_field.values())
    )
    return F.when(F.coalesce(*errors_by_field.values()).isNotNull(), error_map)
