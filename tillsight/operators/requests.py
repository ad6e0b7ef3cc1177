"""Parsing and validation of JSON prediction requests, for batch and streaming DataFrames."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tillsight.schema import CATEGORICAL_FEATURES, DISTRIBUTION_FEATURES, PRICE_FEATURES

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON number, or a JSON string containing a plain decimal number.
NUMBER_PATTERN = r'\A(?:-?[0-9]|"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"\z)'


@dataclass(frozen=True)
class NumberRule:
    """Validation rule for a finite number within inclusive bounds."""

    low: float = float("-inf")
    high: float = float("inf")
    whole: bool = False

    def read(self, field: str) -> str:
        return f"IF(to_json({field}) RLIKE r'{NUMBER_PATTERN}', try_cast({field} AS double), NULL)"

    def check(self, value: str) -> str:
        in_bounds = f"{value} BETWEEN double('{self.low}') AND double('{self.high}') AND abs({value}) < double('inf')"
        if self.whole:
            return f"IF({in_bounds} AND {value} = rint({value}), try_cast({value} AS int), NULL)"
        return f"IF({in_bounds}, {value}, NULL)"


@dataclass(frozen=True)
class TextRule:
    """Validation rule for a non-empty JSON string. Values are not trimmed, and unseen categories are allowed."""

    def read(self, field: str) -> str:
        return f"IF(schema_of_variant({field}) = 'STRING', string({field}), NULL)"

    def check(self, value: str) -> str:
        return f"nullif({value}, '')"


Rules = Mapping[str, NumberRule | TextRule]

REQUEST_RULES: Rules = {
    **dict.fromkeys(PRICE_FEATURES, NumberRule(low=0)),
    **dict.fromkeys(DISTRIBUTION_FEATURES, NumberRule(0, 100)),
    "year": NumberRule(2018, 2035, whole=True),
    "week": NumberRule(1, 53, whole=True),
    **dict.fromkeys(CATEGORICAL_FEATURES, TextRule()),
}


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``."""
    return requests_df.dropDuplicates(["request_id"])


def validate_requests(
    requests_df: DataFrame, rules: Rules = REQUEST_RULES
) -> DataFrame:
    """Add a typed column per rule (null if invalid) and ``errors``, which lists the invalid fields or is ''.

    A ``body`` that is not exactly one JSON object gets the single error 'body'.
    """
    input_cols = requests_df.columns
    parsed_df = _with_parsed_fields(requests_df, rules).selectExpr(
        *input_cols,
        "_fields IS NOT NULL AS _parsed",
        *[f"{rule.read(f'_fields.{name}')} AS {name}" for name, rule in rules.items()],
    )
    checked_df = parsed_df.selectExpr(
        *input_cols,
        "_parsed",
        *[f"{rule.check(name)} AS {name}" for name, rule in rules.items()],
    )
    errors_sql = ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in rules)
    result = struct(
        *rules,
        expr(f"IF(_parsed, concat_ws(',', {errors_sql}), 'body')").alias("errors"),
    )
    # The generator blocks predicate pushdown, which would otherwise parse the body once per field.
    return checked_df.select(*input_cols, inline(array(result)))


def valid_requests(validated: DataFrame) -> DataFrame:
    """Return the valid requests as typed rows."""
    return validated.filter(col("errors") == "").drop("body", "errors")


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the invalid requests with their raw body and validation errors."""
    return validated.filter(col("errors") != "").select(
        "request_id", "received_at", "body", "errors"
    )


def _with_parsed_fields(requests_df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``_fields``, a struct of the body's values as variants, or null unless the body is a single object.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped in an array
    and followed by a sentinel holding its hash. The sentinel is the second element only if nothing trails the value.

    The parser also skips an object with duplicate keys, which would leave an earlier value of that field in place.
    The few bodies with nested values are therefore parsed again as strings to find each field's last value.
    """
    body_hash = xxhash64("body")
    wrapped_body = concat(
        lit("["), col("body"), lit(',{"_seal":'), body_hash.cast("string"), lit("}]")
    )

    def parse_as(data_type: str) -> Column:
        fields = ", ".join(f"{name}: {data_type}" for name in rules)
        return from_json(
            wrapped_body, f"array<struct<{fields}, _seal: string>>", STRICT_JSON_OPTIONS
        )

    def get_last_value(name: str) -> Column:
        value = get("_items", 0)[name]
        text = get("_texts", 0)[name]
        is_nested = text.rlike(r"\A[\[{]") & ~text.eqNullSafe(value.try_cast("string"))
        return when(is_nested, None).otherwise(value).alias(name)

    string_items = when(col("body").rlike(r":\s*[\[{]"), parse_as("string"))
    parsed_df = requests_df.withColumns(
        {"_items": parse_as("variant"), "_texts": string_items}
    )
    has_sentinel = (size("_items") == 2) & (
        get("_items", 1)["_seal"] == body_hash.cast("string")
    )
    is_object = has_sentinel & get("_items", 0).isNotNull()
    return parsed_df.withColumn(
        "_fields", when(is_object, struct(*map(get_last_value, rules)))
    )
