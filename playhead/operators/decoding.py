"""Lenient decoding of JSON payloads into typed columns, for batch and streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from playhead.functions.json_values import (
    tagged_to_int,
    is_container,
    is_simple_json,
    parse_tagged_fields,
    parse_fields,
    untag_scalar,
)


def decode_payloads(records: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse the JSON object in `record_value` into one column per field and a `readable` flag.

    `fields` maps each name to "string" or "int". A string field accepts a string, or the literal
    text of a number or boolean. An integer field accepts a number, which is truncated, or a string
    of digits; "" becomes null. Unknown fields and trailing text are ignored, and duplicate keys use
    the last value. Anything else marks the record unreadable and sets all of its fields to null.

    Malformed payloads never raise. Simple, well-typed payloads are parsed once by Spark's own
    rules, which give the same result for them. Only the few others are converted value by value.
    """
    fast_path_sql = f"if({is_simple_json('record_value')}, {parse_fields('record_value', fields)}, NULL)"
    fallback_sql = f"transform(array({parse_tagged_fields('record_value', fields)}), v -> {_typed_fields_sql(fields)})[0]"
    # The single-element explode is an optimization barrier. Without it the optimizer inlines the
    # parse expression into every filter on a decoded field.
    item_sql = (
        f"explode_outer(array(coalesce({fast_path_sql}, {fallback_sql}))) AS _item"
    )
    return records.selectExpr("*", item_sql).selectExpr(
        "* EXCEPT (_item)",
        *(f"_item.{name}" for name in fields),
        "_item IS NOT NULL AS readable",
    )


def _typed_fields_sql(fields: Mapping[str, str]) -> str:
    """Build SQL casting struct `v` of tagged values to typed fields, or null if any is invalid."""
    field_exprs = []
    invalid_conditions = ["v IS NULL"]
    for name, field_type in fields.items():
        value = f"v.{name}"
        if field_type == "int":
            field_exprs.append(f"{tagged_to_int(value)} AS {name}")
            invalid_conditions.append(
                f"({untag_scalar(value)} <> '' AND {tagged_to_int(value)} IS NULL)"
            )
        else:
            field_exprs.append(f"{untag_scalar(value)} AS {name}")
            invalid_conditions.append(is_container(value))
    return f"if({' OR '.join(invalid_conditions)}, NULL, struct({', '.join(field_exprs)}, v._corrupt))"
