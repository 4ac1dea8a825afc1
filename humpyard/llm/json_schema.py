"""Validate VARIANT values against a JSON Schema using built-in Spark functions."""

import json
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    create_map,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    size,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)

_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
}
_STRUCTURAL_KEYWORDS = {"properties", "required", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {"$schema", "title", "description", "default", "examples"}
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_violations(
    value: Column, schema: Mapping[str, Any], path: str = "$"
) -> Column:
    """Return an array with one ``path: keyword`` entry per distinct schema violation.

    A missing value (SQL null) has no violations. Unsupported keywords raise ``ValueError`` so that
    constraints are never silently ignored.
    """
    if (
        unsupported := schema.keys()
        - _VALIDATION_KEYWORDS
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"cannot check {sorted(unsupported)} at {path}")
    first_character = substring(to_json(value), 1, 1)
    type_lookup = create_map(*map(lit, chain(*_TYPE_BY_FIRST_CHARACTER.items())))
    json_type = coalesce(try_element_at(type_lookup, first_character), lit("number"))
    keyword_violations = [
        when(failed, f"{path}: {keyword}")
        for keyword, failed in _keyword_checks(value, json_type, schema)
    ]
    violations = [array(*keyword_violations).cast("array<string>")]
    if "items" in schema:
        violations.append(
            _element_violations(
                value.try_cast("array<variant>"), schema["items"], f"{path}[]"
            )
        )
    violations += _property_violations(
        value.try_cast("map<string, variant>"), schema, path
    )
    all_violations = array_compact(flatten(array_compact(array(*violations))))
    return when(value.isNull(), array()).otherwise(array_distinct(all_violations))


def _keyword_checks(
    value: Column, json_type: Column, schema: Mapping[str, Any]
) -> Iterator[tuple[str, Column]]:
    number = when(json_type == "number", value.try_cast("double"))
    text = when(json_type == "string", value.try_cast("string"))
    for keyword, constraint in schema.items():
        match keyword:
            case "type":
                allowed_types = (
                    [constraint] if isinstance(constraint, str) else constraint
                )
                is_allowed_integer = lit("integer" in allowed_types) & (
                    number % 1
                ).eqNullSafe(0)
                yield keyword, ~(json_type.isin(allowed_types) | is_allowed_integer)
            case "enum":
                allowed_values = [
                    to_json(parse_json(lit(json.dumps(option))))
                    for option in constraint
                ]
                yield keyword, ~to_json(value).isin(allowed_values)
            case "minimum":
                yield keyword, number < constraint
            case "maximum":
                yield keyword, number > constraint
            case "minLength":
                yield keyword, length(text) < constraint
            case "maxLength":
                yield keyword, length(text) > constraint
            case "pattern":
                yield keyword, ~text.rlike(constraint)


def _property_violations(
    members: Column, schema: Mapping[str, Any], path: str
) -> Iterator[Column]:
    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    for name, subschema in properties.items():
        yield find_violations(
            try_element_at(members, lit(name)), subschema, f"{path}.{name}"
        )
    for name in schema.get("required", ()):
        yield array(when(~map_contains_key(members, name), f"{path}.{name}: required"))
    additional_values = map_values(
        map_filter(members, lambda name, _: ~name.isin(list(properties)))
    )
    if additional_schema is False:
        yield array(when(size(additional_values) > 0, f"{path}: additionalProperties"))
    elif additional_schema is not True:
        yield _element_violations(additional_values, additional_schema, f"{path}.*")


def _element_violations(values: Column, schema: Mapping[str, Any], path: str) -> Column:
    return flatten(
        transform(values, lambda value: find_violations(value, schema, path))
    )
