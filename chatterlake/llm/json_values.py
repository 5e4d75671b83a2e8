"""Validate parsed tool arguments against a JSON Schema."""

import json
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from typing import Any

from chatterlake.llm.canonical_json import canonical, parse

Schema = Mapping[str, Any] | bool

_JSON_TYPES = {
    type(None): {"null"},
    bool: {"boolean"},
    Decimal: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}

# Maps each constraint keyword to the JSON type it applies to and a predicate on (value, limit).
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def require_supported_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses a keyword unsupported by :func:`iter_violations`."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _LIMIT_KEYWORDS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    for subschema in [
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ]:
        require_supported_schema(subschema)


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation in a parsed value."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path} not allowed"
        return
    value_types = _JSON_TYPES[type(value)]
    if "number" in value_types and value == value.to_integral_value():
        value_types = {"number", "integer"}
    allowed_types = schema.get("type", value_types)
    if value_types.isdisjoint(
        [allowed_types] if isinstance(allowed_types, str) else allowed_types
    ):
        yield f"{path} type"
    for keyword, (json_type, predicate) in _LIMIT_KEYWORDS.items():
        if (
            keyword in schema
            and json_type in value_types
            and not predicate(value, _to_exact_limit(schema[keyword]))
        ):
            yield f"{path} {keyword}"
    if "const" in schema and not _json_equals(value, schema["const"]):
        yield f"{path} const"
    if "enum" in schema and not any(
        _json_equals(value, option) for option in schema["enum"]
    ):
        yield f"{path} enum"
    if "anyOf" in schema and all(
        any(iter_violations(value, option)) for option in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    if "array" in value_types:
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if "object" in value_types:
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(name, additional_schema)
            yield from iter_violations(value[name], property_schema, f"{path}.{name}")


def _json_equals(value: Any, expected: Any) -> bool:
    return canonical(value) == canonical(parse(json.dumps(expected)))


def _to_exact_limit(limit: Any) -> Any:
    """Convert a float limit to ``Decimal`` so 0.1 is exact rather than a binary approximation."""
    return Decimal(repr(limit)) if isinstance(limit, float) else limit
