"""Strict JSON parsing and canonical serialization, with exact numbers and no nesting limit."""

import json
import re
from decimal import Decimal, InvalidOperation
from json.encoder import encode_basestring
from typing import Any

_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+("(?:[^"\\]++|\\.)*+"?|true|false|null"""
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|.|\Z)",
    re.DOTALL,
)
_LITERALS = {"true": True, "false": False, "null": None}
_CLOSING_BRACKETS = {list: "]", dict: "}"}

# Numbers that need more trailing or leading zeros than this use scientific notation.
_TRAILING_ZEROS, _LEADING_ZEROS = 20, 5


class RawJson(str):
    """JSON text that is already canonical and is serialized verbatim."""


def parse(text: str) -> Any:
    """Parse JSON with numbers as ``Decimal``. Bad syntax or duplicate keys raise ``ValueError``."""
    tokens = _TOKEN_PATTERN.findall(text)[::-1]
    # Open containers, each paired with the key of the value being parsed (None for arrays).
    stack: list[tuple[list | dict, str | None]] = []

    def expect_token(expected: str) -> None:
        if tokens.pop() != expected:
            raise ValueError(f"expected {expected or 'the end'}")

    def begin_member(container: list | dict) -> None:
        key = None
        if isinstance(container, dict):
            if (
                not isinstance(key := _parse_scalar(tokens.pop()), str)
                or key in container
            ):
                raise ValueError("expected a new key")
            expect_token(":")
        stack.append((container, key))

    while True:
        if (token := tokens.pop()) in ("[", "{"):
            value = [] if token == "[" else {}
            if tokens[-1] != _CLOSING_BRACKETS[type(value)]:
                begin_member(value)
                continue
            tokens.pop()
        else:
            value = _parse_scalar(token)
        while stack:
            container, key = stack.pop()
            if key is None:
                container.append(value)
            else:
                container[key] = value
            if tokens[-1] == ",":
                tokens.pop()
                begin_member(container)
                break
            expect_token(_CLOSING_BRACKETS[type(container)])
            value = container
        else:
            expect_token("")
            return value


def canonical(value: Any) -> str:
    """Serialize to canonical JSON: keys in code point order, no whitespace and minimal escapes."""
    chunks, stack = [], [("", value)]
    while stack:
        prefix, node = stack.pop()
        if isinstance(node, dict):
            members = [
                (f"{encode_basestring(key)}:", node[key]) for key in sorted(node)
            ]
        elif isinstance(node, list):
            members = [("", item) for item in node]
        else:
            chunks += prefix, _serialize_scalar(node)
            continue
        chunks += prefix, "{" if isinstance(node, dict) else "["
        stack.append(("", RawJson(_CLOSING_BRACKETS[type(node)])))
        stack += [(f",{label}", member) for label, member in members[:0:-1]] + members[
            :1
        ]
    return "".join(chunks)


def _parse_scalar(token: str) -> Any:
    if token in _LITERALS:
        return _LITERALS[token]
    if token.startswith('"'):
        return json.loads(token)
    try:
        if token.isascii():
            return Decimal(token)
    except InvalidOperation:
        pass
    raise ValueError("expected a value")


def _serialize_scalar(scalar: str | Decimal | bool | None) -> str:
    if isinstance(scalar, str):
        return scalar if isinstance(scalar, RawJson) else encode_basestring(scalar)
    return (
        _serialize_number(scalar) if isinstance(scalar, Decimal) else json.dumps(scalar)
    )


def _serialize_number(number: Decimal) -> str:
    if not number:
        return "0"
    digits = "".join(map(str, number.as_tuple().digits)).rstrip("0")
    sign = "-" * number.is_signed()
    decimal_pos = number.adjusted() + 1
    if len(digits) <= decimal_pos <= len(digits) + _TRAILING_ZEROS:
        return sign + digits.ljust(decimal_pos, "0")
    if 0 < decimal_pos < len(digits):
        return f"{sign}{digits[:decimal_pos]}.{digits[decimal_pos:]}"
    if -_LEADING_ZEROS <= decimal_pos <= 0:
        return f"{sign}0.{'0' * -decimal_pos}{digits}"
    return f"{sign}{digits[0]}.{digits[1:]}".rstrip(".") + f"e{decimal_pos - 1:+d}"
