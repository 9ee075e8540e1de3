"""Strict JSON parser with no limits on nesting depth or on string, key and number length."""

import json
import re
import sys
from typing import Any

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_CONTAINERS = {"[": list, "{": dict}
_CLOSING_BRACKETS = {list: "]", dict: "}"}


def parse(text: str) -> Any:
    """Parse exactly one JSON value or raise ValueError. Integers beyond 64 bits become floats."""
    decoder = json.JSONDecoder(
        parse_int=_parse_integer, parse_constant=_reject_constant
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        return _parse_without_recursion(text, decoder)


def matches_shape(value: Any, shape: Any) -> bool:
    """Check whether a value matches the structure and types of `shape`.

    Missing and extra keys are allowed. Scalars are nullable, but containers are not.
    """
    if isinstance(shape, dict):
        return type(value) is dict and all(
            matches_shape(value[k], shape[k]) for k in shape if k in value
        )
    if isinstance(shape, list):
        return type(value) is list and all(
            matches_shape(element, shape[0]) for element in value
        )
    return value is None or type(value) is shape


def get_scalar_at_path(value: dict, path: str) -> Any:
    """Return the scalar at a dotted path such as `a.b`, or None. Lone surrogates become `?`."""
    *parent_keys, leaf_key = path.split(".")
    for key in parent_keys:
        value = value.get(key, {})
    scalar = value.get(leaf_key)
    return (
        scalar.encode(errors="replace").decode() if isinstance(scalar, str) else scalar
    )


def _parse_without_recursion(text: str, decoder: json.JSONDecoder) -> Any:
    """Parse containers with an explicit stack, delegating only scalars to the standard decoder."""
    pos = 0

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE.match(text, pos).end()
        matched = text.startswith(token, pos)
        pos += len(token) * matched
        return matched

    def begin_value() -> Any:
        nonlocal pos
        for opening_bracket, container_type in _CONTAINERS.items():
            if consume(opening_bracket):
                return container_type()
        scalar, pos = decoder.raw_decode(text, pos)
        return scalar

    root = begin_value()
    stack = [root] if type(root) in _CLOSING_BRACKETS else []
    while stack:
        container = stack[-1]
        if consume(_CLOSING_BRACKETS[type(container)]):
            stack.pop()
            continue
        if container and not consume(","):
            raise ValueError(f"Expected a comma at {pos}")
        value = begin_value()
        if type(container) is list:
            container.append(value)
        elif type(key := value) is str and consume(":"):
            container[key] = value = begin_value()
        else:
            raise ValueError(f"Expected a key and a colon before {pos}")
        if type(value) in _CLOSING_BRACKETS:
            stack.append(value)
    if not _WHITESPACE.fullmatch(text, pos):
        raise ValueError(f"Expected the end at {pos}")
    return root


def _parse_integer(digits: str) -> int | float:
    fits_int64 = len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
    return int(digits) if fits_int64 else float(digits)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
