"""Strict parsing of a JSON object's top-level members.

``from_json`` does not distinguish ``30`` from ``"30"`` and ignores trailing content after the first value. Validation
must detect both, so every string is prefixed before parsing, and the input is wrapped in an array that must end with
a sentinel object. The sentinel's key has no prefix, so it cannot come from the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_PREFIX = "$"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_SENTINEL_KEY = "end"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object_members(text: Column) -> Column:
    """Parse the members for use with ``get_member``. Return null unless the text is exactly one valid JSON object."""
    prefixed = F.regexp_replace(text, _STRING_PATTERN, rf'"\{_STRING_PREFIX}$1')
    json_array = F.concat(F.lit("["), prefixed, F.lit(f',{{"{_SENTINEL_KEY}":0}}]'))
    parsed = F.from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return F.transform(F.array(parsed), _get_single_object_members)[0]


def _get_single_object_members(objects: Column) -> Column:
    is_single_object = (F.size(objects) == 2) & F.map_contains_key(
        F.get(objects, 1), _SENTINEL_KEY
    )
    return F.when(is_single_object, F.map_entries(F.get(objects, 0)))


def get_member(members: Column, name: str) -> Column:
    """Return the last member with the given name as a struct, or null if absent. A JSON null has a null ``value``."""
    return F.try_element_at(
        F.filter(members, lambda entry: entry["key"] == _STRING_PREFIX + name),
        F.lit(-1),
    )


def as_integer(entry: Column) -> Column:
    """Return the member's value if it is a 64-bit integer with no decimal point or exponent, otherwise null."""
    return F.when(
        entry["value"].rlike(r"\A-?[0-9]++\z"), entry["value"].try_cast("bigint")
    )


def as_string(entry: Column) -> Column:
    """Return the member's value if it is a JSON string, otherwise null."""
    return F.when(
        entry["value"].startswith(_STRING_PREFIX), F.substr(entry["value"], F.lit(2))
    )
