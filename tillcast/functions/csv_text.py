"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files. Column order varies
between shops' exports, and malformed lines must be reported, so lines are parsed with these expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_TEXT_AND_COMMA = rf'"?((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_TEXT_AND_COMMA), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE), quoted_fields
    )


def header_names(line: Column) -> Column:
    """Return the column names in a header line, or an empty array if the quoting is malformed."""
    return F.coalesce(F.transform(split_fields(line), _unescape_quotes), F.array())


def parse_header_layout(
    header: Column, known_names: Sequence[str]
) -> dict[str, Column]:
    """Return the header width, the offsets of known columns (-1 if missing) and a name-to-offset map of extra columns.

    Duplicate names resolve to their first occurrence, and unnamed columns are omitted from the map.
    """

    def get_offsets(names: Column) -> Column:
        return F.transform(
            names, lambda name: F.array_position(header, name).cast("int") - 1
        )

    extra_names = F.array_except(header, F.lit(["", *known_names]))
    return {
        "width": F.size(header),
        "offsets": get_offsets(F.lit(list(known_names))),
        "extra_offsets": F.map_from_arrays(extra_names, get_offsets(extra_names)),
    }


def parse_field_value(field: Column) -> Column:
    """Return the unescaped value of a field from ``split_fields``, or null if it is a null token."""
    return F.when(~field.isin(*NULL_TOKENS), _unescape_quotes(field))


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))
