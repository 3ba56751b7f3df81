"""Column expressions shared by the readers, operators and sinks."""

from cinetally.functions.fields import (
    INT_TEXT,
    INT_TEXT_PATTERN,
    DOUBLE_TEXT,
    DOUBLE_TEXT_PATTERN,
    cast_fields,
    double_field,
    field,
    fail_unless,
    int_field,
    is_double_text,
    is_int_text,
    rebuild_title,
    split_fields,
    strip_quotes,
)
from cinetally.functions.formatting import format_average

__all__ = [
    "INT_TEXT",
    "INT_TEXT_PATTERN",
    "DOUBLE_TEXT",
    "DOUBLE_TEXT_PATTERN",
    "cast_fields",
    "double_field",
    "field",
    "fail_unless",
    "int_field",
    "format_average",
    "is_double_text",
    "is_int_text",
    "rebuild_title",
    "split_fields",
    "strip_quotes",
]
