"""Field-level parsing of comma-separated catalog and review lines.

The input files are read positionally, the way a plain ``String.split(",")``
reads them: quotes protect nothing, and empty fields at the end of a line are
dropped. Every expression here is a native Spark column expression, so parsing
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An id: optional sign and ASCII decimal digits, nothing else (no spaces).
INT_TEXT = r"[+-]?[0-9]+"

# A rating: optional surrounding control characters and spaces (code points up
# to U+0020), optional sign, then NaN, Infinity, or a decimal number with
# optional fraction and exponent.
DOUBLE_TEXT = r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*"

# The same, anchored to the whole text (``\z`` is the very end, never before a final line break).
INT_TEXT_PATTERN = rf"^{INT_TEXT}\z"
DOUBLE_TEXT_PATTERN = rf"^{DOUBLE_TEXT}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Cut a line at every comma into ``array<string>``.

    Trailing empty fields are removed, so ``"a,b,"`` gives ``[a, b]`` and a
    line of commas only gives ``[]``; an empty line gives ``[""]``. Empty
    fields elsewhere stay. ``\\z`` anchors at the true end of the text, so a
    trailing Unicode line separator is never mistaken for the line's end.
    """
    line = _col(line)
    return F.when(line.rlike(r"^,+\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)
    )


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or NULL when the line is shorter."""
    return F.try_element_at(_col(fields), F.lit(index + 1))


def rebuild_title(fields: Column | str) -> Column:
    """Catalog title from split fields, quotes kept.

    With two fields the title is field 1. With more, the last field is the
    genres list and fields 1 to n-2 are joined back with commas, which
    restores titles that hold commas. With fewer than two fields the result
    is NULL.
    """
    fields = _col(fields)
    n = F.size(fields)
    return (
        F.when(n == 2, F.element_at(fields, 2))
        .when(n > 2, F.array_join(F.slice(fields, F.lit(2), n - 2), ","))
        .otherwise(F.lit(None).cast("string"))
    )


def strip_quotes(title: Column | str) -> Column:
    """Drop one leading and one trailing double quote, each independently.

    Inner and doubled quotes stay, and nothing is trimmed. NULL stays NULL.
    """
    return F.regexp_replace(_col(title), r'^"|"\z', "")


def is_int_text(text: Column | str) -> Column:
    """True when ``text`` is a 32-bit signed integer in plain decimal digits."""
    text = _col(text)
    return F.coalesce(text.rlike(INT_TEXT_PATTERN) & text.try_cast("int").isNotNull(), F.lit(False))


def is_double_text(text: Column | str) -> Column:
    """True when ``text`` is a decimal number, NaN or Infinity (spaces around allowed)."""
    text = _col(text)
    return F.coalesce(text.rlike(DOUBLE_TEXT_PATTERN), F.lit(False))


def _field_pattern(index: int, value: str) -> str:
    skip = "" if index == 0 else f"(?:[^,]*,){{{index}}}"
    return f"^{skip}({value})(?:,|\\z)"


def int_field(line: Column | str, index: int) -> Column:
    """Field ``index`` of a comma-separated line as INT, or NULL unless it is valid id text.

    One anchored regular expression picks the field straight from the line.
    That equals splitting first: a field beyond the end, or one removed as a
    trailing empty field, is empty, and empty text is never a valid number.
    """
    text = F.regexp_extract(_col(line), _field_pattern(index, INT_TEXT), 1)
    return text.try_cast("int")


def double_field(line: Column | str, index: int) -> Column:
    """Field ``index`` of a comma-separated line as DOUBLE, or NULL unless it is valid rating text."""
    text = F.regexp_extract(_col(line), _field_pattern(index, DOUBLE_TEXT), 1)
    return text.try_cast("double")


def fail_unless(ok: Column, value: Column, message: Column | str) -> Column:
    """``value`` where ``ok`` holds; otherwise the task fails with ``message``.

    A failed task fails the whole job, so a malformed input line can never be
    silently dropped or turned into NULL.
    """
    if isinstance(message, str):
        message = F.lit(message)
    return F.when(ok, value).otherwise(F.raise_error(message))


def cast_fields(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert text columns to ``int`` (ids) or ``double`` (ratings), failing on bad text.

    ``types`` maps a column name to ``"int"`` or ``"double"``; other columns
    pass through. The text rules are those of :func:`is_int_text` and
    :func:`is_double_text`. A missing (NULL) or unreadable value fails the
    job with the offending value in the message; nothing becomes NULL
    silently, whatever the ANSI setting.
    """
    parsers = {"int": (is_int_text, "int"), "double": (is_double_text, "double")}
    unknown = set(types.values()) - set(parsers)
    if unknown:
        raise ValueError(f"unsupported field types: {sorted(unknown)}")
    columns = []
    for name in df.columns:
        if name not in types:
            columns.append(F.col(name))
            continue
        valid, target = parsers[types[name]]
        text = F.col(name)
        message = F.concat(F.lit(f"cannot read {name} as {target}: "), F.coalesce(text, F.lit("NULL")))
        columns.append(fail_unless(valid(text), text.try_cast(target), message).alias(name))
    return df.select(*columns)
