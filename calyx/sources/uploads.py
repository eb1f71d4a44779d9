"""Raw upload lines (one row per physical line) parsed into typed readings.

Uploads arrive as ``;``-separated text whose header names vary between
files, so columns bind by position: sepal length, sepal width, petal
length, petal width, taxon label. The parsing is a projection of built-in
string functions over the line table, so it runs inside whole-stage code
generation and needs no Python.

Rules, per line:

* line 1 of each file is the header; empty lines (once a trailing carriage
  return is removed) give no row;
* fields split on ``;`` and bind by position; a field wholly inside double
  quotes loses them; missing fields are null, extra fields are ignored;
* a number field, ignoring surrounding spaces, is a double when it is a
  decimal number with ``.`` as the point (sign, exponent and whole numbers
  allowed), NaN when it is ``NaN``, and null otherwise (``5,1``,
  ``5.1cm``, ``NA``, ``-``, ``null`` and empty fields);
* the label is the fifth field as written; an empty label is null;
* a row is *bad* when it does not have exactly five fields or a number
  field is null (NaN is not bad).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES
from calyx.functions.labels import strip_cr

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def unquote(field: Column) -> Column:
    """Drop the quotes of a field wholly inside double quotes."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def parse_number(field: Column) -> Column:
    """A decimal number, ``NaN``, or null."""
    t = F.trim(field)
    return (F.when(t.rlike(NUMBER), t.cast("double"))
            .when(t == "NaN", F.lit(float("nan")))
            .otherwise(F.lit(None).cast("double")))


def recover_number(field: Column) -> Column:
    """As :func:`parse_number`, but ``5,1`` and ``5.1 cm`` count as 5.1.

    White space around the number, no-break space included, and an ending
    ``cm`` in any case are left out, and a lone comma is the decimal point.
    """
    t = F.regexp_replace(field, r"(?iU)^\s+|\s*(cm)?\s*$", "")
    return parse_number(F.when(t.rlike(r"^[^.,]*,[^.,]*$"), F.replace(t, F.lit(","), F.lit("."))).otherwise(t))


def line_text() -> Column:
    """The line without a trailing carriage return."""
    return strip_cr(F.col("line"))


def is_data_line() -> Column:
    """True for lines that carry data: not line 1 of a file and not empty."""
    return (F.col("line_no") != 1) & (line_text() != "")


def typed_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_id"),
                number: Callable[[Column], Column] = parse_number) -> DataFrame:
    """Every line with its typed columns, ``n_fields``, and flags ``_data`` and ``_ok``.

    The fields are parsed with one ``transform`` over the split line, so the
    parse appears once in the plan however many expressions use its
    values. ``_ok`` is true when all four numbers are present, not NaN and
    positive. ``number`` reads a number field.
    """
    d = len(FEATURES)
    fields = lines.select(*keep, is_data_line().alias("_data"),
                          F.transform(F.split(line_text(), ";", -1), unquote).alias("_u"))
    values = fields.select(
        *keep, "_data", F.size("_u").alias("n_fields"),
        F.transform(F.slice("_u", 1, d), number).alias("_v"),
        F.try_element_at("_u", F.lit(d + 1)).alias("_label"))
    ok = (F.size("_v") == d) & F.forall("_v", lambda x: x.isNotNull() & ~F.isnan(x) & (x > 0))
    return values.select(
        *keep, "_data", *[F.try_element_at("_v", F.lit(i + 1)).alias(c) for i, c in enumerate(FEATURES)],
        F.when(F.col("_label") != "", F.col("_label")).alias("label"), "n_fields", ok.alias("_ok"))


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_id")) -> DataFrame:
    """Typed rows ``(keep..., four features, label, n_fields)`` of the data lines."""
    return typed_lines(lines, keep).where(F.col("_data")).drop("_data", "_ok")


def usable_rows(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parsed data rows whose four numbers are present, not NaN and positive."""
    return typed_lines(lines, keep).where(F.col("_data") & F.col("_ok")).drop("_data", "_ok")


def bad_row() -> Column:
    """True for a parsed row that breaks the five-field numeric schema."""
    return (F.col("n_fields") != 5) | reduce(lambda a, b: a | b, [F.col(c).isNull() for c in FEATURES])


def header_text(line: Column) -> Column:
    """A header line without its trailing carriage return and leading byte-order mark."""
    return F.regexp_replace(strip_cr(line), "^\\uFEFF", "")
