"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal numeric literal: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  '612', '612.4', '1e3' match;
# 'n/a', '', '743,2', '-', 'NaN' do not.
NUMERIC_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# ISO-8601 date-time with an explicit UTC offset, e.g.
# 2025-03-01T03:28:36.494595+00:00, 2025-03-01T03:28-03 or 2025-03-01T03:28:36Z.
ISO_WITH_OFFSET = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                   r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def parse_number(text: str | Column) -> Column:
    """Read text as a double when it is a numeric literal, surrounding blanks
    ignored; anything else becomes NULL."""
    t = F.trim(col_(text))
    return F.when(t.rlike(NUMERIC_LITERAL), t.cast(T.DoubleType()))


def to_double(c: str | Column, strict: bool = False) -> Column:
    """Coerce text to double.

    By default the numeric-literal rule applies: bad text becomes NULL, and
    since 'NaN' is not a numeric literal the result is never NaN.  ``strict``
    uses a plain cast instead (failing on bad text under ANSI mode) and maps
    NaN to NULL.
    """
    c = col_(c)
    if strict:
        return nan_to_null(c.cast(T.DoubleType()))
    return parse_number(c)


def iso_offset_timestamp(text: str | Column) -> Column:
    """Parse ISO-8601 text carrying a UTC offset into a timestamp; other text
    gives NULL."""
    t = col_(text)
    full = F.regexp_replace(t, r"(T[0-9]{2}:[0-9]{2})([Z+-])", "$1:00$2")
    full = F.regexp_replace(full, r"([+-][0-9]{2})([0-9]{2})\z", "$1:$2")
    full = F.regexp_replace(full, r"(:[0-9.]+[+-][0-9]{2})\z", "$1:00")
    return F.when(t.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(full))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def non_blank_lines(text: str | Column) -> Column:
    """The lines of ``text`` (split on line feeds) that hold more than white space."""
    return F.filter(F.split(col_(text), "\n"), has_text)


def has_text(line: str | Column) -> Column:
    """Whether a line holds anything but white space."""
    return col_(line).rlike(r"\S")


def parse_json_object(line: str | Column) -> Column:
    """A line as a VARIANT value when it is exactly one JSON object, else NULL.

    The parser stops after a value and ignores what follows, so the line is
    read as the first element of an array that must end in a known second one:
    trailing text, several objects and single-quoted names are no objects, nor
    is an object that repeats a name.  The second element is a checksum of the
    line, which no line holds by chance.
    """
    line = col_(line)
    mark = F.crc32(line).cast("string")
    both = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), mark, F.lit("]")))
    value = F.try_variant_get(both, "$[0]", "variant")
    sound = (F.schema_of_variant(value).startswith("OBJECT")
             & (F.try_variant_get(both, "$[1]", "string") == mark)
             & F.try_variant_get(both, "$[2]", "variant").isNull())
    return F.when(sound, value)


def json_object_keys(line: str | Column) -> Column:
    """Top-level keys of a JSON object; NULL when the text is not one."""
    return F.when(is_json_object(line), F.json_object_keys(col_(line)))


def is_json_object(line: str | Column) -> Column:
    return parse_json_object(line).isNotNull()


def safe_ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den``; NULL when the denominator is NULL or zero."""
    return F.try_divide(num * F.lit(scale), den)


_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_field_type(v: Column, field: str) -> Column:
    """The JSON type of a top-level field of a parsed VARIANT value
    (STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID for null,
    OBJECT<...>, ARRAY<...>); NULL when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def decode_json_object(line: str | Column, schema: T.StructType) -> list[Column]:
    """Decode one JSON-object line against ``schema`` with exact type rules.

    A field that is missing, JSON null or of another JSON type becomes NULL
    (text fields take only JSON strings, integer fields only integral
    numbers, double fields any number); a line that is not a JSON object
    gives NULL in every field.  The line is parsed once into a VARIANT.
    """
    v = parse_json_object(line)
    obj = v.isNotNull()
    out = []
    for f in schema.fields:
        t = json_field_type(v, f.name)
        if isinstance(f.dataType, T.StringType):
            ok = t == "STRING"
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            ok = t.isin(*_INTEGRAL)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            ok = t.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        else:
            ok = t.isNotNull() & (t != "VOID")
        value = F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString())
        out.append(F.when(obj & ok, value).alias(f.name))
    return out
