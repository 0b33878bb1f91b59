"""CSV field splitting and tolerant typing as column expressions.

Landed CSV files arrive as text lines (one row per line).  A line is split on
commas outside double quotes; a quoted field may hold commas, and ``""``
inside it is one quote.  A trailing carriage return is dropped.  Numbers are
typed with ``try_cast`` after trimming spaces, so a bad or out-of-range value
becomes null and the row stays.  Everything is a built-in expression: the
split is one regular expression with possessive quantifiers, which cannot
backtrack on long quoted fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field of a line with a comma put before it: a quoted run ("" escapes a quote) or anything up to the next comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """Array of raw field texts, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Text of a field: outer quotes removed and ``""`` turned into ``"``."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def typed_field(text: Column, data_type: T.DataType) -> Column:
    """A field's value: strings unchanged, numbers trimmed and try-cast (null on failure)."""
    if isinstance(data_type, T.StringType):
        return text
    return F.trim(text).try_cast(data_type)


def parse_fields(fields: Column, schema: T.StructType) -> list[Column]:
    """Typed columns by position; missing trailing fields are null, extra ones ignored."""
    return [typed_field(unquote(F.get(fields, i)), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]


def bad_numbers(fields: Column, schema: T.StructType) -> Column:
    """How many numeric fields of ``schema`` are present and non-empty yet type to null."""
    total = F.lit(0)
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, T.StringType):
            continue
        raw = F.get(fields, i)
        text = unquote(raw)
        bad = raw.isNotNull() & (F.length(text) > 0) & typed_field(text, f.dataType).isNull()
        total = total + bad.cast("int")
    return total
