"""JSON payloads as column expressions.

A payload *decodes* when it begins with one JSON document: leading blanks are
allowed, text after the document is ignored, and a repeated name keeps its last
value (see ``keylog.session.JSON_SETTINGS``). Decoding yields a ``VARIANT``,
which keeps JSON ``null`` apart from a missing field.

Field *text* flattens a top-level field by fixed rules: a string as is, a
number or boolean as spelled, JSON ``null`` as the text ``'null'``, an object
or array as ``''``, and SQL ``NULL`` when the field is missing or the payload
does not decode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(value: Column | str) -> Column:
    """Lenient decode: the payload as ``VARIANT``, or NULL when absent or malformed."""
    return F.try_parse_json(_col(value))


def decodes(value: Column | str) -> Column:
    """True when the payload is present and decodes; false otherwise (never NULL)."""
    value = _col(value)
    return value.isNotNull() & decode(value).isNotNull()


def decoded_flag(value: Column | str) -> Column:
    """True or false for a present payload, NULL for an absent one."""
    value = _col(value)
    return F.when(value.isNotNull(), decode(value).isNotNull())


def strict_decode(value: Column | str, what: str = "payload") -> Column:
    """Validating decode: NULL stays NULL, a malformed payload fails the query.

    Unlike a separate validation pass this works on streams too; the check
    runs wherever the decoded value is used, so use it for every record.
    """
    value = _col(value)
    bad = value.isNotNull() & F.try_parse_json(value).isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"undecodable {what}: "), F.substring(value, 1, 200)))).otherwise(
        F.try_parse_json(value)
    )


def field(doc: Column, name: str) -> Column:
    """The top-level field ``name`` of a decoded document, as ``VARIANT``.

    Names are case-sensitive. A missing field, or a document that is not an
    object, gives SQL NULL; a JSON ``null`` gives a variant null.
    """
    return F.try_variant_get(doc, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    """The JSON type of a variant: object, array, string, number, boolean or null."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def text(v: Column) -> Column:
    """Flatten a variant value to text by the field-text rules."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .otherwise(v.cast("string"))
    )


def spelled_number(source: Column, name: str, number: Column) -> Column:
    """A field's number as the payload ``source`` spells it, such as ``1.50`` or ``1e5``.

    Decoding keeps a number's value but not its zeros. Its spelling is looked up behind the
    field's name, outside of strings; of several with that value the last one is taken.
    """
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    # Names stay, other strings go.
    outside = F.regexp_replace(source, rf"({string}\s*:)|{string}", "$1")
    found = F.regexp_extract_all(outside, F.lit(rf'"{re.escape(name)}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), 1)
    same = F.filter(found, lambda t: t.try_cast("double") == number.try_cast("double"))
    return F.coalesce(F.get(same, F.size(same) - 1), number.cast("string"))


def field_text(doc: Column, name: str, source: Column | str | None = None) -> Column:
    """Text of the top-level field ``name`` of a decoded document.

    With ``source``, the payload it was decoded from, fractions keep their spelling, too.
    """
    value = field(doc, name)
    if source is None:
        return text(value)
    fraction = F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE|FLOAT)")
    return F.when(fraction, spelled_number(_col(source), name, value)).otherwise(text(value))


def string_field(doc: Column, path: str) -> Column:
    """A field's value when it is a JSON string, else NULL (path like ``$.a.b``)."""
    v = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def payload_texts(value: Column | str, names: list[str] | tuple[str, ...]) -> list[Column]:
    """Decode a payload once and return the text of each named field, aliased by name."""
    doc = decode(value)
    return [field_text(doc, n, value).alias(n) for n in names]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
