"""JSON parsing and writing as column expressions.

Parsing always goes through an explicit schema: fields are matched by exact,
case-sensitive name, unknown fields are ignored, missing ones are null, and a JSON
number read into a string field becomes its decimal text. Writing produces compact JSON
in schema field order with null fields left out and the HTML-sensitive characters
escaped, the form the enrichment output has always used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"

# Characters written as Unicode escapes in JSON output, with their escape text.
HTML_ESCAPES = (
    ("<", "\\u003c"),
    (">", "\\u003e"),
    ("&", "\\u0026"),
    ("=", "\\u003d"),
    ("'", "\\u0027"),
)

_PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(text: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text into a struct of ``schema`` plus a ``_corrupt_record`` field.

    The struct is null for blank text. For text that is not one JSON object (cut short,
    invalid, followed by more text, or an array, string, number or ``null``),
    ``_corrupt_record`` is set.
    A value of the wrong type inside a valid object also sets ``_corrupt_record`` while
    the other fields are kept, so use :func:`is_json_object_text` or the struct's own
    fields, not ``_corrupt_record`` alone, to decide whether a nested document parsed.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])
    c = _col(text)
    # The parser itself stops at the end of the first value and ignores what follows.
    only = F.when(is_single_value(c), c).when(F.btrim(c) != "", F.lit("-"))
    return F.from_json(only, with_corrupt, _PARSE_OPTIONS)


def is_single_value(text: Column | str) -> Column:
    """True when nothing but white space follows the JSON value that the text starts with.

    Read as the first of two array elements, a value with anything after it gives a syntax
    error or another number of elements.
    """
    pair = F.from_json(F.concat(F.lit("["), _col(text), F.lit(",{}]")), T.ArrayType(T.StructType([])), _PARSE_OPTIONS)
    return F.coalesce(F.size(pair) == 2, F.lit(False))


def parse_element(text: Column | str, schema: T.DataType) -> Column:
    """Read one array element, given as JSON text, with ``schema``; fields it lacks are null.

    Lists of records inside the element are read item by item, so an item that is not an
    object becomes a record of nulls and costs no other item.
    """
    if not isinstance(schema, T.StructType):
        return _col(text)

    def is_record_list(field: T.StructField) -> bool:
        kind = field.dataType
        return isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType) and len(kind.elementType) > 0

    loose = T.StructType([
        T.StructField(f.name, T.ArrayType(T.StringType()) if is_record_list(f) else f.dataType) for f in schema.fields])

    def typed(parsed: Column) -> Column:
        def value(f: T.StructField) -> Column:
            if not is_record_list(f):
                return parsed[f.name]
            return F.transform(parsed[f.name], lambda item: F.from_json(item, f.dataType.elementType, _PARSE_OPTIONS))

        return F.when(parsed.isNotNull(), F.struct(*[value(f).alias(f.name) for f in schema.fields]))

    return F.transform(F.array(F.from_json(_col(text), loose, _PARSE_OPTIONS)), typed)[0]


def exact_numbers(text: Column | str) -> Column:
    """JSON text whose numbers with a fraction or an exponent are strings.

    The parser reads such numbers as doubles, which loses digits and writes large and small
    ones with an exponent; as strings they keep the source's text. Whole numbers are exact
    anyway. Only documents that may hold such a number are rewritten.
    """
    c = _col(text)
    # Everything up to the next such number: punctuation, whole strings and whole numbers.
    before = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9]++(?![0-9.eE]))*+)'
    quoted = F.regexp_replace(c, before + r"(-?[0-9]++[0-9.eE+-]++)", '$1"$2"')
    return F.when(F.rlike(c, F.lit(r"[:,\[]\s*+-?[0-9]++[.eE]")), quoted).otherwise(c)


def with_parsed_json(df: DataFrame, text_col: str, schema: T.StructType, out_col: str) -> DataFrame:
    """``df`` plus ``out_col``, the :func:`parse_json` struct of ``text_col``, parsed once per row.

    For schemas of text fields: numbers keep their text (:func:`exact_numbers`).

    The parse runs inside a generator (the explode of a one-element array). Filters on the
    parsed value cannot be pushed beneath a generator, so a later ``where`` on its fields
    reads the parsed struct instead of re-running the JSON parser for every reference.
    """
    return df.select("*", F.explode(F.array(parse_json(exact_numbers(text_col), schema))).alias(out_col))


def is_blank(text: Column | str) -> Column:
    """True for an empty string or one of white space only."""
    return F.regexp_like(_col(text), F.lit(r"^\s*$"))


def is_json_object_text(text: Column | str) -> Column:
    """True when the text is one syntactically complete JSON object and nothing else.

    A flat probe with no fields: it fails exactly on syntax errors and non-objects, but
    does not see what follows the object.
    """
    probe = F.from_json(_col(text), T.StructType([T.StructField(CORRUPT_FIELD, T.StringType())]), _PARSE_OPTIONS)
    return F.coalesce(probe.isNotNull() & probe[CORRUPT_FIELD].isNull(), F.lit(False)) & is_single_value(text)


def html_escape_json(json_text: Column) -> Column:
    """Escape ``< > & = '`` in JSON text as ``\\u003c``-style escapes.

    Safe on whole documents: these characters can only occur inside string values,
    and an escaped form parses back to the same string.
    """
    out = json_text
    for ch, esc in HTML_ESCAPES:
        out = F.replace(out, F.lit(ch), F.lit(esc))
    return out


def serialize_json(record: Column) -> Column:
    """Compact JSON of a struct: field order kept, null fields omitted, HTML escaped.

    A null struct gives null; a struct whose fields are all null gives ``{}``. Empty
    arrays stay ``[]`` and null array elements stay ``null``.
    """
    return F.when(record.isNotNull(), html_escape_json(F.to_json(record, {"ignoreNullFields": "true"})))
