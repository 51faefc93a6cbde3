"""Record-level operators: parse, explode, tag, key, union and compare.

All of them are narrow transformations (no shuffle) except :func:`compare_datasets`,
which aggregates by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_enrich import schemas
from spark_enrich.functions.json import CORRUPT_FIELD, exact_numbers, parse_element, parse_json, with_parsed_json


def parse_json_records(
    df: DataFrame,
    json_col: str,
    schema: T.StructType,
    *,
    ok_col: str = "ok",
    corrupt_col: str = "corrupt",
    keep: list[str] | None = None,
) -> DataFrame:
    """Turn a column of JSON text into typed columns of ``schema``.

    One output row per input row. For a line that is one JSON object, the fields are read
    by exact name, ``ok`` is true and ``corrupt`` null. For a blank, cut-short or
    non-object line every field is null, ``ok`` is false and ``corrupt`` holds the text,
    so bad lines stay visible instead of failing the job. A value of the wrong type inside
    a good object (an object where a string is expected is kept as its JSON text) only
    nulls that field.
    """
    keep = list(df.columns) if keep is None else keep
    tmp = df.select(*[F.col(c) for c in keep], F.col(json_col).alias("__text"))
    tmp = with_parsed_json(tmp, "__text", schema, "__p")
    tmp = tmp.withColumn("__ok", _object_parsed(F.col("__p"), schema))
    cols = [F.col(c) for c in keep]
    for f in schema.fields:
        cols.append(F.when(F.col("__ok"), F.col("__p")[f.name]).alias(f.name))
    cols += [F.col("__ok").alias(ok_col), F.when(~F.col("__ok"), F.col("__text")).alias(corrupt_col)]
    return tmp.select(*cols)


def _object_parsed(parsed: Column, schema: T.StructType) -> Column:
    """True when a :func:`parse_json` result came from one JSON object.

    A syntax error or a non-object fills the corrupt field and leaves every field null;
    a type mismatch inside an object fills it too but keeps the other fields.
    """
    any_field = F.lit(False)
    for f in schema.fields:
        any_field = any_field | parsed[f.name].isNotNull()
    return F.coalesce(parsed.isNotNull() & (parsed[CORRUPT_FIELD].isNull() | any_field), F.lit(False))


def parsed_objects(df: DataFrame, json_col: str, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Only the rows whose text is a JSON object, as typed columns (no ok/corrupt columns)."""
    out = parse_json_records(df, json_col, schema, ok_col="__ok_row", corrupt_col="__bad_row", keep=keep)
    return out.where(F.col("__ok_row")).drop("__ok_row", "__bad_row")


def explode_json_path(
    df: DataFrame,
    json_col: str,
    path: str,
    element_schema: T.DataType,
    *,
    keep: list[str] | None = None,
    pos_col: str = "pos",
    element_col: str = "element",
) -> DataFrame:
    """One row per element of the array found at a dotted JSON ``path`` of each document.

    ``pos`` is the element's 0-based place in the array, and ``element`` the element read
    with ``element_schema``; an element of another kind gives null fields and costs no
    other element. A document that does not parse, lacks the path, or has a non-array
    there gives no rows. The schema declares only the path, so everything else in the
    document is skipped.
    """
    keep = [c for c in df.columns if c != json_col] if keep is None else keep
    schema = schemas.schema_at_path(path, T.ArrayType(T.StringType()))
    text = exact_numbers(json_col) if isinstance(element_schema, T.StructType) else F.col(json_col)
    parsed = parse_json(text, schema)
    array: Column = parsed
    for name in schemas.path_segments(path):
        array = array[name]
    texts = df.select(*[F.col(c) for c in keep], F.posexplode(array).alias(pos_col, "__element"))
    # Parsed inside a generator, so that later filters on the element do not parse it again.
    element = F.explode(F.array(parse_element("__element", element_schema)))
    return texts.select(*[F.col(c) for c in keep], pos_col, element.alias(element_col))


def tag_source(df: DataFrame, column: str, value: str) -> DataFrame:
    """Set ``column`` to the constant ``value`` on every row, replacing any value it had."""
    return df.withColumn(column, F.lit(value))


def select_match_keys(df: DataFrame, title_col: str = "title", key_col: str = "match_key") -> DataFrame:
    """The lower-cased title of every row, duplicates kept; null stays null."""
    return df.select(F.lower(F.col(title_col)).alias(key_col))


def key_by_column(df: DataFrame, column: str, key_col: str = "key") -> DataFrame:
    """Attach ``key`` equal to ``column`` exactly; the record is unchanged."""
    return df.withColumn(key_col, F.col(column))


def key_by_lowercase(df: DataFrame, column: str, key_col: str = "key") -> DataFrame:
    """Attach ``key``, the lower-cased ``column`` (no trimming or accent folding)."""
    return df.withColumn(key_col, F.lower(F.col(column)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate bags by column name, keeping every duplicate."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def compare_datasets(left: DataFrame, right: DataFrame, column: str = "line") -> DataFrame:
    """Values whose number of occurrences differs between two bags.

    Returns ``column, n_left, n_right`` for every distinct value counted differently; the
    bags are equal exactly when the result is empty. One aggregation over the union of
    both sides; partial aggregation collapses repeated values before the shuffle.
    """
    tagged = left.select(F.col(column).alias(column), F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(F.col(column).alias(column), F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = tagged.groupBy(column).agg(
        F.sum("_l").cast("bigint").alias("n_left"), F.sum("_r").cast("bigint").alias("n_right")
    )
    return counts.where(F.col("n_left") != F.col("n_right"))
