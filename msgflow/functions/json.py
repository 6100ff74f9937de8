"""JSON text in and out of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# A bare number with more digits, or a larger exponent, than a double surely keeps.
LONG_NUMBER = r"-?(?:[0-9.]{17,}+|[0-9.]++[eE][+-]?[0-9]{3,})"
# The look at the next character passes over strings quickly.
HAS_LONG_NUMBER = rf"[:,\[](?=[\s0-9.-])\s*{LONG_NUMBER}"
# All that may stand between two such numbers: punctuation, whole strings, other numbers.
_BETWEEN = rf'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-(?![0-9])|(?!{LONG_NUMBER})-?[0-9][0-9.eE+-]*+)*+'


def exact_numbers(text: Column) -> Column:
    """JSON text in which long bare numbers are quoted, so that reading them as text keeps every digit.

    Spark reads a bare decimal as a double first, which would round it.
    """
    quoted = F.regexp_replace(text, F.lit(rf"\G({_BETWEEN})({LONG_NUMBER}[0-9.eE+-]*+)"), F.lit('$1"$2"'))
    return F.when(text.rlike(HAS_LONG_NUMBER), quoted).otherwise(text)


def array_text(text: Column, key: str) -> Column:
    """What a JSON object holds under ``key`` as text, the long numbers of an array unrounded."""
    exact = F.to_json(F.try_variant_get(F.try_parse_json(text), f"$.{key}", "array<variant>"))
    return F.coalesce(F.when(text.rlike(HAS_LONG_NUMBER), exact), F.get_json_object(text, f"$.{key}"))


def pack_json(*columns: str | Column) -> Column:
    """Compact JSON object of the columns in order; NULL members are left out."""
    return F.to_json(F.struct(*columns))


def row_json(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The row as a compact JSON object in column order, NULL written as null."""
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def _default(dtype: T.DataType) -> Column | None:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.ArrayType):
        return F.array().cast(dtype)
    return None


def row_json_with_defaults(
    df: DataFrame, timestamp_format: str = "yyyy-MM-dd HH:mm:ss", columns: Sequence[str] | None = None
) -> Column:
    """The row as JSON with every member present: NULL becomes the default of
    its type ("" for text, 0 for numbers, false, []), times are formatted."""
    members = []
    for field in df.schema.fields:
        if columns and field.name not in columns:
            continue
        col = F.col(field.name)
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            col = F.coalesce(F.date_format(col, timestamp_format), F.lit(""))
        else:
            default = _default(field.dataType)
            if default is not None:
                col = F.coalesce(col, default)
        members.append(col.alias(field.name))
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def rows_to_json(df: DataFrame, output: str = "value") -> DataFrame:
    """Each row as one JSON text in column order, NULL members written as null."""
    return df.select(row_json(df).alias(output))


def rows_to_json_defaults(df: DataFrame, output: str = "json") -> DataFrame:
    """Each row as one JSON text with NULL written as its type's default."""
    return df.select(row_json_with_defaults(df).alias(output))


def explode_json_array(
    df: DataFrame, column: str, keep: Sequence[str] = (), output: str = "element", position: str = "pos"
) -> DataFrame:
    """One row per element of the JSON array text in ``column``, with its
    0-based position; elements stay JSON text (NULL for a JSON null). Text
    that is not an array gives no rows."""
    text = F.col(column)
    is_array = text.rlike(r"^\s*\[")
    plain = F.when(is_array, F.from_json(text, T.ArrayType(T.StringType())))
    typed = F.when(is_array, F.from_json(text, T.ArrayType(T.VariantType())))
    # Reading an element as text takes the quotes off a string and rounds long numbers; its typed form does not.
    # An array in which an object repeats a key has no typed form.
    better = lambda plain_text, value: F.when((F.schema_of_variant(value) == "STRING") | text.rlike(HAS_LONG_NUMBER), F.to_json(value)).otherwise(plain_text)
    elements = F.coalesce(F.zip_with(plain, typed, better), plain)
    exploded = df.select(*keep, F.posexplode(elements).alias(position, output))
    return exploded.select(*keep, F.col(position).cast("int").alias(position), output)


def extract_json_paths(text: str | Column, paths: Mapping[str, str]) -> list[Column]:
    """One text column per named JSON path (``$.a.b[0].c``); NULL when a path
    is missing or the text is not JSON. Numbers give their text."""
    return [F.get_json_object(text, path).alias(name) for name, path in paths.items()]


def extract_json_fields(text: str | Column, keys: Sequence[str]) -> Column:
    """Top-level keys of a JSON object as text in one pass (a generator:
    use inside ``select``). Objects and arrays stay JSON text."""
    return F.json_tuple(text, *keys)


def split_bracketed(text: str | Column) -> Column:
    """Strip the outer brackets of a JSON array text and cut it at every
    ``},{``, the ``}`` ending one piece and the ``{`` starting the next.

    This is the legacy text rule, kept for compatibility: it also cuts
    inside strings and nested arrays.
    """
    col = F.col(text) if isinstance(text, str) else text
    inner = F.regexp_extract(col, r"(?s)^\[(.*)\]$", 1)
    return F.split(inner, r"(?<=\}),(?=\{)")
