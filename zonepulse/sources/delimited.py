"""Reading landed comma-separated files under a schema that the caller supplies.

Every field is read as text and converted under the type that the schema gives its
column, so nothing is inferred and each column is checked: a record counts only if
every one of its values can be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonepulse.functions.rows import keep_where

_CLOCK = r"\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?"
_TIME = rf"^\d{{4}}-\d{{2}}-\d{{2}}(?:[T ]{_CLOCK})?$"
_ZONED_TIME = rf"^\d{{4}}-\d{{2}}-\d{{2}}[T ]{_CLOCK}(?:Z|[+-]\d{{2}}:\d{{2}})$"
_WHOLE = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)$"
_FLOAT = r"^(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]?Infinity)$"

# Which texts a type accepts; strings take any.
_FORMS = {
    T.ByteType: _WHOLE,
    T.ShortType: _WHOLE,
    T.IntegerType: _WHOLE,
    T.LongType: _WHOLE,
    T.DecimalType: _DECIMAL,
    T.FloatType: _FLOAT,
    T.DoubleType: _FLOAT,
    T.BooleanType: r"^(?i:true|false)$",
    T.DateType: r"^\d{4}-\d{2}-\d{2}$",
    T.TimestampNTZType: _TIME,
}

OPTIONS = {
    "mode": "DROPMALFORMED",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
    "encoding": "UTF-8",
}


def _typed(text: Column, kind: T.DataType) -> Column:
    """The value that ``text`` spells, or null; times without an offset are UTC."""
    if isinstance(kind, T.StringType):
        return F.when(text != "", text)
    if isinstance(kind, T.TimestampType):
        utc = F.when(text.rlike(_TIME), F.concat(text, F.when(F.length(text) > 10, "Z").otherwise("T00:00:00Z")))
        return F.when(text.rlike(_ZONED_TIME), text).otherwise(utc).try_cast(kind)
    return F.when(text.rlike(_FORMS[type(kind)]), text.try_cast(kind))


def read_files_with_schema(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Records of the comma-separated files at ``path`` that have a readable value in every column.

    Fields bind by position. A record is dropped if it has too few or too many fields, or if any
    is empty or doesn't spell a value of its column's type. Text comes back as
    written, with its spaces, quotes (doubled inside a quoted field), backslashes and
    quoted line breaks, and numbers to the last bit. Repeated records all stay. Each
    file's first record is a header unless ``header`` is false.

    A missing path raises, and so does a schema with a type that one field can't hold. As quoted
    fields may break lines, a file is read by one task; many files spread over many.
    """
    wrong = [f.name for f in schema.fields if not isinstance(f.dataType, (T.StringType, T.TimestampType, *_FORMS))]
    if wrong or not schema.fields:
        raise ValueError(f"columns that a delimited file can't hold: {wrong}" if wrong else "the schema has no columns")
    # Plain names keep two columns of one name apart until the values are typed.
    texts = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(schema.fields))])
    raw = spark.read.schema(texts).options(**OPTIONS, header=str(header).lower()).csv(path)
    typed = raw.select(*[_typed(F.col(f"_{i}"), f.dataType).alias(f"_{i}") for i, f in enumerate(schema.fields)])
    complete = F.lit(True)
    for name in texts.names:
        complete = complete & F.col(name).isNotNull()
    return keep_where(typed, complete).toDF(*schema.names)
