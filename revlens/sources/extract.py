"""CSV sources: the strict typed load of raw files and the lenient import of extracts.

`load_csv` binds columns by position and fails the load on the first value that does not fit its type.
`import_extract` is lenient:

columns bind by header name, so reordered or extra columns are fine; a missing column is all NULL. A value
that does not convert becomes NULL instead of failing the load. Integer columns also take a decimal form with
a zero fraction ('12.0' is 12, '12.5' is NULL); dates take YYYY-MM-DD or M/D/YYYY. An unquoted empty field
is NULL; quoted text keeps its blanks and case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.dates import parse_date_text
from revlens.sources.export import NEVER_NULL_TEXT

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def lenient_cast(text: Column, dtype: T.DataType) -> Column:
    """Cast text to `dtype`, NULL where it does not convert."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, _INTEGRAL):
        as_decimal = text.try_cast(T.DecimalType(38, 10))
        whole = as_decimal == F.floor(as_decimal)
        return F.when(whole, as_decimal.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return parse_date_text(text)
    if isinstance(dtype, T.BooleanType):
        return F.lower(text).try_cast(dtype)
    return text.try_cast(dtype)


def import_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header-led UTF-8 CSV extract leniently into `schema`; one output row per data line."""
    raw = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
           .option("mode", "PERMISSIVE").option("encoding", "UTF-8").option("nullValue", NEVER_NULL_TEXT)
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    present = set(raw.columns)
    return raw.select(*[
        (lenient_cast(F.col(f"`{f.name}`"), f.dataType) if f.name in present else F.lit(None)).cast(f.dataType)
        .alias(f.name)
        for f in schema.fields])


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Strict typed scan of header-led UTF-8 CSV: columns bind by position, an unquoted empty field is NULL,
    and any value that does not convert to its column's type fails the load (ANSI casts)."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read.schema(text_schema).option("header", "true").option("escape", '"').option("multiLine", "true")
           .option("mode", "FAILFAST").option("encoding", "UTF-8").option("nullValue", NEVER_NULL_TEXT)
           .option("enforceSchema", "true").csv(path))
    return raw.select(*[(F.col(f.name) if isinstance(f.dataType, T.StringType) else
                         F.to_date(F.col(f.name), "yyyy-MM-dd") if isinstance(f.dataType, T.DateType) else
                         F.col(f.name).cast(f.dataType)).alias(f.name) for f in schema.fields])
