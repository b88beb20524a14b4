"""Column-level helpers shared by the operators: sort keys, key comparison
and the graph-database type names of Spark types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def quote(name: str) -> str:
    """Backtick-quote a column name for use in ``F.col``/SQL text."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def is_integral(dt: T.DataType) -> bool:
    if isinstance(dt, INTEGRAL_TYPES):
        return True
    return isinstance(dt, T.DecimalType) and dt.scale == 0


def type_family(dt: T.DataType) -> str:
    if is_integral(dt) or isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "number"
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return "string"
    return dt.simpleString()


def comparable(a: T.DataType, b: T.DataType) -> bool:
    """Whether two key types can be compared as raw values without a cast
    error under ANSI mode (an integer key never equals a string key)."""
    return type_family(a) == type_family(b)


def key_equal(left: Column, left_type: T.DataType, right: Column, right_type: T.DataType) -> Column:
    """Exact key equality; keys of different families are compared as text."""
    if comparable(left_type, right_type):
        return left == right
    return left.cast("string") == right.cast("string")


def sort_key(c: Column, dt: T.DataType) -> Column:
    """Ascending sort expression with nulls last.

    Spark orders NaN above every number and strings by UTF-8 bytes (that is,
    by code point), which are the orders the CSR uses.  Maps are not
    orderable, so they sort by their JSON text.
    """
    if isinstance(dt, T.MapType) or _contains_map(dt):
        return F.to_json(c).asc_nulls_last()
    return c.asc_nulls_last()


def _contains_map(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.ArrayType):
        return _contains_map(dt.elementType)
    if isinstance(dt, T.StructType):
        return any(_contains_map(f.dataType) for f in dt.fields)
    return False


def sort_keys(schema: T.StructType, names: list[str]) -> list[Column]:
    return [sort_key(col(n), schema[n].dataType) for n in names]


# Graph-database type names for Spark types, as declared in schema.cypher:
# BIGINT INT64, INT INT32, SMALLINT INT16, TINYINT INT8, DOUBLE DOUBLE,
# FLOAT FLOAT, BOOLEAN BOOL, STRING STRING, DATE DATE, TIMESTAMP_NTZ TIMESTAMP,
# BINARY BLOB; every other type is declared STRING while the data keeps its type.
CYPHER_TYPE_NAMES = {
    "BIGINT": "INT64",
    "INT": "INT32",
    "SMALLINT": "INT16",
    "TINYINT": "INT8",
    "DOUBLE": "DOUBLE",
    "FLOAT": "FLOAT",
    "BOOLEAN": "BOOL",
    "STRING": "STRING",
    "DATE": "DATE",
    "TIMESTAMP_NTZ": "TIMESTAMP",
    "BINARY": "BLOB",
}


def spark_type_name(dt: T.DataType) -> str:
    """Spark's SQL name of a type in upper case, e.g. DECIMAL(10,2)."""
    if isinstance(dt, (T.CharType, T.VarcharType)):
        return "STRING"
    return dt.simpleString().upper()


def cypher_type(dt: T.DataType) -> str:
    return CYPHER_TYPE_NAMES.get(spark_type_name(dt), "STRING")
