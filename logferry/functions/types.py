"""Declared field types of a job spec and their Spark types.

A spec declares each payload field with a type name.  Names are trimmed and
compared case-insensitively; ``decimal(p,s)`` needs both arguments.  Anything
else - Spark's own ``bigint``, a bare ``decimal``, nested types - is refused.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Supported type names and the Spark type each one decodes to.
SIMPLE_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "long": T.LongType(),
    "integer": T.IntegerType(),
    "int": T.IntegerType(),
    "short": T.ShortType(),
    "byte": T.ByteType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "binary": T.BinaryType(),
}

_DECIMAL = re.compile(r"^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$")
_DECIMAL_SQL = r"^decimal\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\)$"
MAX_PRECISION = 38


class UnsupportedType(ValueError):
    pass


def resolve_type(name: str) -> T.DataType:
    """The Spark type of a declared type name, or :class:`UnsupportedType`."""
    norm = name.strip().lower()
    if norm in SIMPLE_TYPES:
        return SIMPLE_TYPES[norm]
    m = _DECIMAL.match(norm)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        if 1 <= p <= MAX_PRECISION and s <= p:
            return T.DecimalType(p, s)
    raise UnsupportedType(f"unsupported type name {name!r}")


def resolved_type_name(type_col: Column) -> Column:
    """Spark SQL name (``bigint``, ``decimal(12,2)``...) of a declared type name; NULL if unsupported.

    The same rule as :func:`resolve_type`, as a column expression so that spec
    tables are validated by Spark itself.
    """
    norm = F.lower(F.regexp_replace(type_col, r"^\s+|\s+$", ""))
    simple = F.create_map(*[x for k, v in SIMPLE_TYPES.items()
                            for x in (F.lit(k), F.lit(v.simpleString()))])
    p = F.regexp_extract(norm, _DECIMAL_SQL, 1)
    s = F.regexp_extract(norm, _DECIMAL_SQL, 2)
    pi, si = p.try_cast("int"), s.try_cast("int")
    decimal = F.when(
        norm.rlike(_DECIMAL_SQL) & (pi >= 1) & (pi <= MAX_PRECISION) & (si <= pi),
        F.concat(F.lit("decimal("), pi.cast("string"), F.lit(","), si.cast("string"), F.lit(")")))
    return F.coalesce(simple[norm], decimal)
