import datetime as dt
from decimal import Decimal

from replika.schemas import SCHEMAS


def D(x) -> Decimal:
    return Decimal(str(x))


T1 = dt.datetime(2024, 1, 1, 8, 0)
T2 = dt.datetime(2024, 1, 2, 8, 0)
T3 = dt.datetime(2024, 1, 3, 8, 0)
EPOCH = dt.datetime(1970, 1, 1)


def table(spark, name, rows):
    """A DataFrame with the declared schema of ``name``; rows are dicts of the columns given."""
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def as_set(df, *cols):
    sel = df.select(*cols) if cols else df
    return sorted(tuple(r) for r in sel.collect())
