"""Source tables stored as Parquet files in a lake folder.

Every read applies the table's declared schema (``replika.schemas``) so that downstream code
sees stable names and types. A declared column that the stored file lacks, or stores with a
different type, is an error rather than a silent NULL column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from replika.schemas import SCHEMAS
from replika.sources import fs


class SourceMissing(LookupError):
    """A source table the job needs does not exist."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _check_fits(name: str, stored: T.StructType, declared: T.StructType) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in stored_types:
            raise ValueError(f"{name}: declared column {field.name!r} is not stored")
        if stored_types[field.name] != field.dataType:
            raise TypeError(
                f"{name}: column {field.name!r} is stored as "
                f"{stored_types[field.name].simpleString()}, declared "
                f"{field.dataType.simpleString()}"
            )


def scan_table(
    spark: SparkSession, path: str, schema: T.StructType, name: str | None = None
) -> DataFrame:
    """Read a Parquet table with a declared schema, checking that every column fits it.

    The check reads the footers of all files, in a Spark job: a column stored with another type
    in any file is an error, and so is one that no file has. Values are returned unchanged: blanks, case,
    empty text and NULL stay as stored, and decimals keep their exact scale.
    """
    label = name or path
    if not fs.exists(spark, path):
        raise SourceMissing(f"source table {label} not found at {path}")
    stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    _check_fits(label, stored, schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` from lake folder ``root`` with its declared schema."""
    return scan_table(spark, table_path(root, name), SCHEMAS[name], name)


class LakeSources(Mapping):
    """The source tables of one lake folder, read lazily by name.

    ``overrides`` supplies tables that are not files in the folder (for example a table read
    over JDBC, or one composed from others); they take precedence over files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        overrides: Mapping[str, DataFrame] | None = None,
        names: Iterable[str] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})
        self._names = tuple(names) if names is not None else tuple(SCHEMAS)
        self._cache: dict[str, DataFrame] = {}

    def with_tables(self, **tables: DataFrame) -> "LakeSources":
        return LakeSources(self.spark, self.root, {**self._overrides, **tables}, self._names)

    def without(self, *names: str) -> "LakeSources":
        """A view of the same folder in which ``names`` count as missing."""
        keep = tuple(n for n in self._names if n not in names)
        over = {k: v for k, v in self._overrides.items() if k not in names}
        return LakeSources(self.spark, self.root, over, keep)

    def has(self, name: str) -> bool:
        if name in self._overrides:
            return True
        return name in self._names and fs.exists(self.spark, table_path(self.root, name))

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._names:
            raise SourceMissing(f"source table {name} is not available")
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def optional(self, name: str) -> DataFrame | None:
        """The table, or ``None`` when it does not exist."""
        return self.table(name) if self.has(name) else None

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self.table(name)
        except SourceMissing as exc:
            raise KeyError(name) from exc

    def __iter__(self):
        return iter(n for n in (*self._overrides, *self._names) if self.has(n))

    def __len__(self) -> int:
        return sum(1 for _ in self)
