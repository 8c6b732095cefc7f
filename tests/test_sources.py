import tempfile

import pytest

from replika.schemas import SCHEMAS, schema_of
from replika.sources import LakeSources, SourceMissing, scan_table


def test_scan_keeps_values_exactly(spark, small):
    df = LakeSources(spark, small).table("bptmm120")
    assert df.schema == SCHEMAS["bptmm120"]
    raw = spark.read.parquet(f"{small}/bptmm120.parquet")
    assert df.exceptAll(raw.select(*df.columns)).count() == 0
    assert df.count() == raw.count()


def test_missing_source_is_an_error(spark):
    with pytest.raises(SourceMissing):
        LakeSources(spark, "/nonexistent").table("tdsls401")
    assert not LakeSources(spark, "/nonexistent").has("tdsls401")
    assert LakeSources(spark, "/nonexistent").optional("cprrp010") is None


def test_declared_type_mismatch_and_missing_column_fail(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("1", "x", 1.5)], "item string, unit string, conv double").write.parquet(
        f"{folder}/bad_type"
    )
    spark.createDataFrame([("1", "x")], "item string, unit string").write.parquet(f"{folder}/missing")
    with pytest.raises(TypeError):
        scan_table(spark, f"{folder}/bad_type", schema_of("tcibd003"))
    with pytest.raises(ValueError):
        scan_table(spark, f"{folder}/missing", schema_of("tcibd003"))
