"""Tables read back as they were written, and an existing path is left alone."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from bizmetrics.sources.tables import export_table, load_table

SCHEMA = "id bigint, name string, price double, kind string"
ROWS = [(1, 'quoted "name", with comma', 1.5, "a"), (2, None, None, "b"), (3, "\u0451", 0.1, "a")]


@pytest.mark.parametrize("kind, options", [("parquet", {}), ("csv", {"header": True, "escape": "\\"})])
@pytest.mark.parametrize("partition_by", [(), ("kind",)])
def test_round_trip_and_existing_path(spark, scratch_dir, kind, options, partition_by):
    df, path = spark.createDataFrame(ROWS, SCHEMA), f"{scratch_dir}/out"
    assert export_table(df, path, kind, partition_by) == path
    back = load_table(spark, path, kind, SCHEMA, **options).select(df.columns)
    assert sorted(map(tuple, back.collect())) == ROWS
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_table(df, path, kind)
    assert load_table(spark, path, kind, SCHEMA, **options).count() == len(ROWS)
