"""Versioned Parquet tables: appends, replacements, staging and newest ids."""

import pytest

from pricelake.schemas import STORE
from pricelake.sources import fs
from pricelake.sources import store as tables


def _rows(spark, ids):
    return spark.createDataFrame([(i, "s", f"l{i}", "2024-01-01", "10:00:00", "1.00") for i in ids], STORE)


def test_append_replace_and_newest_max(spark, tmp_path):
    root = str(tmp_path / "t")
    assert tables.newest_max(spark, root, "id", STORE) is None
    assert tables.ensure(spark, root, STORE) is True and tables.ensure(spark, root, STORE) is False
    tables.append(_rows(spark, [1, 2, 3]), root)
    tables.append(_rows(spark, []), root)
    assert tables.newest_max(spark, root, "id", STORE) == 3
    tables.append(_rows(spark, [4]), root)
    assert sorted(r["id"] for r in tables.read_table_version(spark, root, STORE).collect()) == [1, 2, 3, 4]
    old = tables.current_version(spark, root)
    tables.replace(_rows(spark, [9]), root)
    assert [r["id"] for r in tables.read_table_version(spark, root, STORE).collect()] == [9]
    # The previous version stays readable; no staging folder is left behind.
    assert sorted(r["id"] for r in spark.read.option("recursiveFileLookup", "true").parquet(old).collect()) == [
        1, 2, 3, 4]
    assert not [n for n in fs.list_names(spark, tables.current_version(spark, root)) if n.startswith("_staging")]


def test_hidden_staging_is_not_read(spark, tmp_path):
    root = str(tmp_path / "t")
    tables.append(_rows(spark, [1]), root)
    v = tables.current_version(spark, root)
    _rows(spark, [2]).write.parquet(f"{v}/_staging-unfinished")
    assert [r["id"] for r in tables.read_table_version(spark, root, STORE).collect()] == [1]


def test_failed_replacement_keeps_the_old_rows(spark, tmp_path):
    root = str(tmp_path / "kept")
    tables.replace(spark.range(3), root)
    broken = spark.range(5).selectExpr("if(id = 4, cast(raise_error('stop') as bigint), id) AS id")
    with pytest.raises(Exception, match="stop"):
        tables.replace(broken, root)
    assert tables.read_table_version(spark, root).count() == 3
