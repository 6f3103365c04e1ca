"""Tables that change in single steps: what readers see, and what a second run leaves."""

import pytest

from packline.operators import registry as rg
from packline.plans import registry_jobs
from packline.sources.sinks import RegistryTable
from packline.sources.versions import VersionedTable
from rows import at, seen, table


def pairs(df):
    return sorted(map(tuple, df.collect()), key=repr)


def rows(spark, *values):
    return spark.createDataFrame(list(values), "batch_id string, n long")


@pytest.mark.parametrize("by", [(), ("batch_id",)])
def test_replaced_keys_and_tables(spark, tmp_path, by):
    t = VersionedTable(spark, str(tmp_path / "t"), rows(spark, ("a", 1)).schema, by)
    assert pairs(t.read()) == []
    keys = rows(spark, ("a", 1), ("b", 1), (None, 1)).select("batch_id")
    t.replace(rows(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)), keys)
    before = t.read()
    assert pairs(t.append(rows(spark, ("b", 5)))) == [("b", 5)]
    t.replace(rows(spark, ("a", 6)), keys)  # b and null have no rows any more
    t.append(rows(spark, ("c", 7)))
    assert pairs(t.read()) == [("a", 6), ("c", 7)]
    assert pairs(before) == [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    t.replace(rows(spark, ("d", 8)))
    assert pairs(t.read()) == [("d", 8)]


def test_a_cut_off_or_overtaken_change_is_not_seen(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"), rows(spark, ("a", 1)).schema)
    t.append(rows(spark, ("a", 1)))
    rows(spark, ("x", 9)).write.parquet(f"{t.path}/table_change=00000001-cut-off")
    open(tmp_path / "t" / "_changes" / "00000001", "w").close()  # an entry that is still being written
    assert pairs(t.read()) == [("a", 1)]
    with pytest.raises(RuntimeError, match="another job"):
        t.replace(rows(spark, ("b", 2)))
    assert pairs(t.read()) == [("a", 1)]


def test_a_repaired_registry_takes_the_place_of_the_old_one(spark, tmp_path):
    stored = [("K1", "O1 ", 5, "Harbor"), ("K1", " O1\t", 1, "Harbor"), ("K1", "O0", 1, "North Pier"), ("K2", "o2", 3, "Harbor")]
    base = table(spark, "order_registry", [{"row_key": k, "order_number": n, "first_seen_at": at(t), "store": s} for k, n, t, s in stored])
    base.write.parquet(str(tmp_path / "base"))
    registry = RegistryTable(spark, str(tmp_path / "own"), (str(tmp_path / "base"),))
    repaired = rg.repaired_registry(registry.read())
    want = [("K1", "O1", seen(1), "Harbor"), ("K2", "o2", seen(3), "Harbor")]
    assert pairs(repaired) == [(*w, n) for w, n in zip(want, (3, 1))]
    registry.rewrite(repaired)
    assert pairs(registry.read()) == want
    assert {r.n_rows for r in rg.repaired_registry(registry.read()).collect()} == {1}
    registry.append(registry.read().where("row_key = 'K2'"))
    assert registry.read().count() == 3


def test_idle_refreshes_insert_each_waiting_order_once(spark, sf001, tmp_path):
    path = str(tmp_path / "registry")
    size = registry_jobs.registry_table(spark, sf001, path).read().count()
    inserted = registry_jobs.idle_registry_refresh(spark, sf001, path)
    assert inserted.count() == inserted.select("row_key").distinct().count() > 0
    assert registry_jobs.registry_table(spark, sf001, path).read().count() == size + inserted.count()
    assert registry_jobs.idle_registry_refresh(spark, sf001, path).count() == 0
