"""Table replacement, appends, partition overwrites, bucketing and the gate."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from explained import plan_text
from scoreline.plans import loads
from scoreline.plans.loads import load_csv, load_dimension, merge_into, new_store
from scoreline.plans.quality import check_not_empty
from scoreline.schemas import TEAM, USERS


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_failed_load_keeps_previous_rows(spark, scratch_dir):
    store = new_store(spark, "case")
    good = _write(scratch_dir, "good.csv", "x,y,z,a,b\n1,10,,Alder,ALD\n2,20,5,Birch,BIR\n")
    assert load_csv(store, good, TEAM).count() == 2
    for bad in ["x,y,z,a,b\nzz,10,1,Cedar,CED\n", "x,y,z,a,b\n1,10,1,Cedar\n",
                "x,y,z,a,b\n1,10,1,Cedar,CED,extra\n", "x,y,z,a,b\n\n1,10,1,Cedar,CED\n",
                'x,y,z,a,b\n1,10,1,"Ce\n\ndar",CED\n \t\n2,10,1,"Dog""wood",DOG\n']:
        path = _write(scratch_dir, f"bad{len(bad)}.csv", bad)
        with pytest.raises(Exception):
            load_csv(store, path, TEAM)
        rows = sorted(r["team_long_name"] for r in store.read("team").collect())
        assert rows == ["Alder", "Birch"]


def test_blank_lines_inside_quotes_are_text(spark, scratch_dir):
    path = _write(scratch_dir, "lines.csv", 'x,y,z,a,b\n1,10,1,"Ce\n\ndar ""x""\n\n",CED\n2,10,1,Elm,ELM')
    got = load_csv(new_store(spark, "lines"), path, TEAM)
    assert sorted(r["team_long_name"] for r in got.collect()) == ['Ce\n\ndar "x"\n\n', "Elm"]


def test_replace_then_append_then_replace(spark):
    store = new_store(spark, "dims")
    dim = spark.createDataFrame([(1, "A", "B", "F", "free"), (1, "A", "B", "F", "paid")],
                                USERS.schema)
    assert load_dimension(store, "users", dim, USERS).count() == 2
    assert load_dimension(store, "users", dim, USERS).count() == 4
    assert load_dimension(store, "users", dim, USERS, replace=True).count() == 2
    bad = spark.createDataFrame([(None, "A", "B", "F", "free")], USERS.schema)
    with pytest.raises(Exception):
        load_dimension(store, "users", bad, USERS, replace=True)
    assert store.read("users").count() == 2


def test_merge_is_idempotent(spark):
    store = new_store(spark, "merge")
    first = spark.createDataFrame([(1, "free"), (2, "free")], "userid long, level string")
    update = spark.createDataFrame([(2, "paid"), (3, "free")], "userid long, level string")
    merge_into(store, "users_current", first, "userid")
    once = sorted(tuple(r) for r in merge_into(store, "users_current", update, "userid").collect())
    twice = sorted(tuple(r) for r in merge_into(store, "users_current", update, "userid").collect())
    assert once == twice == [(1, "free"), (2, "paid"), (3, "free")]


def test_partition_overwrite_touches_only_given_partitions(spark):
    store = new_store(spark, "parts")
    df = spark.createDataFrame([(1, "2014/2015", 3), (1, "2015/2016", 4), (2, "2015/2016", 5)],
                               "league_id long, season string, v long")
    store.replace("t", df, partition_by=("league_id", "season"))
    store.overwrite_partitions("t", spark.createDataFrame([(1, "2015/2016", 9)],
                                                          "league_id long, season string, v long"))
    got = sorted((r["league_id"], r["season"], r["v"]) for r in store.read("t").collect())
    assert got == [(1, "2014/2015", 3), (1, "2015/2016", 9), (2, "2015/2016", 5)]
    plan = plan_text(store.read("t").where(F.col("season") == "2014/2015"))
    assert "PartitionFilters" in plan and "2014/2015" in plan


def test_bucketed_table_window_needs_no_shuffle(spark):
    store = new_store(spark, "buckets")
    df = spark.range(1000).select((F.col("id") % 7).alias("league_id"), F.col("id").alias("v"))
    from scoreline.plans.loads import write_bucketed
    t = write_bucketed(store, "m", df, "league_id", 4)
    w = Window.partitionBy("league_id").orderBy("v")
    plan = plan_text(t.select(F.sum("v").over(w)))
    assert "Exchange" not in plan


def test_gate_names_first_empty_table(spark):
    full = spark.range(3)
    empty = spark.range(0)
    with pytest.raises(ValueError, match="table second"):
        check_not_empty(spark, [("first", full), ("second", empty), ("third", empty)])
    assert check_not_empty(spark, []).count() == 0
    rows = check_not_empty(spark, [("a", full)]).collect()
    assert [(r["table_name"], r["row_count"], r["passed"]) for r in rows] == [("a", 3, True)]


def test_bucketed_replace_switches_in_place(spark):
    from scoreline.plans.loads import write_bucketed
    store = new_store(spark, "rebucket")
    first = spark.range(100).select((F.col("id") % 5).alias("league_id"), F.col("id").alias("v"))
    write_bucketed(store, "m", first, "league_id", 4)
    second = spark.range(40).select((F.col("id") % 5).alias("league_id"), F.col("id").alias("v"))
    t = write_bucketed(store, "m", second, "league_id", 4)
    assert t.count() == 40
    w = Window.partitionBy("league_id").orderBy("v")
    plan = plan_text(t.select(F.sum("v").over(w)))
    assert "Exchange" not in plan
    names = [r.name for r in spark.catalog.listTables(store.database)]
    assert names == ["m"]


def failing(df):
    """``df`` with a row that fails when it is computed, after others were written."""
    return df.where(F.when(F.col("v") == 3, F.raise_error(F.lit("made to fail"))).isNull())


@pytest.mark.parametrize("put", ["replace", "publish"])
def test_partitioned_rows_stay_readable_until_all_new_ones_are_there(spark, put):
    store = new_store(spark, "switch")
    old = spark.range(6).select((F.col("id") % 2).cast("string").alias("p"), F.col("id").alias("v"))
    new = spark.range(10, 13).select(F.lit("2015/2016").alias("p"), F.col("id").alias("v"))
    getattr(store, put)("t", old, partition_by=("p",))
    begun = store.read("t")
    with pytest.raises(Exception, match="made to fail"):
        getattr(store, put)("t", failing(old), partition_by=("p",))
    assert sorted(r.v for r in store.read("t").collect()) == [0, 1, 2, 3, 4, 5]
    getattr(store, put)("t", new, partition_by=("p",))
    assert sorted((r.p, r.v) for r in store.read("t").collect()) == [("2015/2016", v) for v in (10, 11, 12)]
    assert sorted(r.v for r in begun.collect()) == [0, 1, 2, 3, 4, 5]  # a read begun before the switch
    plan = plan_text(store.read("t").where(F.col("p") == "2015/2016"))
    assert "PartitionFilters: [isnotnull(p" in plan


def test_published_rows_may_have_new_columns(spark):
    store = new_store(spark, "columns")
    store.publish("t", spark.range(3))
    store.publish("t", spark.range(2).select(F.lit("x").alias("name"), "id"))
    assert [tuple(r) for r in store.read("t").orderBy("id").collect()] == [("x", 0), ("x", 1)]


@pytest.mark.parametrize("columns", [("v", "p"), ("p", "v")])
def test_second_replace_of_a_partitioned_table_serves_the_new_rows(spark, columns):
    store = loads.new_store(spark, "again")
    for rows in ([(1, 1), (2, 2)], [(10, 2), (20, 3)]):
        df = spark.createDataFrame(rows, "v int, p int").select(*columns)
        store.replace("t", df, partition_by=("p",))
        assert sorted(tuple(r) for r in store.read("t").select("v", "p").collect()) == rows
    loads.clear_table(store, "t")
    assert store.read("t").count() == 0
    assert [c.name for c in spark.catalog.listColumns(f"{store.database}.t") if c.isPartition] == ["p"]


def test_changed_match_without_a_league_fails_the_refresh(spark):
    changed = spark.createDataFrame([(None, "2015/2016")], "league_id long, season string")
    with pytest.raises(ValueError, match="without a league"):
        loads.refresh_league_seasons(None, "t", None, None, None, changed)
