"""Stored outputs: atomic visibility, replacement by a later run, restart after a stop."""

import pytest

from polarlens.plans.analysis import OUTPUTS, run_analysis
from polarlens.sources import store


def test_newest_commit_wins_and_uncommitted_data_is_ignored(spark, scratch):
    a = spark.range(3)
    b = spark.range(5)
    store.write_output(a, scratch, "t", store.new_run_id())
    assert store.read_output(spark, scratch, "t").count() == 3
    store.write_output(b, scratch, "t", store.new_run_id())
    assert store.read_output(spark, scratch, "t").count() == 5
    # Data of an attempt that never committed stays invisible.
    spark.range(100).write.parquet(f"{scratch}/t/{store.new_run_id()}")
    assert store.read_output(spark, scratch, "t").count() == 5


def test_missing_output_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        store.read_output(spark, scratch, "nothing")


class Stop(RuntimeError):
    pass


def test_restart_after_a_stop_gives_the_uninterrupted_outputs(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    full = {r["output_name"]: r["row_count"]
            for r in run_analysis(spark, source, f"{scratch}/a").row_counts(spark).collect()}
    assert set(full) == set(OUTPUTS)

    seen = []

    def stop(name, _commit):
        seen.append(name)
        if len(seen) == 3:
            raise Stop(name)

    with pytest.raises(Stop):
        run_analysis(spark, source, f"{scratch}/b", on_commit=stop)
    resumed = run_analysis(spark, source, f"{scratch}/b", resume=True)
    # Outputs completed before the stop are reused, not written again.
    assert all(resumed.commits[n].run_id != resumed.run_id for n in seen)
    again = {r["output_name"]: r["row_count"] for r in resumed.row_counts(spark).collect()}
    assert again == full


def test_each_part_of_a_sorted_output_is_one_ordered_file(spark, scratch):
    rows = spark.range(400).selectExpr("cast(id % 4 as int) as topic", "pmod(xxhash64(id), 1000) as week").repartition(7)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        commit = store.write_output(rows, scratch, "series", store.new_run_id(), partition_by=("topic",), sort_within=("week",))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    files = spark.read.parquet(commit.path).inputFiles()
    assert len(files) == 4
    for file in files:
        weeks = [r["week"] for r in spark.read.parquet(file).collect()]
        assert weeks == sorted(weeks) and len(weeks) == 100


def test_sessions_with_the_same_checkpoint_folder_share_results():
    assert store.folder_of_all_sessions("file:/data/shared/0b5c-11") == "file:/data/shared"
    assert store.folder_of_all_sessions("file:/data/shared/lineage/7aa0-52/") == "file:/data/shared"
