"""Repairing a copy by checksums of id ranges, against a full comparison."""

from collections import Counter

from tidemark.loads import reconcile as R
from tidemark.session import fresh_database, session_conf

SCHEMA = "id long, value string, note string"


def test_repair_finds_and_mends_exactly_what_differs(spark):
    # Rows made up for the test: a hot id, repeated rows, NULLs, and an id range that the source has lost.
    source = [(i, f"v{i}", None) for i in range(0, 5000, 3)] + [(42, "hot", "x")] * 30 + [(None, "no id", None), (-7, None, "swapped")]
    copy = [(i, f"v{i}", None) for i in range(0, 4000, 3) if i % 500] + [(42, "hot", "x")] * 28 + [(-7, "swapped", None), (90_000, "gone", None)]
    table = f"{fresh_database(spark, 'repair')}.copy"
    df = spark.createDataFrame(source, SCHEMA)
    R.save_in_ranges(spark.createDataFrame(copy, SCHEMA), table, width=1000)

    want, have = Counter(source), Counter(copy)
    expected = {}
    for side, rows in ((0, want - have), (1, have - want)):
        for row, n in rows.items():
            expected.setdefault(row[0], [0, 0])[side] += n
    assert {r[0]: [r[1], r[2]] for r in R.repair_copy(df, table, width=1000).collect()} == expected
    assert Counter(map(tuple, spark.table(table).select("id", "value", "note").collect())) == want
    assert R.repair_copy(df, table, width=1000).collect() == []


def test_ranges_that_agree_are_not_written(spark):
    rows = [(i, f"v{i}", None) for i in range(3000)]
    table = f"{fresh_database(spark, 'repair')}.copy"
    R.save_in_ranges(spark.createDataFrame(rows, SCHEMA), table, width=1000)
    files = lambda: {f for f in spark.table(table).select("_metadata.file_path", "_range").distinct().collect()}
    before = files()
    R.repair_copy(spark.createDataFrame([*rows[:1500], (1500, "new", None), *rows[1501:]], SCHEMA), table, width=1000)
    assert {f["_range"] for f in before - files()} == {1}


def test_a_copy_of_many_ranges_is_listed_and_read_by_few_tasks(spark):
    context = spark.sparkContext
    few = 4 * context.defaultParallelism
    df = spark.createDataFrame([(i * 10, f"v{i}", None) for i in range(few + 20)], SCHEMA)
    table = f"{fresh_database(spark, 'repair')}.copy"
    context.setJobGroup(table, "save and repair")
    try:
        with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
            R.save_in_ranges(df, table, width=10)
            assert R.repair_copy(df, table, width=10).collect() == []
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        context.setLocalProperty("spark.job.description", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(table) for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) <= few
