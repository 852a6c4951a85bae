"""Session helpers: how rows are dealt to tasks."""

from userpulse import session


def test_tasks_grow_in_number_with_the_stored_input(spark, tmp_path, monkeypatch):
    spark.range(100_000).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    asked = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert session.spread(rows, "id").rdd.getNumPartitions() == asked
    monkeypatch.setattr(session, "TASK_BYTES", 10_000)
    assert session.spread(rows, "id").rdd.getNumPartitions() > 2 * asked
    monkeypatch.setattr(session, "MOST_TASKS", asked + 1)
    assert session.spread(rows, "id").rdd.getNumPartitions() == asked + 1
    assert session.spread(spark.createDataFrame([(1,)], "id long"), "id").rdd.getNumPartitions() == asked
