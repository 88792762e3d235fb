"""Catalog tables and views stay readable while they are refreshed."""

import os
import threading

from pyspark.sql import functions as F

from tradelens.plans.canonical import materialize_table, materialize_view


def test_readers_find_the_table_during_every_refresh(spark, scratch):
    path, failures, seen, done = os.path.join(scratch, "tables", "swapped"), [], set(), threading.Event()

    def numbers(n):
        return spark.range(1000).select("id", F.lit(n).alias("n"))

    materialize_table(numbers(0), "refreshed_numbers", path)
    materialize_view(spark, "refreshed_evens", "SELECT * FROM refreshed_numbers WHERE id % 2 = 0")

    def read():
        while not done.is_set():
            try:
                for name, size in (("refreshed_numbers", 1000), ("refreshed_evens", 500)):
                    rows = spark.sql(f"SELECT n, count(*) AS size FROM {name} GROUP BY n").collect()
                    assert [r["size"] for r in rows] == [size]
                    seen.add(rows[0].n)
            except Exception as failure:
                failures.append(failure)

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 11):
        assert materialize_table(numbers(n), "refreshed_numbers", path).first().n == n
        materialize_view(spark, "refreshed_evens", f"SELECT * FROM refreshed_numbers WHERE id % 2 = 0 AND n >= {n - 1}")
    done.set()
    reader.join()
    assert not failures and len(seen) > 1


def test_a_table_can_change_its_columns_and_a_view_outlasts_the_session(spark, scratch):
    path = os.path.join(scratch, "tables", "changed")
    materialize_table(spark.range(3), "changed_numbers", path)
    materialize_view(spark, "changed_view", "SELECT count(*) AS n FROM changed_numbers")
    assert materialize_table(spark.range(4).withColumn("more", F.lit("x")), "changed_numbers", path).columns == ["id", "more"]
    assert spark.newSession().table("changed_view").first().n == 4
