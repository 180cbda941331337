"""Dense codes against Python's own sort."""

from pyspark.sql import functions as F

from promolens.operators.encoding import dense_sorted_codes


def test_codes_of_values_that_begin_alike(spark):
    ids = [f"customer-of-the-northern-region-{i * 7919 % 20011:06d}" for i in range(20000)]
    values = ids + ids[:50] + [None, "", "Zoë", "zz"]
    df = spark.createDataFrame([(v,) for v in values], "id string").repartition(7)
    coded = dense_sorted_codes(df, "id")
    expected = sorted(set(values) - {None}, key=str.encode)
    assert {r.id: r.code for r in coded.collect()} == {v: i + 1 for i, v in enumerate(expected)}
    assert coded.count() == len(expected)
    assert dense_sorted_codes(df.limit(0), "id").count() == 0


def test_ranges_split_a_common_prefix(spark):
    df = spark.range(40000).select(F.format_string("same-prefix-%08d", "id").alias("id"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small parts would be joined
    try:
        sizes = [r["count"] for r in dense_sorted_codes(df, "id").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(sizes) == 8 and max(sizes) < 10000
