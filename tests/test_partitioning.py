from panelkit.operators.partitioning import spread


def test_only_input_in_few_partitions_is_spread(spark):
    slots = spark.sparkContext.defaultParallelism
    nearly = spark.range(100, numPartitions=max(slots - 1, 1))
    assert spread(nearly) is nearly
    one = spread(spark.range(100, numPartitions=1))
    assert one.rdd.getNumPartitions() == (slots if slots > 2 else 1)
    assert one.count() == 100
