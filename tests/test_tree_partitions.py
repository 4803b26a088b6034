"""Tree fits send statistics from every partition, so their rows lie in few."""

from lapse.operators.learners import in_fixed_places


def test_more_rows_take_hardly_more_partitions(spark):
    few, many = (in_fixed_places(spark.range(n)) for n in (25_000, 320_000))
    assert few.rdd.getNumPartitions() == 3
    assert many.rdd.getNumPartitions() == 8
    assert many.distinct().count() == 320_000
