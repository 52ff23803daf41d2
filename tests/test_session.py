import pytest

from cuffline.session import preferring, run_concurrently

LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def test_preferred_conf_respects_session_values_and_resets_on_outermost_exit(spark):
    preferred_conf = {LISTING_PARALLELISM_CONF: "3", SHUFFLE_PARTITIONS_CONF: "3"}
    with preferring(spark, preferred_conf):
        with preferring(spark, preferred_conf):
            assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == "8"
        assert spark.conf.get(LISTING_PARALLELISM_CONF) == "3"
    assert spark.conf.get(LISTING_PARALLELISM_CONF, None) is None
    assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == "8"


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
