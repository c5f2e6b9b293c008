from clickscope.runtime import MIN_SHUFFLE_PARTITIONS, apply_conf, scaled_conf


def test_scaled_partitions_follow_input_size():
    mib = 1024 * 1024
    assert scaled_conf(0)["spark.sql.shuffle.partitions"] == str(MIN_SHUFFLE_PARTITIONS)
    assert scaled_conf(1000 * 256 * mib)["spark.sql.shuffle.partitions"] == "1000"
    assert scaled_conf(1000 * 256 * mib + 1)["spark.sql.shuffle.partitions"] == "1001"
    assert scaled_conf(100 * 10**12)["spark.sql.shuffle.partitions"] == str(-(-100 * 10**12 // (256 * mib)))


def test_apply_conf_sets_runtime_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    conf = scaled_conf(10**9)
    apply_conf(spark, conf)
    try:
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == conf["spark.sql.files.maxPartitionBytes"]
        assert spark.conf.get("spark.sql.shuffle.partitions") == conf["spark.sql.shuffle.partitions"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
