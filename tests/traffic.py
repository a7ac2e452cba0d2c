"""Test helper for measuring shuffle write volume."""


def measure_shuffle_write_bytes(spark, action) -> int:
    """Run an action and return the number of bytes its tasks write to shuffle files."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
