"""Simulate executor loss in a single JVM."""

import threading
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError

from clickloom.sources.files import get_java_class


@contextmanager
def losing_the_executor(spark, pause):
    """Repeatedly drop the executor's shuffle outputs and cached RDDs, backing off exponentially so jobs can finish."""
    spark_env = get_java_class(spark, "org.apache.spark.SparkEnv").get()
    stop_event = threading.Event()
    losses = []

    def simulate_losses():
        while not stop_event.wait(pause * 1.3 ** len(losses)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                with suppress(Py4JJavaError):
                    spark_env.blockManager().removeRdd(rdd_id)
            losses.append(True)

    thread = threading.Thread(target=simulate_losses)
    thread.start()
    try:
        yield losses
    finally:
        stop_event.set()
        thread.join()
