"""Collect a job's input and shuffle metrics, and generate enough synthetic sentences to make them measurable."""

import json
from collections import Counter
from contextlib import contextmanager
from itertools import product
from random import Random

WORDS = ["".join(letters) for letters in product("bcfhkmp", repeat=3)]


def generate_terms(num_sentences, terms_per_sentence):
    rng = Random(11)
    return [
        rng.choices(
            WORDS, [1 / (rank + 5) for rank in range(len(WORDS))], k=terms_per_sentence
        )
        for _ in range(num_sentences)
    ]


@contextmanager
def shuffled(spark, folder):
    """Yield a Counter of Spark metrics for the block, populated on exit from an event log in ``folder``.

    The keys are ``bytes`` and ``rows`` (shuffle writes), ``stages`` (completed stages) and ``read`` (input rows).
    """
    jvm = spark.sparkContext._jvm
    scala_context = spark.sparkContext._jsc.sc()
    log_dir = folder / "events"
    log_dir.mkdir()
    conf = (
        scala_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        scala_context.hadoopConfiguration(),
    )
    listener.start()
    scala_context.addSparkListener(listener)
    metrics = Counter()
    try:
        yield metrics
    finally:
        scala_context.listenerBus().waitUntilEmpty()
        scala_context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "log").read_text().splitlines():
        event = json.loads(line)
        metrics["stages"] += event["Event"] == "SparkListenerStageCompleted"
        if shuffle_write := event.get("Task Metrics", {}).get("Shuffle Write Metrics"):
            metrics.update(
                bytes=shuffle_write["Shuffle Bytes Written"],
                rows=shuffle_write["Shuffle Records Written"],
            )
            metrics["read"] += event["Task Metrics"]["Input Metrics"]["Records Read"]
