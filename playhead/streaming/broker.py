"""End-to-end trial run of the application on a broker, from stored logs to published updates."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import CATALOG_TOPIC, EVENTS_TOPIC
from playhead.runtime import resolve_output_dir
from playhead.sinks.topics import KafkaTarget, Topic
from playhead.sources.loads import split_into_loads
from playhead.sources.tables import read_table
from playhead.sources.topics import KafkaSource
from playhead.streaming.app import (
    DEFAULT_NAMESPACE,
    PlaybackApp,
    of_topics,
    run_on_folders,
)
from playhead.streaming.feed import DEFAULT_NUM_DELIVERIES

log = logging.getLogger(__name__)

SERVERS_SETTING = "spark.playhead.kafka.servers"


def broker_topics_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    namespace: str | None = None,
    connector: str = "kafka",
) -> DataFrame:
    """Run the application from input topics to output topics and return every published update.

    Uses the Kafka cluster configured in `spark.playhead.kafka.servers`. If that is unset, logs a
    warning and falls back to directory-backed topics with no broker.

    On Kafka, the stored logs are replayed into namespaced input topics, so shared input topics are
    never written to. The namespace must be unused and is generated by default. The topics must
    already exist unless the cluster has topic auto-creation enabled.

    Unlike `playback_app`, this keeps superseded counts; `seq` orders the updates for each key.
    """
    servers = spark.conf.get(SERVERS_SETTING, None)
    if not servers:
        log.warning(
            "%s is not set, so topics are folders and no broker is used",
            SERVERS_SETTING,
        )
        namespace = namespace or DEFAULT_NAMESPACE
        app, file_sink = run_on_folders(
            spark, data_dir, target, deliveries, namespace=namespace
        )
        return of_topics(file_sink.updates, *app.topics.values())

    namespace = namespace or f"trial-{uuid.uuid4().hex[:8]}"
    events_topic = f"{namespace}.{EVENTS_TOPIC}"
    catalog_topic = f"{namespace}.{CATALOG_TOPIC}"
    source = KafkaSource(
        spark, servers, events_topic, catalog_topic, connector, replayed=True
    )
    kafka_sink = KafkaTarget(servers, connector)
    app = PlaybackApp(
        source, kafka_sink, f"{resolve_output_dir(spark, target)}/state", namespace
    )

    catalog_records = read_table(spark, data_dir, "catalog_records")
    kafka_sink.replay(catalog_records.withColumn("topic", F.lit(catalog_topic)))
    for batch_df in split_into_loads(
        read_table(spark, data_dir, "playback_records"), deliveries
    ):
        kafka_sink.replay(batch_df.withColumn("topic", F.lit(events_topic)))
        app.catch_up()

    def read_updates(topic: Topic) -> DataFrame:
        records = source.read(topic.name)
        return records.selectExpr("seq", "record_key AS key", "record_value AS value")

    return of_topics(read_updates, *app.topics.values())
