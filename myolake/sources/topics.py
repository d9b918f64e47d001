"""Kafka streaming sources for the change data capture (CDC) jobs.

Reading a topic requires Spark's `spark-sql-kafka-0-10` package on the cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

# A message ID stores the partition in this many low bits, with the offset above them.
_PARTITION_BITS = 16


def read_topic(
    spark: SparkSession, brokers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a topic from the earliest offset. A restarted job resumes from its checkpoint."""
    settings = {
        "kafka.bootstrap.servers": brokers,
        "startingOffsets": "earliest",
        **options,
    }
    return spark.readStream.format("kafka").options(subscribe=topic, **settings).load()


def to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the `customer_messages` schema.

    `message_id` is unique across partitions and increases within each. A customer's changes share
    a partition, so it orders them correctly.
    """
    message_id = shiftleft("offset", _PARTITION_BITS) + col("partition")
    return records.select(
        message_id.alias("message_id"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


def to_envelopes(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the `change_envelopes` schema."""
    return to_messages(records).toDF("envelope_id", "captured_at", "envelope")
