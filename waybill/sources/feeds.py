"""Message and event feeds: Kafka topics and Parquet landing directories."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from waybill.runtime.files import is_file
from waybill.schemas import SHIPMENT_MESSAGES, TableSpec

MAX_TOPIC_PARTITIONS = 65_536


@dataclass(frozen=True)
class Folder:
    """A Parquet file, or a directory whose files arrive in feed order.

    Without ``files_per_batch``, each micro-batch reads all unprocessed files.
    """

    path: str
    spec: TableSpec = SHIPMENT_MESSAGES
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.spec.ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not is_file(spark, self.path):
            return reader.parquet(self.path)
        # The streaming file source rejects a single file path, but accepts a glob that matches it.
        parent, separator, filename = self.path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{filename}}}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.spec.ddl).parquet(self.path)

    def publish(self, df: DataFrame) -> None:
        self.spec.conform(df).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of messages keyed by shipment id. Requires the Spark Kafka connector.

    ``properties`` holds additional Kafka client settings, such as ``security.protocol``.
    """

    servers: str
    name: str
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = True
    messages_per_batch: int | None = None
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.properties}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def reader_options(self) -> dict[str, str]:
        options = {
            **self.client_options(),
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self.reader_options())
        )

    def publish(self, df: DataFrame) -> None:
        to_kafka_records(df).write.save(
            format="kafka", topic=self.name, **self.client_options()
        )


StreamSource = Folder | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the shipment message schema.

    Each key maps to one partition, so offsets give each shipment's arrival order. The partition
    number is included only to make ``message_seq`` unique.
    """
    return records.selectExpr(
        f"offset * {MAX_TOPIC_PARTITIONS} + partition AS message_seq",
        "string(key) AS message_key",
        "string(value) AS payload",
        "timestamp AS received_at",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with ``message_seq`` in a header.

    Consumers rely on offset order, so a single task sends all of a shipment's messages in sequence.
    Messages without a key need no ordering and are distributed across tasks.
    """
    partition_key = expr("coalesce(message_key, string(message_seq))")
    return (
        messages.repartition(partition_key)
        .sortWithinPartitions("message_seq")
        .selectExpr(
            "binary(message_key) AS key",
            "binary(payload) AS value",
            "array(struct('message_seq' AS key, binary(string(message_seq)) AS value)) AS headers",
        )
    )
