"""Sinks into external stores: relational tables over JDBC, an expiring set
store, and a message topic.

Connection details always come from the caller.  Writes happen on the
executors, one connection per partition; only statements without data (a
delete of one batch's rows) run from the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import batched, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class JdbcBatchAppender:
    """``foreachBatch`` callable appending each micro-batch to a JDBC table
    exactly once.

    Rows carry the micro-batch id in ``batch_column``.  Before appending, the
    rows of that batch id are deleted, so a batch retried after a partial
    write replaces its own rows instead of inserting them twice.  The table
    has no upsert: the same person may appear in many rows.
    """

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_column: str = "batch_id"):
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.batch_column = batch_column

    def _delete_batch(self, spark, batch_id: int) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            meta = conn.getMetaData()
            schema, _, name = self.table.rpartition(".")
            exists = any(meta.getTables(None, case(schema) or None, case(name), None).next() for case in (str, str.upper))
            if exists:
                stmt = conn.prepareStatement(f"DELETE FROM {self.table} WHERE {self.batch_column} = ?")
                stmt.setLong(1, batch_id)
                stmt.executeUpdate()
                stmt.close()
        finally:
            conn.close()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._delete_batch(batch.sparkSession, batch_id)
        (batch.withColumn(self.batch_column, F.lit(batch_id).cast("long"))
         .write.jdbc(self.url, self.table, mode="append", properties=self.properties))


def write_expiring_sets(members: DataFrame, ttl_seconds: int, client_factory: Callable[[], object],
                        set_key: str = "set_key", member: str = "member") -> None:
    """Add every ``member`` to the set its row names in ``set_key`` and give a
    set a time-to-live only when it has none, so later writes never extend it.

    ``client_factory`` builds a client with ``sadd(key, *members)`` and
    ``expire(key, seconds, nx=True)`` (set only when no expiry exists, as
    redis-py offers).  Each partition makes one client and sends up to 1,000
    members of a set in one call.
    """

    def write_partition(rows: Iterable) -> None:
        client = None
        for key, of_set in groupby(rows, key=lambda row: row[set_key]):
            for group in batched((row[member] for row in of_set), 1000):
                client = client or client_factory()
                client.sadd(key, *group)
                client.expire(key, ttl_seconds, nx=True)

    members.select(set_key, member).distinct().sortWithinPartitions(set_key).foreachPartition(write_partition)


def write_set_generations(members: DataFrame, name: str, ttl_seconds: int,
                          client_factory: Callable[[], object]) -> None:
    """Write (generation_start, member) rows, each generation to a set of its
    own named ``<name>:<start in epoch seconds>``, so that a new generation never
    mixes with one that is about to expire."""
    key = F.concat(F.lit(f"{name}:"), F.unix_seconds("generation_start").cast("string"))
    write_expiring_sets(members.select(key.alias("set_key"), "member"), ttl_seconds, client_factory)


def publish_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str,
                     value: str = "value", key: str | None = None) -> None:
    """Publish ``value`` (and optionally ``key``) to a Kafka topic.  Needs the
    Spark Kafka connector on the classpath; without a key the messages are
    keyless."""
    cols = [F.col(value).cast("string").alias("value")]
    if key is not None:
        cols.append(F.col(key).cast("string").alias("key"))
    (messages.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def read_topic(spark, bootstrap_servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """Topic values as strings from the earliest offset, with partition,
    offset and broker time (the shape of the ``access_lines`` table)."""
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("line"))
