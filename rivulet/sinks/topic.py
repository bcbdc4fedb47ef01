"""Topic sink: rows published as keyless messages (at least once, with a checkpoint)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None) -> StreamingQuery | None:
    """Publish ``value`` (and ``key``, null here) of ``messages`` to ``topic``.

    Streaming frames become a checkpointed query, so after a restart every message is
    published at least once; batch frames are written once and need no ``checkpoint``. Needs Spark's Kafka connector.
    """
    out = messages.select("key", "value")
    if messages.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
