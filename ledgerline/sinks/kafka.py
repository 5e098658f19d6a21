"""Keyed messages to a Kafka topic over SASL_SSL with the PLAIN mechanism.

The writer needs Spark's Kafka connector on the classpath
(``spark-sql-kafka-0-10``). Brokers, topic and credentials come from the
caller; the JAAS line quotes them and is never logged or returned.
Delivery is at least once: a retried task sends its messages again, so
consumers deduplicate by key and event id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class KafkaTarget:
    bootstrap_servers: str
    topic: str
    username: str = field(repr=False)
    password: str = field(repr=False)
    extra_options: dict[str, str] = field(default_factory=dict)


def _jaas_quote(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'


def kafka_writer_options(target: KafkaTarget) -> dict[str, str]:
    """Writer options for an authenticated topic; holds the secret, do not log."""
    jaas = (
        "org.apache.kafka.common.security.plain.PlainLoginModule required "
        f"username={_jaas_quote(target.username)} password={_jaas_quote(target.password)};"
    )
    return {
        "kafka.bootstrap.servers": target.bootstrap_servers,
        "topic": target.topic,
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": jaas,
        "kafka.client.dns.lookup": "use_all_dns_ips",
        **target.extra_options,
    }


def publish_messages(messages: DataFrame, target: KafkaTarget) -> None:
    """Send each ``(key, value)`` row as one message; every task sends its own rows."""
    messages.select("key", "value").write.format("kafka").options(**kafka_writer_options(target)).save()
