"""Kafka writer options; delivery itself needs a broker and is not run here."""

from __future__ import annotations

from ledgerline.sinks.kafka import KafkaTarget, kafka_writer_options


def test_options_quote_credentials_and_hide_them_from_repr():
    # Made-up credentials for the test.
    target = KafkaTarget("broker-1:9092,broker-2:9092", "client-events", 'user"x', "p\\a\"ss")
    options = kafka_writer_options(target)
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.mechanism"] == "PLAIN"
    assert options["topic"] == "client-events"
    assert options["kafka.bootstrap.servers"] == "broker-1:9092,broker-2:9092"
    assert options["kafka.sasl.jaas.config"] == (
        "org.apache.kafka.common.security.plain.PlainLoginModule required "
        'username="user\\"x" password="p\\\\a\\"ss";'
    )
    assert "p\\a" not in repr(target) and "user" not in repr(target)


def test_extra_options_pass_through():
    target = KafkaTarget("b:9092", "t", "u", "p", {"kafka.acks": "all"})
    assert kafka_writer_options(target)["kafka.acks"] == "all"
