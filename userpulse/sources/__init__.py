"""Readers and writers for the raw inputs: stored tables, text files and Kafka topics."""

from userpulse.sources.tables import read_table, table_path
from userpulse.sources.kafka import read_kafka, publish_values

__all__ = [
    "read_table",
    "table_path",
    "read_kafka",
    "publish_values",
]
