"""Writers for files, JDBC databases, Kafka and the console."""

from riverbed.sinks.files import write_csv, write_pairs_text, write_quarantine
from riverbed.sinks.streams import write_batches, write_console, write_kafka

__all__ = [
    
     "write_batches", "write_console", "write_csv",
    "write_kafka", "write_pairs_text", "write_quarantine",
]
