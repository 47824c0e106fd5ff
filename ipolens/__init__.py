"""IPO listing analytics on Spark: ingest landed exchange payloads, build the
wide issue table, compute listing returns, summarise them and train classifiers."""

__version__ = "0.1.0"
