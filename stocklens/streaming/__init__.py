"""Structured Streaming jobs.

Each job is a function that returns a ``DataStreamWriter``. Start it with a checkpoint location
to keep it running, or pass it to ``runner.run_available_now`` to process available data and stop.

No job sets a watermark: ERP records can arrive months late or with mistyped years, and must not
be dropped. State therefore never expires, so ``build_session`` uses the RocksDB state store.
"""
