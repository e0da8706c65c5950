"""Structured Streaming jobs.

Each job reads the files of its input tables as they arrive. By default it processes all available
data, stops and returns its output table. With a trigger interval in `every`, such as "1 minute", it
keeps running. When restarted with the same `out_dir`, it resumes from its checkpoint.

No job sets a watermark, because a booking may be exported weeks late and must still be counted.
State therefore grows with the number of keys, and is kept in the RocksDB state store.

Use `keyed.read_keyed_table` to read tables with one row per key.
"""
