"""Incremental jobs built on Structured Streaming.

Each call processes the files that landed since the last call with the same ``output_dir``, then
returns the table it maintains. ``files_per_batch`` splits a backlog into several micro-batches.

Files are processed in modification time order, which copying can change. The jobs therefore do not
rely on watermarks: no row is dropped as late data, regardless of file order.
"""
