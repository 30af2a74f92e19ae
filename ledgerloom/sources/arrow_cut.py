"""Cutting whole files into fixed-length records on Arrow buffers.

Spark copies a binary value each time an expression reads it, so slicing a
file into records with built-in expressions copies the file once per record.
Here each file's bytes are viewed as a ``FixedSizeBinary`` array over the
same buffer (no copy), sliced into bounded output batches and handed back to
Spark as Arrow.  Only whole files with a whole number of records arrive here.

This module imports nothing from its package, so Spark can ship it to Python
workers by value.
"""

from __future__ import annotations

import sys

import pyarrow as pa


def cutter(record_length: int, keep: tuple[str, ...], batch_records: int):
    """A ``mapInArrow`` function: listing batches in, record batches out."""

    def cut(batches):
        for batch in batches:
            paths = batch.column("path")
            contents = batch.column("content")
            kept = [batch.column(name) for name in keep]
            for i in range(batch.num_rows):
                content = contents[i].as_buffer()
                if content is None:
                    continue
                count = len(content) // record_length
                if count == 0:
                    continue
                view = pa.FixedSizeBinaryArray.from_buffers(pa.binary(record_length), count, [None, content])
                path = paths[i].as_py()
                extra = [col[i].as_py() for col in kept]
                for start in range(0, count, batch_records):
                    size = min(batch_records, count - start)
                    records = view.slice(start, size).cast(pa.binary())
                    columns = [
                        pa.array([path] * size, pa.string()),
                        pa.array(range(start, start + size), pa.int64()),
                        records,
                    ]
                    columns += [pa.array([value] * size, col.type) for value, col in zip(extra, kept)]
                    yield pa.RecordBatch.from_arrays(columns, names=["file", "record_no", "record", *keep])

    return cut


def ship_by_value() -> None:
    """Let Spark pickle this module's functions by value for its Python workers."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
