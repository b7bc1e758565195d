"""SHA-256 over the rows of a group, joined in order, without holding the group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def joined_sha256(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], piece: Column, separator: str) -> DataFrame:
    """``keys`` and ``sha256``, the lower-case hex of each group's pieces joined by ``separator``.

    Spark sorts the rows, spilling where it must; the task reads them as a
    stream and remembers one running hash, however large the group is.
    """
    between = separator.encode()
    kind = rows.select(*keys).withColumn("sha256", F.lit("")).schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, running = None, None
        for batch in batches:
            done = []
            pieces = batch.column(len(keys))
            for i, key in enumerate(zip(*(batch.column(k).to_pylist() for k in range(len(keys))))):
                if key == group:
                    running.update(between)
                else:
                    if running:
                        done.append((*group, running.hexdigest()))
                    group, running = key, hashlib.sha256()
                running.update(pieces[i].as_buffer())
            yield _batch(done)
        if running:
            yield _batch([(*group, running.hexdigest())])

    def _batch(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = kind.names
    types = [{"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[f.dataType.simpleString()] for f in kind]
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.select(*keys, piece.cast("binary").alias("piece")).mapInArrow(digest, kind)
