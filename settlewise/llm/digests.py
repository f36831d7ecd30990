"""SHA-256 of texts joined in order, where the joined text may be too long to hold."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_sha256(rows: DataFrame, key: str, order: Sequence[str], text: str, separator: str) -> DataFrame:
    """``key`` and ``sha256``: lowercase hex digest of a key's texts in UTF-8, joined by ``separator``.

    Texts stand in ascending ``order``; null texts count as empty, null keys form
    one group. The rows of a key pass through one task, since a digest is taken
    from start to end, but only one batch of them is held at a time.
    """
    schema = rows.select(key, F.lit("").alias("sha256")).schema
    glue = separator.encode("utf-8")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            keys, found = batch.column(0).to_pylist(), []
            for value, part in zip(keys, batch.column(1).to_pylist()):
                if running is None or value != current:
                    if running is not None:
                        found.append((current, running.hexdigest()))
                    current, running = value, hashlib.sha256()
                else:
                    running.update(glue)
                running.update((part or "").encode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], batch.schema.field(0).type), pa.array([d for _, d in found], pa.string())],
                names=[key, "sha256"],
            )
        if running is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([current], batch.schema.field(0).type), pa.array([running.hexdigest()], pa.string())], names=[key, "sha256"]
            )

    ordered = rows.repartition(key).sortWithinPartitions(key, *order)
    return ordered.select(key, text).mapInArrow(digest, schema)
