"""Files of token ids as length-delimited binary records with an offset index.

A record frames one document: the payload's length (8 bytes), a masked checksum
of these bytes (4), the payload, and its masked checksum (4), all little-endian.
The payload is the document's id (8 bytes, signed) and its token ids, two bytes
each if the vocabulary allows and four if not. Beside each ``.tokens`` file, an
``.index`` file holds the 8-byte offset of every record, so that a reader can
fetch records in any order. Checksums are CRC-32, masked so that the checksum of
data that holds checksums stays telling.

Documents are written in ascending order of doc_id, one file per task. A task
writes under a name of its own and reports it at its end; only reported files
are in the manifest, so a repeated or lost task leaves no trace in the result.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.bpe import encoder, tokenizer_json

END_ID = 1


def masked_checksum(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join([
        length, masked_checksum(length).to_bytes(4, "little"), payload, masked_checksum(payload).to_bytes(4, "little"),
    ])


def read_record(stream) -> bytes | None:
    """The next payload, or None at the end of the file; a wrong checksum or a cut record raises ValueError."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_checksum(head[:8]) != int.from_bytes(head[8:], "little"):
        raise ValueError("damaged record length")
    n = int.from_bytes(head[:8], "little")
    body = stream.read(n + 4)
    if len(body) < n + 4 or masked_checksum(body[:n]) != int.from_bytes(body[n:], "little"):
        raise ValueError("damaged record")
    return body[:n]


def read_at(folder: str, name: str, number: int) -> bytes:
    """Payload of one record of a file, found by the index."""
    fs, path = _filesystem(folder)
    with fs.open_input_file(f"{path}/{name}.index") as index:
        index.seek(8 * number)
        offset = int.from_bytes(index.read(8), "little")
    with fs.open_input_file(f"{path}/{name}.tokens") as tokens:
        tokens.seek(offset)
        return read_record(tokens)


def _filesystem(folder: str):
    """File system and path of a folder given as a path or URI, so that files go wherever the cluster shares them."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_token_files(documents: DataFrame, folder: str, definition: str | None = None, end_id: int = END_ID) -> list[dict]:
    """Encode ``documents`` (doc_id, text) into files in ``folder``; return the manifest in order.

    Each entry has ``name``, ``rows``, ``tokens`` and ``start``, the number of
    ids in the files before. Null texts count as empty; every document ends with
    ``end_id``. Repeated doc_ids are all written; null ones come first as -1.
    """
    spark = documents.sparkSession
    source = spark.sparkContext.broadcast(definition or tokenizer_json())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, name = encoder(source.value), uuid.uuid4().hex
        width = "<u2" if words.tokenizer.get_vocab_size() <= 65_536 else "<u4"
        fs, path = _filesystem(folder)
        fs.create_dir(path, recursive=True)
        rows = tokens = offset = 0
        least = None
        with fs.open_output_stream(f"{path}/{name}.tokens") as out, fs.open_output_stream(f"{path}/{name}.index") as index:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                    ids = np.append(words.encode(text.as_py()), np.uint32(end_id))
                    record = frame(int(doc_id).to_bytes(8, "little", signed=True) + ids.astype(width).tobytes())
                    out.write(record)
                    index.write(offset.to_bytes(8, "little"))
                    least = doc_id if least is None else least
                    rows, tokens, offset = rows + 1, tokens + len(ids), offset + len(record)
        if rows:
            yield pa.RecordBatch.from_pylist(
                [{"least": int(least), "name": name, "rows": rows, "tokens": tokens, "width": int(width[2])}]
            )

    ordered = (
        documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    written = ordered.mapInArrow(write, "least long, name string, rows long, tokens long, width long").collect()
    manifest = sorted((r.asDict() for r in written), key=lambda r: r["least"])
    starts = accumulate((r["tokens"] for r in manifest), initial=0)
    return [r | {"start": s} for r, s in zip(manifest, starts, strict=False)]


def read_token_files(spark: SparkSession, folder: str, manifest: list[dict]) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``token_ids`` (binary, unsigned 32-bit) of every record.

    Files are read in parallel, each from front to back; checksums are verified.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _filesystem(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                start, rows = entry["start"], []
                with fs.open_input_stream(f"{path}/{entry['name']}.tokens", buffer_size=1 << 20) as stream:
                    while (payload := read_record(stream)) is not None:
                        ids = np.frombuffer(payload, f"<u{entry['width']}", offset=8).astype("<u4")
                        rows.append((int.from_bytes(payload[:8], "little", signed=True), start, ids.tobytes()))
                        start += len(ids)
                        if len(rows) == 1000:
                            yield _record_batch(rows)
                            rows = []
                if rows:
                    yield _record_batch(rows)

    schema = "doc_id long, start long, token_ids binary"
    if not manifest:
        return spark.createDataFrame([], schema)
    entries = [(r["name"], r["start"], r["width"]) for r in manifest]
    files = spark.createDataFrame(entries, "name string, start long, width long").repartition(len(entries))
    return files.mapInArrow(read, schema)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, starts, tokens = zip(*rows, strict=True)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()), "token_ids": pa.array(tokens, pa.binary()),
    })
