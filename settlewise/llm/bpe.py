"""BPE encoding that reuses chunks shared across documents, and decoding.

A rolling hash over eight bytes cuts each text where the content says so, so
equal passages give equal chunks wherever they stand. Documents are brought
together by their least chunk, and a task encodes each distinct chunk once. A
cut may fall inside a word, so a chunk keeps only the ids between its first and
last white space; what is left at both sides of a join is encoded anew, and the
span grows over further chunks until it begins and ends at white space, where
the ids agree exactly with those of the whole text.

This needs a tokenizer for which white space always ends a token. Whether it
does is tried out when it is loaded; texts of other tokenizers, and the few
texts with characters whose meaning depends on more than their word, are
encoded whole. Null texts count as empty and have no ids.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"

# A word with the signs before it, or the signs at the end of a text or before white space.
_PIECE = re.compile(r"(?:[^\w\s]|_)*[^\W_]+|(?:[^\w\s]|_)+")
# Marks of special tokens, separators that Python alone takes for white space, and a letter whose lower case depends on its place.
_WHOLE = ("<|", "\x1c", "\x1d", "\x1e", "\x1f", "Σ")
# From the first to the last white space of a chunk.
_BETWEEN = re.compile(rb"[ \t\n\r](?:.*[ \t\n\r])?", re.S)
_PROBE = "It's  a B-2 test,\tOK?? (the Étude_1½) don't\nüber cafés!!"


def tokenizer_json(path: str | None = None) -> str:
    """Definition of a tokenizer; the default file lies in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, int]:
    """The printable character by which byte-level BPE writes each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 0x100 + i for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class _KnownWords(dict):
    """Word to the bytes of its ids, encoded when first asked for and remembered up to a limit."""

    def __init__(self, tokenizer, limit: int):
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if word.isalpha():  # one word for the model, which needs no splitting
            letters = word if word.isascii() else word.encode("utf-8").decode("latin-1").translate(_BYTE_LETTERS)
            ids = [t.id for t in self.tokenizer.model.tokenize(letters)]
        elif len(pieces := _PIECE.findall(word)) > 1:
            value = self[word] = b"".join(map(self.__getitem__, pieces))
            return value
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        value = self[word] = array("I", ids).tobytes()
        return value


class PieceEncoder:
    """Encodes texts word by word, each distinct word once while it is remembered."""

    def __init__(self, definition: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known = _KnownWords(self.tokenizer, remembered)
        self.by_word = np.array_equal(self.words(_PROBE), self._whole(_PROBE))

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def words(self, text: str) -> np.ndarray:
        """The ids of the words of ``text``, each taken by itself."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, text.lower().split())), np.uint32)

    def splittable(self, text: str) -> bool:
        """Whether the ids of ``text`` are those of its words one after the other."""
        if not self.by_word or any(mark in text for mark in _WHOLE):
            return False
        return text.isascii() or (
            unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", text.lower())
        )

    def encode(self, text: str | None) -> np.ndarray:
        """The ids that the tokenizer gives for the whole text, without special tokens added."""
        if not text:
            return np.empty(0, np.uint32)
        return self.words(text) if self.splittable(text) else self._whole(text)

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> PieceEncoder:
    """The encoder of a Python worker, which keeps its known words from task to task."""
    return PieceEncoder(definition)


def chunks(data: bytes, bits: int = 9) -> list[bytes]:
    """Cut where a hash of the eight bytes before has ``bits`` leading zeros, on average every 2**bits bytes."""
    if len(data) < 16:
        return [data]
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    ends = np.flatnonzero((windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits) == 0) + 8
    # A cut does not part the bytes of one character.
    ends = [int(e) for e in ends if e < len(data) and data[e] & 0xC0 != 0x80]
    return [data[a:b] for a, b in zip([0, *ends], [*ends, len(data)], strict=True)]


class ChunkEncoder:
    """Encodes texts from remembered chunks and repairs the joins."""

    def __init__(self, words: PieceEncoder, remembered: int = 50_000):
        self.words, self.remembered = words, remembered
        self.known: dict[bytes, tuple[bytes, np.ndarray | None, bytes]] = {}

    def _chunk(self, chunk: bytes) -> tuple[bytes, np.ndarray | None, bytes]:
        """What stands before the first white space, the ids between, and what stands after the last."""
        span = _BETWEEN.search(chunk)
        if span is None:
            return chunk, None, b""
        return chunk[: span.start()], self.words.words(span[0].decode("utf-8")), chunk[span.end() :]

    def ids(self, text: str | None) -> np.ndarray:
        if not text or not self.words.splittable(text):
            return self.words.encode(text)
        parts, open_span = [], b""
        for chunk in chunks(text.encode("utf-8")):
            found = self.known.get(chunk)
            if found is None:
                if len(self.known) >= self.remembered:
                    self.known.clear()
                found = self.known[chunk] = self._chunk(chunk)
            head, core, tail = found
            open_span += head
            if core is not None:
                parts += [self.words.words(open_span.decode("utf-8")), core]
                open_span = tail
        return np.concatenate([*parts, self.words.words(open_span.decode("utf-8"))])


def _by_shared_chunk(documents: DataFrame) -> DataFrame:
    """``documents`` dealt out so that texts with the same least chunk meet; large groups are split."""

    @F.pandas_udf("long")
    def least_chunk(texts):
        return texts.map(lambda t: min(map(zlib.crc32, chunks(t.encode("utf-8")))) if t else -1)

    return documents.withColumn("_chunk", least_chunk("text")).hint("rebalance", "_chunk").drop("_chunk")


def encode_documents(documents: DataFrame, definition: str | None = None, ids: bool = True) -> DataFrame:
    """``documents`` with its texts encoded and decoded again.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers), ``decoded_sha256`` (of the decoded text in UTF-8) and, if
    ``ids`` is set, ``token_ids``; ``text`` and columns of these names are
    dropped. ``definition`` is the tokenizer's JSON text.
    """
    import hashlib

    spark: SparkSession = documents.sparkSession
    source = spark.sparkContext.broadcast(definition or tokenizer_json())
    added = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"} | ({"token_ids": "array<int>"} if ids else {})
    kept = [c for c in documents.columns if c != "text" and c not in added]
    schema = documents.select(*kept).withColumns({c: F.lit(None).cast(t) for c, t in added.items()}).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(source.value)
        by_chunk = ChunkEncoder(words)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [by_chunk.ids(t) for t in part.column("text").to_pylist()]
                columns = {c: part.column(c) for c in kept} | {
                    "n_tokens": pa.array([len(x) for x in found], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in found], pa.string()),
                    "decoded_sha256": pa.array(
                        [hashlib.sha256(words.decode(x).encode("utf-8")).hexdigest() for x in found], pa.string()
                    ),
                }
                if ids:
                    columns["token_ids"] = pa.array([x.astype(np.int32) for x in found], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    return _by_shared_chunk(documents.select(*kept, "text")).mapInArrow(encode, schema)
