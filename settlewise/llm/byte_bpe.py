"""Byte-level BPE: token ids of whole texts and the texts decoded from them.

A text is cut into words by the split pattern. Each task holds the vocabulary in
a DuckDB database of its own memory and encodes many words by one recursive
query: every word starts as one row per byte, the rows of neighbouring tokens
join the table of merges, and each word's pair of least rank, the leftmost of
equals, becomes one token, until no pair of the word can be merged. Decoding
joins the ids with the bytes that they stand for and puts these together in
order. Words stay known from one batch to the next, so a frequent one is encoded
once per task.

Null texts count as empty and have no ids. Repeated rows are encoded each by
itself, so the result does not depend on their order.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Contractions, letters, digits and other signs, each with the space before it, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No word reaches over the end of a run of other characters into white space, so texts may be cut there first.
_SPAN = re.compile(r"\s*\S+|\s+")
# Separators that Python takes for white space and the split pattern does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")

# Longest word for the recursive query, whose work grows with the square of a word; the library takes longer ones.
LONGEST_WORD = 500
# Words of one recursive query, ids of one decoding query, and characters of the texts encoded together.
WORDS_AT_ONCE, IDS_AT_ONCE, CHARACTERS_AT_ONCE = 50_000, 1_000_000, 4_000_000
# Spans and words that a task remembers.
REMEMBERED = 700_000

# A place is a word's number and a position in it. Finished words are given out once, marked as done.
MERGE_SQL = """
WITH RECURSIVE step AS (
  SELECT place, token, false AS done FROM byte_tokens
  UNION ALL
  SELECT s.place - coalesce(s.place > spot, false)::BIGINT, CASE WHEN s.place = spot THEN merged ELSE token END, spot IS NULL
  FROM step s LEFT JOIN (
    SELECT word, (word << 32) | (least & 4294967295) AS spot, (least >> 32)::INTEGER AS merged
    FROM (SELECT place >> 32 AS word, min(rank << 32 | (place & 4294967295)) AS least
          FROM (SELECT place, token::BIGINT << 32 | lead(token) OVER w AS pair, lead(place) OVER w AS after
                FROM step WHERE NOT done WINDOW w AS (ORDER BY place))
          JOIN merges USING (pair) WHERE after = place + 1 GROUP BY 1)
  ) ON word = s.place >> 32
  WHERE NOT done AND s.place IS DISTINCT FROM spot + 1)
SELECT place >> 32 AS word, token FROM step WHERE done ORDER BY place"""

# Bytes are held as the characters of the same numbers.
DECODE_SQL = """
SELECT text, string_agg(bytes, '' ORDER BY place) AS bytes FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text"""


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file: a token's bytes in base64 and its id per line; the default lies in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


class ByteEncoder:
    """Encodes and decodes texts with the vocabulary of a rank file."""

    def __init__(self, ranks: bytes):
        import duckdb
        import regex

        lines = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.words: dict[str, bytes] = {}
        self.spans: dict[str, bytes] = {}
        merges = [
            (self.ranks[token[:k]] << 32 | self.ranks[token[k:]], rank)
            for token, rank in self.ranks.items()
            for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        ]
        pair, rank = np.array(merges, np.int64).reshape(-1, 2).T
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "1GB"})
        self._load("merges", {"pair": pair, "rank": rank})
        self._load("vocabulary", {
            "token": np.fromiter(self.ranks.values(), np.int32), "bytes": [t.decode("latin-1") for t in self.ranks]
        })

    def _load(self, name: str, columns: dict) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    @functools.cached_property
    def library(self):
        import tiktoken

        return tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word, which must not be empty, as little-endian unsigned 32-bit integers."""
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes) - sizes
        place = (np.repeat(np.arange(len(words)), sizes) << 32) + np.arange(sizes.sum()) - np.repeat(starts, sizes)
        self._load("byte_tokens", {"place": place, "token": self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]})
        found = self.database.sql(MERGE_SQL).to_arrow_table()
        ends = np.searchsorted(found.column("word").to_numpy(), np.arange(len(words)), side="right") * 4
        ids = found.column("token").to_numpy().astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _learn_words(self, words: Iterable[str]) -> None:
        """Encode the words not known yet; one that is a token needs no merging."""
        long_way = []
        for word in words:
            data = word.encode("utf-8")
            if (rank := self.ranks.get(data)) is not None:
                self.words[word] = rank.to_bytes(4, "little")
            elif len(data) > LONGEST_WORD:
                self.words[word] = np.array(self.library.encode_ordinary(word), "<u4").tobytes()
            else:
                long_way.append((word, data))
        for i in range(0, len(long_way), WORDS_AT_ONCE):
            part = long_way[i : i + WORDS_AT_ONCE]
            self.words.update(zip((w for w, _ in part), self._merge([data for _, data in part])))

    def _words_of(self, span: str) -> list[str]:
        return [span] if span.removeprefix(" ").isalpha() else self.split(span)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        for known in (self.words, self.spans):
            if len(known) > REMEMBERED:
                known.clear()
        cut = [(self.split if _SEPARATORS.search(t) else _SPAN.findall)(t) if t else [] for t in texts]
        new = {span: self._words_of(span) for span in set().union(*cut) if span not in self.spans}
        self._learn_words({word for words in new.values() for word in words if word not in self.words})
        self.spans.update((span, b"".join([self.words[w] for w in words])) for span, words in new.items())
        return [b"".join([self.spans[span] for span in spans]) for spans in cut]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that the ids of every text stand for."""
        tokens = np.frombuffer(b"".join(texts), "<u4").astype(np.int32)
        numbers = np.repeat(np.arange(len(texts)), [len(t) // 4 for t in texts])
        parts: list[list[bytes]] = [[] for _ in texts]
        for i in range(0, len(tokens), IDS_AT_ONCE):
            ids = tokens[i : i + IDS_AT_ONCE]
            self._load("ids", {"text": numbers[i : i + IDS_AT_ONCE], "place": np.arange(len(ids)), "token": ids})
            found = self.database.sql(DECODE_SQL).to_arrow_table()
            for number, data in zip(found.column("text").to_pylist(), found.column("bytes").to_pylist()):
                parts[number].append(data.encode("latin-1"))
        return [b"".join(p) for p in parts]


@functools.lru_cache(maxsize=1)
def encoder(ranks: bytes) -> ByteEncoder:
    """The encoder of a Python worker, which keeps its known words from task to task."""
    return ByteEncoder(ranks)


def _groups(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Bounds of stretches of texts with about CHARACTERS_AT_ONCE characters; a longer text stands alone."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held > CHARACTERS_AT_ONCE and i > start:
            yield start, i
            start, held = i, len(text or "")
    if texts:
        yield start, len(texts)


def encode_documents(documents: DataFrame, ranks: bytes | None = None, ids: bool = True) -> DataFrame:
    """``documents`` with its texts encoded and decoded again.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers), ``decoded_sha256`` (of the decoded bytes) and, if ``ids``
    is set, ``token_ids``; ``text`` and columns of these names are dropped.
    ``ranks`` is the content of a rank file. An empty table gives an empty one.
    """
    source = documents.sparkSession.sparkContext.broadcast(ranks or read_ranks())
    added = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"} | ({"token_ids": "array<int>"} if ids else {})
    kept = [c for c in documents.columns if c != "text" and c not in added]
    schema = documents.select(*kept).withColumns({c: F.lit(None).cast(t) for c, t in added.items()}).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(source.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in _groups(texts):
                found = coder.encode(texts[start:end])
                part = batch.slice(start, end - start)
                columns = {c: part.column(c) for c in kept} | {
                    "n_tokens": pa.array([len(x) // 4 for x in found], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in found], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in coder.decode(found)], pa.string()),
                }
                if ids:
                    columns["token_ids"] = pa.array([np.frombuffer(x, "<i4") for x in found], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    return documents.select(*kept, "text").mapInArrow(encode, schema)
