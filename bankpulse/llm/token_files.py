"""Token files: all ids of a corpus in one array, with compact document boundaries.

A token file is a Parquet dataset of segments. A segment holds the ids of some
documents one after another, and where each document ends as an Elias-Fano
sequence: the low bits of every boundary in a packed array, the high bits in
unary, one set bit for each document, at about two bits and a few low bits a
document instead of 64. The i-th boundary comes from the position of the i-th
set bit; ``SELECT_EVERY`` marks shorten the way to it.

Parquet gives the files an atomic commit, so a lost executor leaves no half
segment, and lets Spark read any part of them in parallel.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bankpulse.llm.distinct import WordCodes
from bankpulse.llm.words import slices
from bankpulse.sources.storage import job_path
from bankpulse.sources.tables import read_table

SELECT_EVERY = 64
END_ID = 0
SEGMENT_SCHEMA = (
    "part int, part_start long, n_tokens long, doc_ids array<bigint>, ids binary, "
    "low_width int, low binary, high binary, marks array<int>"
)
# Unicode white space, as the tokenizer's split pattern understands it
_SPACE = "\t-\r \x85\xa0  -     　"
_SPACE_BYTE = "\u0120"  # how byte-level vocabularies write the byte 0x20
_CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# White space next to a space, other than two spaces; the class comes first, as it is quick to search for
_UNEVEN = re.compile(f"[{_SPACE.replace(' ', '', 1)}](?:(?<= .)|(?= ))", re.DOTALL)


class ByteCoder:
    """A byte-level BPE tokenizer that cuts each distinct word once.

    The tokenizer first splits a text by a pattern in which no part goes on
    from a visible character into white space, so texts can be cut there. Ids
    come as little-endian unsigned integers of ``width`` bytes.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        spaced = [i for token, i in self.tokenizer.get_vocab().items() if token.startswith(_SPACE_BYTE)]
        self.opens_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.opens_word[spaced] = True
        self.starts = WordCodes(self._encode)
        self.words = WordCodes(self._encode_spaced)

    def _encode(self, texts: list[str]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=f"<u{self.width}").tobytes() for x in coded]

    def _encode_spaced(self, words: list[str]) -> list[bytes]:
        """Codes of words that follow a space: one call for all, cut where an id begins with a space."""
        coded = self._encode([" " + " ".join(words)])[0]
        at = np.flatnonzero(self.opens_word[np.frombuffer(coded, f"<u{self.width}")]) * self.width
        return [coded[a:b] for a, b in zip(at.tolist(), [*at[1:].tolist(), len(coded)], strict=True)]

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self._encode([text])[0]
        if text[-1:] == " " or "  " in text or _UNEVEN.search(text):
            return self.starts.joined(_CHUNKS.findall(text))
        first, *rest = text.split(" ")
        return self.starts.joined([first]) + self.words.joined(rest)


@lru_cache(maxsize=1)
def _coder(definition: str) -> ByteCoder:
    """The coder of this Python process, kept from task to task with the words it knows."""
    return ByteCoder(definition)


def pack_boundaries(ends: np.ndarray, total: int) -> tuple[int, bytes, bytes, list[int]]:
    """Elias-Fano code of non-decreasing ``ends`` <= ``total``: low width, low bits, high bits, marks."""
    width = max(0, int(total // max(1, len(ends))).bit_length() - 1)
    low = (ends[:, None] >> np.arange(width)) & 1
    ones = (ends >> width) + np.arange(len(ends))
    high = np.zeros(int(ones[-1]) + 1 if len(ends) else 0, dtype=np.uint8)
    high[ones] = 1
    packed = [np.packbits(bits.astype(np.uint8), bitorder="little").tobytes() for bits in (low.ravel(), high)]
    return width, *packed, ones[::SELECT_EVERY].tolist()


def unpack_boundaries(count: int, width: int, low: bytes, high: bytes) -> np.ndarray:
    """All boundaries of a segment."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8), bitorder="little"))[:count]
    bits = np.unpackbits(np.frombuffer(low, np.uint8), bitorder="little")[: count * width].reshape(count, width)
    return ((ones - np.arange(count)) << width) + (bits.astype(np.int64) << np.arange(width)).sum(axis=1)


def select_boundary(i: int, width: int, low: bytes, high: bytes, marks: list[int]) -> int:
    """The i-th boundary alone: from the nearest mark on, count set bits; then add its low bits."""
    at = marks[i // SELECT_EVERY]
    left = i % SELECT_EVERY
    while left:
        at += 1
        left -= high[at >> 3] >> (at & 7) & 1
    value = (at - i) << width
    for bit in range(width):
        place = i * width + bit
        value |= (low[place >> 3] >> (place & 7) & 1) << bit
    return value


def write_token_files(
    documents: DataFrame, definition: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> None:
    """Encode every text, append ``end_id`` and write token files in ascending ``key`` order.

    ``definition`` is the JSON of a byte-level BPE tokenizer. A null text is
    empty and gives the end id alone; null keys come first; repeated rows stay,
    ordered by a hash of their text. An empty table gives an empty dataset.
    The range partitioner splits the texts evenly, whatever their source.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, start = _coder(definition), 0
        end = end_id.to_bytes(coder.width, "little")
        for batch in slices(batches, "text"):
            coded = [coder.encode(t) + end for t in batch.column(1).to_pylist()]
            ends = np.cumsum([len(x) // coder.width for x in coded])
            width, low, high, marks = pack_boundaries(ends, int(ends[-1]))
            total = int(ends[-1])
            values = [[batch.column(2)[0].as_py()], [start], [total], [batch.column(0).to_pylist()], [b"".join(coded)], [width], [low], [high], [marks]]
            start += total
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, _SEGMENT_TYPES)], names=_SEGMENT_NAMES)

    source = documents.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = source.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
    ordered.select("key", "text", F.spark_partition_id().alias("part")).mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


_SEGMENT_NAMES = [column.split()[0] for column in SEGMENT_SCHEMA.split(", ")]
_SEGMENT_TYPES = [
    pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()),
]


def _wide_ids(segment: dict) -> bytes:
    """A segment's ids as 32-bit integers, whatever width they are stored in."""
    return np.frombuffer(segment["ids"], f"<u{len(segment['ids']) // segment['n_tokens']}").astype("<u4").tobytes()


def _located(spark: SparkSession, path: str) -> DataFrame:
    """Segments with the number of ids before their part."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each partition that was written, so both the window and the broadcast stay small.
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return segments.join(F.broadcast(bases), "part")


_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of token files: (doc_id, start, n_tokens, ids).

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers. A document whose text was null or empty has the end id
    alone; repeated rows and null keys come back as they were written, and files of
    an empty table give no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = unpack_boundaries(len(row["doc_ids"]), row["low_width"], row["low"], row["high"])
                starts = np.concatenate([[0], ends[:-1]])
                ids = _wide_ids(row)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["part_start"] + row["base"], pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return _located(spark, path).select("part_start", "n_tokens", "base", "doc_ids", "ids", "low_width", "low", "high").mapInArrow(run, _DOCUMENTS)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """A few documents of token files, in the form of ``read_token_files``.

    Only segments that hold one are read on, and in them two boundaries a document
    are selected instead of unpacking all. Unknown ids give no row.
    """
    wanted = set(doc_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                code, ids = (row["low_width"], row["low"], row["high"], row["marks"]), _wide_ids(row)
                places = [i for i, doc_id in enumerate(row["doc_ids"]) if doc_id in wanted]
                spans = [(select_boundary(i - 1, *code) if i else 0, select_boundary(i, *code)) for i in places]
                found = [(row["doc_ids"][i], row["base"] + row["part_start"] + a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in zip(places, spans)]
                yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "start", "n_tokens", "ids"), f)) for f in found], _FOUND)

    holding = _located(spark, path).filter(F.arrays_overlap("doc_ids", F.array(*[F.lit(i).cast("long") for i in wanted])))
    return holding.select("part_start", "n_tokens", "base", "doc_ids", "ids", "low_width", "low", "high", "marks").mapInArrow(run, _DOCUMENTS)


_FOUND = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents' tokens to files in the shared folder; digests of what is read back."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = job_path(spark, "corpus", f"tokens-{uuid.uuid4().hex}")
    write_token_files(read_table(spark, data_dir, "documents"), definition, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
