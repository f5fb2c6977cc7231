"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes each space as the marker U+2581 and puts one before the
text. Where no piece of a model holds a marker after another character, no
merge crosses the start of a marked word, so a word is cut the same way wherever
it stands. Each distinct word is segmented once per process and its ids are joined
back in the order of the text. Decoding takes nothing but a document's ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpulse.llm.distinct import WordCodes
from bankpulse.llm.words import slices
from bankpulse.sources.tables import read_table

MARK = "▁"
_MARKED_WORDS = re.compile(f"{MARK}[{MARK}]*[^{MARK}]*")


class PieceCoder:
    """One SentencePiece model and the ids of the marked words met so far.

    A word's key is its text without the first marker; its code is its ids as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("a piece of this model crosses the start of a marked word")
        if self.model.decode(self.model.encode(" a  B ﬁ ")) != " a  B ﬁ ":
            raise ValueError("this model changes the text before it cuts it")
        self.opens_word = np.array([piece.startswith(MARK) for piece in pieces])
        self.lead = len(self.model.encode("a"))
        self.begin, self.end = (np.uint32(i).tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        self.words = WordCodes(self._encode)

    def _encode(self, words: list[str]) -> list[bytes]:
        """Codes of words: one call for all with a single marker, cut where a piece opens a word."""
        plain = [word for word in words if word and word[0] != MARK]
        ids = np.array(self.model.encode(" ".join(plain)), dtype="<u4")
        at = (np.flatnonzero(self.opens_word[ids]) * 4).tolist()
        coded = ids.tobytes()
        codes = dict(zip(plain, [coded[a:b] for a, b in zip(at, [*at[1:], len(coded)])], strict=True))
        # Markers in a row may form one piece, so such words can't stand next to others.
        return [codes[w] if w in codes else np.array(self.model.encode(f"a{MARK}{w}")[self.lead :], dtype="<u4").tobytes() for w in words]

    def encode(self, text: str) -> bytes:
        """Ids of a text, with begin and end id."""
        if not text:
            return self.begin + self.end
        if text[0] == " " or "  " in text or MARK in text:
            words = [word[1:] for word in _MARKED_WORDS.findall(MARK + text.replace(" ", MARK))]
        else:
            words = text.split(" ")
        return self.begin + self.words.joined(words) + self.end

    def decode(self, ids: bytes) -> str:
        """The text that the library decodes from a document's ids."""
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def _coder(model: bytes) -> PieceCoder:
    """The coder of this Python process, kept from task to task with the words it knows."""
    return PieceCoder(model)


def encode_texts(documents: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text: (key, piece_ids binary).

    ``model`` is the content of a SentencePiece BPE model file with the identity
    normalizer. ``piece_ids`` holds little-endian unsigned 32-bit ids, begin and
    end id included. A null text counts as empty. Repeated rows stay. Other
    columns are not read. No shuffle: a process keeps its own word table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in slices(batches, "text"):
            ids = pa.array(map(coder.encode, batch.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=[key, "piece_ids"])

    source = documents.select(key, F.coalesce(text, F.lit("")).alias("text"))
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, piece_ids binary")


def decode_pieces(coded: DataFrame, model: bytes, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids as ``encode_texts`` gives them. Null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in slices(batches, ids):
            column = batch.column(batch.schema.get_field_index(ids))
            texts = pa.array([coder.decode(x or b"") for x in column.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return coded.mapInArrow(run, T.StructType([*coded.schema.fields, T.StructField("decoded", T.StringType())]))


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def piece_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    model = read_model(model_path or default_model())
    return decode_pieces(encode_texts(read_table(spark, data_dir, "documents"), model), model).select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_model() -> str:
    """The public 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
