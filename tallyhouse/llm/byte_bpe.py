"""Byte-level BPE encoding and decoding with a model built straight from a rank file.

The rank file's tokens are written into a sentencepiece BPE model: every byte of a token becomes
one printable character, its score is the negative rank, and the text is not normalized. Merging
the pair with the highest score is then the same as merging the pair with the lowest rank. Each
match of the split pattern is encoded on its own; ids are the ranks. Decoding maps ids back to
the tokens' bytes.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# The characters that \s stands for in the split pattern.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Encoded words remembered by one task; the memory starts anew when it is full.
REMEMBERED = 1 << 19


def load_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` rank file in order of rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    return [tokens[i] for i in range(len(tokens))]


def byte_characters() -> str:
    """One printable, non-blank character for each of the 256 byte values."""
    return "".join(chr(0x100 + value) for value in range(256))


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, an unsigned integer or a 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + np.float32(value).tobytes()
    return _varint(number << 3) + _varint(value)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def serialize_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the tokens' ranks."""
    names = byte_characters()
    normal, unknown, bpe = 1, 2, 2
    pieces = [(token.decode("latin-1").translate(names), -float(rank), normal)
              for rank, token in enumerate(tokens)]
    pieces.append(("<unk>", 0.0, unknown))
    model = b"".join(_field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))
                     for text, score, kind in pieces)
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return model + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, tokens: list[bytes], model: bytes | None = None):
        self.tokens = tokens
        self.names = dict(enumerate(byte_characters()))
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(
            model_proto=model or serialize_model(tokens))
        self.split = regex.compile(SPLIT_PATTERN).findall
        # No match of the split pattern goes on past a word's last character, so a word with the
        # white space before it can be split and encoded by itself.
        self.words = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        words = [self.words(text) for text in texts]
        every = set().union(*words)
        new = every.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, every
        # Letters alone, or after one space, are a single match.
        parts = {word: self.split(word) for word in new
                 if not (word[1:] if word[0] == " " else word).isalpha()}
        single = new.difference(parts).union(*parts.values()).difference(self.known)
        self.known.update(self._encode_parts(list(single)))
        for word, own in parts.items():
            self.known[word] = b"".join(map(self.known.__getitem__, own))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]

    def _encode_parts(self, parts: list[str]) -> dict[str, bytes]:
        raw = [part.encode() for part in parts]
        named = [r.decode("latin-1").translate(self.names) for r in raw]
        found = self.model.encode(named, num_threads=1) if named else []
        # A piece that is itself a token is that token, whether or not merges lead to it.
        whole = [self.ranks.get(r) for r in raw]
        return {part: struct.pack(f"<{len(own)}I", *own) if rank is None
                else struct.pack("<I", rank) for part, own, rank in zip(parts, found, whole)}

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode the ids again: ``doc_id, ids, decoded``.

    ``ids`` holds little-endian unsigned 32-bit token ids, ``decoded`` the bytes they stand for.
    A null or empty text has no ids. The rank file is read on the driver and sent to the tasks.
    """
    tokens = load_ranks(rank_file)
    shared = docs.sparkSession.sparkContext.broadcast((tokens, serialize_model(tokens)))
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = coder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()),
                     pa.array([coder.decode(i) for i in ids], pa.binary())],
                    ["doc_id", "ids", "decoded"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {id_type}, ids binary, decoded binary")
