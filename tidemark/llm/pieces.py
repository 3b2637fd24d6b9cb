"""Encoding texts to the ids of a SentencePiece BPE model, and ids back to texts.

The model merges the neighbouring pair whose joined text has the best score, until
no pair can merge. The same ids come out of a table over the text's prefixes
(as in van Antwerpen and Neubeck's linear-time byte pair encoding): the last piece of
each prefix is unique, and it is the one piece ending there that can stand after
the last piece of the prefix before it. An automaton finds the pieces that end
at each place; the ids are then read off from the end of the text backwards.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import load

SPACE = "▁"
#: Words whose ids a task keeps at hand; beyond it, it starts anew.
WORDS_KEPT = 500_000
#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1_000_000


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """The pieces that merging leaves of a short text."""
    symbols = list(text)
    while True:
        best, at = None, -1
        for i in range(len(symbols) - 1):
            score = scores.get(symbols[i] + symbols[i + 1])
            if score is not None and (best is None or score > best):
                best, at = score, i
        if best is None:
            return symbols
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]


class Neighbours(dict):
    """Whether merging keeps two pieces apart that stand side by side; worked out once for each pair."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= WORDS_KEPT:
            self.clear()
        apart = self[pair] = merged("".join(pair), self.scores) == [*pair]
        return apart


class Pieces(dict):
    """A model's pieces; as a dict, the ids (as bytes) of the parts of texts met so far."""

    def __init__(self, model: bytes):
        super().__init__()
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize(" ﬁ  Å") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}Å":
            raise ValueError("the model rewrites texts before it encodes them, which isn't supported")
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes_ids = np.zeros(256, np.int32)
        self.output: list[bytes] = []
        self.starts_with_space: list[bool] = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            self.starts_with_space.append(piece[0] == SPACE)
            if library.is_byte(i):
                self.bytes_ids[int(piece[3:5], 16)] = i
                self.output.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i):
                self.output.append(b"")
            elif library.is_unknown(i):
                self.output.append(" ⁇ ".encode())
            else:
                self.scores[piece], self.ids[piece] = library.get_score(i), i
                self.output.append(piece.replace(SPACE, " ").encode())
        self.apart = Neighbours(self.scores)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) == 1 or merged(piece, self.scores) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.parts = self._parts()

    def _parts(self) -> re.Pattern:
        """Splits a text only where no piece can lie: before spaces, and before marks that follow others."""
        pairs = {(p[i - 1], p[i]) for p in self.ids for i in range(1, len(p))}
        if any(b == SPACE != a for a, b in pairs):
            return re.compile(r"(?s).+")
        marks = {chr(c) for c in range(9, 127) if not chr(c).isalnum()} - {" "}
        marks |= {a for a, b in pairs if b in marks and not a.isalnum() and a != SPACE}
        while cut := {b for a, b in pairs if b in marks and a not in marks and a != SPACE}:
            marks -= cut
        mark, other = f"[{re.escape(''.join(sorted(marks)))}]", f"[^{SPACE}{re.escape(''.join(sorted(marks)))}]"
        return re.compile(f"{SPACE}*{mark}*{other}+|{SPACE}*{mark}+|{SPACE}+")

    def __missing__(self, part: str) -> bytes:
        """Ids of a part: fill the table of last pieces, then go back from the end."""
        last: list[str | None] = [None] * (len(part) + 1)
        apart = self.apart
        for end, piece in self.automaton.iter(part):
            end += 1
            if last[end] is None:
                before = last[end - len(piece)]
                # Nothing (None) stands before the first piece, or a character that no piece has.
                if before is None or apart[before, piece]:
                    last[end] = piece
        ids: list[int] = []
        end = len(part)
        while end:
            piece = last[end]
            if piece is None:
                end -= 1
                ids.extend(self.bytes_ids[list(part[end].encode())][::-1].tolist())
            else:
                end -= len(piece)
                ids.append(self.ids[piece])
        found = array("i", ids[::-1]).tobytes()
        if len(part) < 64:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        """All ids of a text, as 32-bit integers one after the other."""
        if not text:
            return b""
        text = SPACE + text.replace(" ", SPACE)
        if len(text) <= PART_CHARS:
            return b"".join(map(self.__getitem__, self.parts.findall(text)))
        return b"".join(self[part.group()] for part in self.parts.finditer(text))

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; the space that encoding puts first is dropped."""
        text = b"".join(map(self.output.__getitem__, ids))
        first = next((i for i in ids if self.output[i]), None)
        if first is not None and self.starts_with_space[first]:
            text = text[1:]
        return text.decode(errors="replace")


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _pieces(model: bytes, _kept: dict[bytes, Pieces] = {}) -> Pieces:
    """One table for each model and Python process."""
    if model not in _kept:
        _kept[model] = Pieces(model)
    return _kept[model]


def encode_texts(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)``: each row's whole text as ids, without begin or end ids.

    ``model`` is the path of a SentencePiece BPE model with byte fallback that takes
    texts as they are; by default ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names. The driver reads it and sends it along (half a megabyte).
    A null or empty text has no ids. Other columns are ignored, ids may repeat or
    be null.
    """
    content = _model(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(content)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                found = [pieces.encode(t) for t in pc.fill_null(some.column(1), "").to_pylist()]
                bounds = np.cumsum([0, *map(len, found)]) // 4
                values = pa.array(np.frombuffer(b"".join(found), np.int32))
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([some.column(0), ids], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, ids, decoded)``: the text that each row's ``ids`` stand for; null ids give an empty text."""
    content = _model(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(content)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                texts = pa.array([pieces.decode(ids or []) for ids in some.column(1).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*some.columns, texts], [id_col, "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(decode, f"`{id_col}` {kind}, ids array<int>, decoded string")


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of ids, and digests of its ids and of the text decoded from them."""
    both = decode_ids(encode_texts(load(spark, folder, "documents")))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
