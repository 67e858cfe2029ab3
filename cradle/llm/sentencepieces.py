"""SentencePiece models run by the tokenizers library.

The model file is parsed and rebuilt as a tokenizer: normaliser, marker for spaces, pieces with their
scores, and bytes for unknown characters. No piece reaches across the start of a marker or a line
break unless the vocabulary has such a piece, so texts are cut there and each distinct part is
encoded once.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from cradle.llm.groups import ragged
from cradle.llm.staging import small_batches
from cradle.llm.text import flat, steps
from cradle.llm.vocabulary import PartIds, cut, side_by_side

SPACE = "▁"
LETTERS = np.isin(np.arange(256), list(ascii_letters.encode()))
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


@dataclass
class PieceModel:
    """What the tokenizer needs of a model file."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Read the protobuf fields for pieces (1), training (2) and normalising (3)."""
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece.get(2, bytes(4)))[0]
                model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                model.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                rules = dict(_fields(value))
                model.charsmap = rules.get(2, b"")
                model.dummy_prefix, model.squeeze_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        return model


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield tag >> 3, data[at:at + size]
        at += size


def unit_pattern(model: PieceModel) -> str:
    """Pattern of the parts of a normalised text that no piece reaches across."""
    pieces = [p for p, _, kind in model.pieces if kind in (NORMAL, USER)]
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        return r"(?s).+"
    if any("\n" in p for p in pieces):
        return f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
    return f"\\n+|{SPACE}+[^{SPACE}\\n]*|[^{SPACE}\\n]+"


def build_tokenizer(model: PieceModel):
    """A tokenizer of the tokenizers library that gives the model's ids."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), None)
    fallback = any(kind == BYTE for _, _, kind in model.pieces)
    if model.kind == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, fallback)
    else:
        ids = {p: i for i, (p, _, _) in enumerate(model.pieces)}
        # A piece is made of any two others; pieces of higher score are joined first.
        joins = [(-score, ids[p[:i]], ids[p[i:]], p[:i], p[i:]) for p, score, kind in model.pieces
                 if kind == NORMAL for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids]
        core = models.BPE(ids, [j[3:] for j in sorted(joins)], fuse_unk=True, byte_fallback=fallback,
                          unk_token=None if unknown is None else model.pieces[unknown][0])
    rules = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        rules += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    rules += [normalizers.Prepend(SPACE)] * model.dummy_prefix + [normalizers.Replace(" ", SPACE)]
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence(rules)
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(unit_pattern(model)), "isolated")
    strip = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


class Codec:
    """Encodes and decodes batches of texts."""

    def __init__(self, data: bytes):
        self.model = PieceModel.parse(data)
        self.tokenizer = build_tokenizer(self.model)
        inner = build_tokenizer(self.model)
        inner.normalizer = None
        self.parts = PartIds(lambda parts: side_by_side(inner.encode_batch_fast(
            [p.decode().replace(" ", SPACE) for p in parts], add_special_tokens=False)), limit=32 << 20)
        pieces = [p for p, _, kind in self.model.pieces if kind in (NORMAL, USER)]
        self.whole = any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.lines = not any("\n" in p for p in pieces)
        # Signs that no piece holds after a letter.
        held = {b for p in pieces for a, b in zip(p, p[1:]) if a in ascii_letters}
        self.signs = np.array([chr(i) in punctuation and chr(i) not in held for i in range(256)])
        self.plain = not self.model.charsmap and not self.model.squeeze_spaces
        held = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else
                p.replace(SPACE, " ").encode() for p, _, kind in self.model.pieces]
        self.table = dict(enumerate(held))
        self.sizes = np.array([len(x) for x in held])
        self.starts, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(held), np.uint8)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Texts as the pieces see them, but with spaces in place of the marker."""
        if self.plain:
            texts = pc.replace_substring(texts, SPACE, " ")
            first = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " " * self.model.dummy_prefix)
            return pc.binary_join_element_wise(first, texts, "")
        return pa.array([self.tokenizer.normalizer.normalize_str(t).replace(SPACE, " ") if t else "" for t in texts.to_pylist()], pa.string())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has. Nulls are not allowed."""
        found = []
        for _, _, raw, ends in steps(self.normalize(texts)):
            space, line = raw == 32, raw == 10
            new = space.copy()
            new[1:] &= ~space[:-1]
            if self.lines:
                new[1:] |= line[1:] & ~line[:-1] | line[:-1] & ~line[1:]
            new[1:] |= self.signs[raw[1:]] & LETTERS[raw[:-1]]
            parts, before = cut(raw, ends, new & (not self.whole))
            ids, sizes, _ = self.parts(parts)
            found.append((ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[before])))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def restored(self, texts: pa.Array, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether decoding gives each text back; all pieces' bytes are laid side by side and compared."""
        raw, limits = flat(texts)
        size = self.sizes[ids]
        total = np.concatenate([[0], np.cumsum(size)])
        out = self.bytes[ragged(self.starts[ids], size)]
        limits_out = total[ends]
        # The marker before the first word is no part of the text.
        first = limits_out[:-1]
        led = (np.diff(limits_out) > 0) & self.model.dummy_prefix
        led[led] = out[first[led]] == 32
        first = first + led
        same = limits_out[1:] - first == np.diff(limits)
        at = np.flatnonzero(same & (np.diff(limits) > 0))
        n = np.diff(limits)[at]
        differs = out[ragged(first[at], n)] != raw[ragged(limits[at], n)]
        if len(at):
            same[at] = ~np.logical_or.reduceat(differs, np.cumsum(n) - n)
        return same

    def decode(self, ids: list[int]) -> str:
        """The text behind these ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.table.__getitem__, ids))
        return text[self.model.dummy_prefix and text[:1] == b" ":].decode("utf-8", "replace")


_codecs: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """The codec of a model file, built once in each process.

    Tasks must call this by name: a function sent to a task along with ``_codecs`` would get a copy of it,
    and build a codec in every task.
    """
    if path not in _codecs:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, "rb") as file:
            _codecs[path] = Codec(file.read())
    return _codecs[path]


def encode_texts(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every whole text, and whether decoding them gives the text back.

    Returns (doc_id, n_tokens, ids, restored). A null text counts as empty and has no ids; repeated
    ids give a row each. ``restored`` is false where the model's normaliser changes the text or it
    holds the space marker itself. Every machine needs the model file at ``model_path``.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_path)
        try:
            for batch in batches:
                texts = batch["text"].fill_null("")
                ids, counts = own.encode(texts)
                ends = np.concatenate([[0], np.cumsum(counts)])
                restored = own.restored(texts, ids, ends)
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), lists, pa.array(restored, pa.bool_())],
                                                 ["doc_id", "n_tokens", "ids", "restored"])
        finally:
            # The worker process outlives the task, and other jobs share its memory.
            own.parts.clear()

    small_batches(docs.sparkSession, 4)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encoded, f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long, ids array<int>, restored boolean")
