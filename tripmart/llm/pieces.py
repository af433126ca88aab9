"""Encodes text to the ids of a SentencePiece BPE model, and decodes them, by a streaming Viterbi search.

In BPE every prefix of a text has exactly one encoding, and a sequence of pieces
is an encoding when each two neighbours are one. So the search keeps one
backpointer per position: the piece that ends there and may follow the piece
before it. Only positions within the longest piece can still be continued; once
their paths meet in one boundary, everything before it is committed and dropped.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.memo import Memo
from tripmart.llm.tables import read_table
from tripmart.llm.texthash import releasing

SPACE_MARK = "▁"
MEMO_WORDS = 300_000
LETTERS = "A-Za-zÀ-ɏ"
MEMO_PAIRS = 300_000


class PieceModel:
    """The pieces of a model file, with exact BPE encoding and decoding.

    Supports models whose normaliser leaves text as it is but for the space mark
    before the first word, and that spell unknown characters as byte pieces.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = read.get_piece_size()
        names = [read.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (read.is_byte(i) or read.is_control(i) or read.is_unknown(i) or read.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: read.get_score(i) for i in plain}
        self.bytes = {int(names[i], 16) if names[i][:2] == "0x" else int(names[i][3:5], 16): i for i in range(n) if read.is_byte(i)}
        self.longest = max(map(len, self.ids))
        # By letter: what pieces go on with, and the piece that ends here. Single characters always count as pieces.
        self.tree: dict[str, tuple[dict, str | None]] = {}
        for name in sorted(self.ids):
            node = self.tree
            for depth, letter in enumerate(name, 1):
                if letter not in node:
                    node[letter] = ({}, name[:depth] if depth in (1, len(name)) else None)
                node = node[letter][0]
        self.spelling = [b""] * n
        for name, i in self.ids.items():
            self.spelling[i] = name.replace(SPACE_MARK, " ").encode()
        for value, i in self.bytes.items():
            self.spelling[i] = bytes([value])
        # No piece goes on behind a word into the next space: then words part at spaces and encode alone.
        self.words_part = not any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in self.ids)
        # Characters that no piece holds part words too.
        alone = "\n" if not any("\n" in name for name in self.ids) else ""
        # So do marks that stand behind a letter in no piece: a word is then the same part whatever mark follows it.
        joined = {mark for name in self.ids for mark in re.findall(f"(?<=[{LETTERS}])[!-/:-@[-`{{-~]", name)}
        marks = re.escape("".join(m for m in string.punctuation if m not in joined))
        words = f" *[{LETTERS}]++(?![^ {alone}{marks}])|"
        self.parts = re.compile(words + (f"[{alone}]| *[^ {alone}]+| +" if alone else " *[^ ]+| +"))
        self.follows: dict[str, dict[str, bool]] = defaultdict(dict)
        self.pairs = 0
        self.memo = Memo(lambda part: self._encode_part(part.replace(" ", SPACE_MARK)), MEMO_WORDS)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging, best score first and leftmost among equals."""
        parts, scores = list(text), self.scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether the two pieces are the encoding of their joined text; ``before`` is empty at the start."""
        if self.pairs > MEMO_PAIRS:
            self.follows.clear()
            self.pairs = 0
        self.pairs += 1
        fits = self.follows[before][piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return fits

    def search(self, text: str) -> Iterator[str]:
        """The pieces of ``text`` in order, holding only a window of backpointers."""
        tree, follows, longest, size = self.tree, self.follows, self.longest, len(text)
        base, ends = 0, ["", *[None] * min(size, 9 * longest)]  # ends[i]: the piece that ends i characters behind the committed ones
        for start in range(size):
            if start - base > 8 * longest:
                meeting = self._meeting(ends, start - base)
                yield from self._path(ends, meeting)
                base += meeting
                ends = [ends[meeting], *ends[meeting + 1:], *[None] * meeting]
            end, node = start - base, tree
            before = ends[end]
            known = follows[before]
            for letter in text[start:start + longest]:
                end += 1
                if letter in node:
                    node, piece = node[letter]
                elif node is tree:  # a character that no piece begins with stands alone
                    node, piece = {}, letter
                else:
                    break
                if piece and ends[end] is None:
                    fits = known.get(piece)
                    if fits or fits is None and self.may_follow(before, piece):
                        ends[end] = piece
        yield from self._path(ends, size - base)

    @staticmethod
    def _meeting(ends: list[str | None], start: int) -> int:
        """The last boundary that the paths of all positions from ``start`` on share."""
        heads = {i for i in range(start, len(ends)) if ends[i] is not None}
        while len(heads) > 1:
            last = max(heads)
            heads.remove(last)
            heads.add(last - len(ends[last]))
        return heads.pop()

    @staticmethod
    def _path(ends: list[str], end: int) -> list[str]:
        path = []
        while end > 0:
            path.append(ends[end])
            end -= len(ends[end])
        return path[::-1]

    def _encode_part(self, part: str) -> bytes:
        out = []
        for piece in self.search(part):
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return struct.pack(f"<{len(out)}i", *out)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers; none for an empty text."""
        if not text:
            return b""
        marked = " " + text.replace(SPACE_MARK, " ")
        if not self.words_part:
            return self._encode_part(marked.replace(" ", SPACE_MARK))
        # Long parts seldom come again.
        return b"".join([self.memo[part] if len(part) <= 64 else self._encode_part(part.replace(" ", SPACE_MARK)) for part in self.parts.findall(marked)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space mark that encoding puts first."""
        spelling = self.spelling
        return b"".join([spelling[i] for i in ids.tolist()]).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def loaded(model: bytes) -> PieceModel:
    """The model with the words it has met, kept for a worker's next tasks."""
    return PieceModel(model)


def _encode_batches(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model)
        for batch in batches:
            coded, same = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                coded.append(pieces.encode(text))
                same.append(pieces.decode(np.frombuffer(coded[-1], "<i4")) == text)
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int64)
            for a in range(0, len(coded), 1000):
                b = min(a + 1000, len(coded))
                values = pa.array(np.frombuffer(b"".join(coded[a:b]), "<i4"))
                ids = pa.ListArray.from_arrays(pa.array((ends[a:b + 1] - ends[a]).astype(np.int32)), values)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], ids, pa.array(same[a:b])], names=["key", "ids", "restored"])

    return encode


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``ids`` of every document, and whether decoding them ``restored`` its text.

    The ids are those of the SentencePiece library. A null or empty text has no
    ids and counts as restored. A text that itself holds the model's space mark (U+2581)
    comes back with spaces in its place. Repeated rows each give a row, an empty table none; other columns are not read.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return source.mapInArrow(releasing(_encode_batches(model)), "key long, ids array<int>, restored boolean").withColumnRenamed("key", key)


def _decode_batches(model: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model)
        for batch in batches:
            texts = []
            for row in batch.column(1):
                if row.is_valid:
                    ids = row.values.fill_null(-1).to_numpy()
                    texts.append(pieces.decode(ids[(ids >= 0) & (ids < len(pieces.spelling))]))
                else:
                    texts.append(None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["key", "text"])

    return decode


def decode_pieces(coded: DataFrame, model: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The ``text`` that the ids of every row spell.

    Undoes ``encode_pieces``, and reads any stretch of its ids too: bytes of a character that the stretch cuts
    apart become U+FFFD, and a space at its start goes. Null ids give a null text, no ids an empty one. Control pieces
    and ids that the model lacks spell nothing. Repeated rows each give a row, an empty table none; other columns are not read.
    """
    source = coded.select(F.col(key).cast("long").alias("key"), F.col(ids).cast("array<int>").alias("ids"))
    return source.mapInArrow(releasing(_decode_batches(model)), "key long, text string").withColumnRenamed("key", key)


def model_bytes(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file read where the job starts; its folder defaults to the environment variable TOKENIZER_DIR."""
    return (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def documents_in_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of all documents, each checked by decoding."""
    coded = encode_pieces(read_table(spark, data_dir, "documents"), model_bytes(tokenizer_dir))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "restored", "ids")
