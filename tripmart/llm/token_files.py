"""Encodes documents to token ids and stores them as compressed byte planes.

A stored row is a chunk: whole documents in ascending order of their key, their
ids end to end. The ids are cut into blocks of 65,536; each block is transposed
into four byte planes, and each plane is compressed with zstandard, so that the
mostly empty high planes cost next to nothing. ``plane_ends`` is the chunk's
index: where each compressed plane ends, so that one block reads alone.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.memo import Memo
from tripmart.llm.tables import read_table, stored

BLOCK = 65_536
CHUNK_IDS = 1 << 20
PLANES = 4
CHUNK_TYPE = "shard int, chunk int, keys array<long>, lengths array<long>, n_ids long, plane_ends array<int>, planes binary"
# Between two words parted by one space the tokenizer always splits, so what lies between such spaces encodes alone.
ALONE = re.compile(r"(?<=\S) (?=\S)")
# So it does on both sides of a single newline.
LINE_END = re.compile(r"(?<=\S)\n(?=\S)")
MEMO_WORDS = 500_000
# Byte-level vocabularies write each byte as one character: printable Latin-1 as it is, the others in order from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = dict(zip((b for b in range(256) if b not in PRINTABLE), range(0x100, 0x200)))
SPACE_LETTER = chr(BYTE_LETTERS[ord(" ")])
# Latin letters, which the tokenizer's splitting step leaves together, and the marks that it parts from them; an apostrophe may go with letters.
LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@[-`{-~]*)")


class WordEncoder:
    """Byte-level BPE ids of whole texts as little-endian 32-bit integers, frequent words encoded once.

    Like the library, it gives the tokenizer's special tokens their own ids wherever a text spells them out.
    With ``spell_specials`` they are text like any other, so that no document can forge an end mark.
    """

    def __init__(self, tokenizer_json: str, spell_specials: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = spell_specials
        self.model = self.tokenizer.model
        self.specials = [] if spell_specials else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memo = Memo(self._word, MEMO_WORDS)  # words behind a space as they are, those that begin a line behind a newline
        self.line_end = self._ids(["\n"])[0]

    def _word(self, word: str) -> bytes:
        """Ids of a word behind a space, or of what follows a newline. Plain words skip the library's splitting step, which leaves them whole."""
        if word[0] == "\n":
            return self._ids([word[1:]])[0]
        plain = LATIN_WORD.fullmatch(word)
        if not plain:
            return self._ids([" " + word])[0]
        letters, marks = plain.groups()
        if marks:
            return self.memo[letters] + self.memo["\n" + marks]
        spelled = SPACE_LETTER + (letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_LETTERS))
        ids = [t.id for t in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        if any(special in text for special in self.specials):
            return self._ids([text])[0]
        return self.line_end.join([self._line(line) for line in LINE_END.split(text)])

    def _line(self, text: str) -> bytes:
        words = text.split()
        if " ".join(words) != text:  # other gaps than single spaces
            words = ALONE.split(text)
        first, *words = words or [""]
        return self.memo["\n" + first] + b"".join(map(self.memo.__getitem__, words))


def to_planes(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Compressed byte planes of every block, end to end, and where each ends."""
    packer, parts, ends, end = zstandard.ZstdCompressor(level=1), [], [], 0
    for at in range(0, len(ids), BLOCK):
        for plane in np.ascontiguousarray(ids[at:at + BLOCK].view(np.uint8).reshape(-1, PLANES).T):
            parts.append(packer.compress(plane.tobytes()))
            end += len(parts[-1])
            ends.append(end)
    return b"".join(parts), ends


def from_planes(planes: bytes, ends: list[int]) -> np.ndarray:
    """The ids of a chunk."""
    unpacker, starts, blocks = zstandard.ZstdDecompressor(), [0, *ends[:-1]], []
    for b in range(0, len(ends), PLANES):
        block = [np.frombuffer(unpacker.decompress(planes[starts[i]:ends[i]]), np.uint8) for i in range(b, b + PLANES)]
        blocks.append(np.ascontiguousarray(np.stack(block, axis=1)).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


@lru_cache(maxsize=1)
def loaded(tokenizer_json: str, spell_specials: bool) -> WordEncoder:
    """The encoder with the words it has met, kept for a worker's next tasks."""
    return WordEncoder(tokenizer_json, spell_specials)


def _write_chunks(tokenizer_json: str, end_id: int, spell_specials: bool):
    end = np.array([end_id], "<u4").tobytes()

    def chunk(n: int, keys: list, texts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        planes, ends = to_planes(ids)
        lengths = [len(t) // 4 for t in texts]
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([n], pa.int32()), pa.array([keys], pa.list_(pa.int64())),
             pa.array([lengths], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()), pa.array([ends], pa.list_(pa.int32())),
             pa.array([planes], pa.binary())],
            names=["shard", "chunk", "keys", "lengths", "n_ids", "plane_ends", "planes"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n, keys, texts, held = loaded(tokenizer_json, spell_specials), 0, [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                texts.append(encoder.encode(text.as_py() or "") + end)
                held += len(texts[-1])
                if held >= 4 * CHUNK_IDS:
                    yield chunk(n, keys, texts)
                    n, keys, texts, held = n + 1, [], [], 0
        if keys:
            yield chunk(n, keys, texts)

    return write


def write_token_chunks(docs: DataFrame, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text",
                       spell_specials: bool = False) -> DataFrame:
    """Encode, order by ``key`` and store all documents; the stored chunks.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Rows that share a key stay, side by side. An empty table has no chunks.
    Other columns are not read. ``spell_specials``: see ``WordEncoder``.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = source.repartitionByRange(parts, "key").sortWithinPartitions("key")
    return stored(ordered.mapInArrow(_write_chunks(tokenizer_json, end_id, spell_specials), CHUNK_TYPE), "token-chunks")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            raw = from_planes(row["planes"], row["plane_ends"]).tobytes()
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["keys"], pa.int64()), pa.array(starts + row["before"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                 pa.array(sums, pa.int64())], names=["key", "start", "n_tokens", "ids_crc32"])


def read_token_digests(chunks: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document, read from stored chunks: position of its first id in the whole corpus, count and CRC-32 of its ids."""
    # One row per shard is summed over all; chunks are then counted on within their shard.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    earlier = shards.select(F.col("shard"), (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("chunk")
    starts = (chunks.select("shard", "chunk", "n_ids").withColumn("inside", F.sum("n_ids").over(within) - F.col("n_ids"))
              .join(earlier, "shard").select("shard", "chunk", (F.col("inside") + F.col("shard_start")).alias("before")))
    placed = chunks.join(starts, ["shard", "chunk"]).select("keys", "lengths", "plane_ends", "planes", "before")
    return placed.mapInArrow(_digests, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)


def documents_tokenized(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token positions, counts and checksums of all documents, read back from their stored chunks.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the environment variable TOKENIZER_DIR.
    """
    return read_token_digests(write_token_chunks(read_table(spark, data_dir, "documents"), tokenizer_text(tokenizer_dir), end_id=2))


def tokenizer_text(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file read where the job starts, so that executors need no copy of it."""
    return (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
