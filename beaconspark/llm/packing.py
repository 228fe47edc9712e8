"""Packing documents into token sequences by the sum-of-squares rule.

Each task keeps windows of ``size`` tokens open and counts them by fill level.
A document goes to the level that keeps the sum of squared counts lowest,
which spreads the levels so that most later documents find a gap they fill.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.llm.tables import documents

SIZE = 2048
END = 1                 # token id that closes every document
TOGETHER = 16 << 20     # bytes of text whose words are encoded in one call
STEM_CACHE = 1 << 20    # lower-cased words of letters remembered by one task
# A word of letters up to U+00FF, maybe with marks behind it. An apostrophe is no such mark: it can part letters.
PLAIN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"
IDS = pa.large_binary()
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts, four little-endian bytes each.

    The tokenizer lower-cases, parts letters from other characters and never
    joins text across a space or line feed. So a text's ids are those of its
    words in order, and each distinct word is encoded once. Words of plain
    letters, which are most, go straight to the tokenizer's merge model, once
    for all their cases and the marks behind them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))}
        self.known: dict[str, bytes] = {}

    def _encoded(self, words: pa.Array) -> pa.Array:
        found = self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
        return pa.array([array("I", f.ids).tobytes() for f in found], IDS)

    def _stem_ids(self, stems: pa.Array) -> pa.Array:
        """Ids of lower-cased words of plain letters; new ones are remembered."""
        if len(self.known) > STEM_CACHE:
            self.known = {}
        known, tokenize = self.known, self.model.tokenize
        stems = stems.to_numpy(zero_copy_only=False)
        for stem in stems:
            if stem not in known:
                letters = stem if stem.isascii() else stem.translate(self.letters)
                known[stem] = array("I", [t.id for t in tokenize(letters)]).tobytes()
        return pa.array([known[stem] for stem in stems], IDS)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words; those that are not plain go through the whole tokenizer."""
        plain = pc.extract_regex(words, PLAIN)
        stems = pc.utf8_lower(pc.struct_field(plain, "stem")).dictionary_encode()
        marks = pc.struct_field(plain, "marks").dictionary_encode()
        ids = pc.binary_join_element_wise(
            self._stem_ids(stems.dictionary).take(stems.indices), self._encoded(marks.dictionary).take(marks.indices), pa.scalar(b"", IDS))
        others = ids.is_null()
        return pc.replace_with_mask(ids, others, self._encoded(words.filter(others)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; a null text has none."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pc.binary_join(pa.LargeListArray.from_arrays(split.offsets.cast(pa.int64()), ids), pa.scalar(b"", IDS))


class Packer:
    """Open windows of one task. A piece is (doc_id, start, ids, tokens of its document)."""

    def __init__(self, size: int = SIZE):
        self.size = size
        self.open: list[list[list]] = [[] for _ in range(size)]
        # Windows at each level. The halves at both ends price a new window and a full one.
        self.count = np.zeros(size + 1)
        self.count[0], self.count[size] = 0.5, -0.5

    def add(self, piece: tuple) -> list | None:
        """Place a piece of at most ``size`` tokens; returns its window if that is now full."""
        length = len(piece[2]) // 4
        stay, move = self.count[:self.size - length + 1], self.count[length:]
        cost = np.where(stay > 0, move - stay, np.inf)
        level = self.size - length - int(np.argmin(cost[::-1]))     # the fullest of equals
        window = []
        if level:
            window = self.open[level].pop()
            self.count[level] -= 1
        window.append(piece)
        if level + length == self.size:
            return window
        self.open[level + length].append(window)
        self.count[level + length] += 1
        return None

    def rest(self) -> Iterator[list]:
        """Empty the open windows: their pieces are cut to fill sequences; the last few have lengths of powers of two."""
        pieces = [p for level in reversed(self.open) for window in level for p in window]
        left = sum(len(p[2]) // 4 for p in pieces)
        pieces.reverse()
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                doc, start, ids, total = pieces.pop()
                taken = min(room, len(ids) // 4)
                window.append((doc, start, ids[:4 * taken], total))
                if 4 * taken < len(ids):
                    pieces.append((doc, start + taken, ids[4 * taken:], total))
                room -= taken
            yield window


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``TOGETHER`` bytes of text each."""
    ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // TOGETHER)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(ends)]):
        yield batch.slice(start, end - start)


def _pack(batches: Iterable[pa.RecordBatch], path: str, size: int) -> Iterator[pa.RecordBatch]:
    tokenizer, packer = WordTokenizer(path), Packer(size)
    context = TaskContext.get()
    sequence = (context.partitionId() if context else 0) << 32
    rows: list[tuple] = []

    def close(window: list) -> None:
        nonlocal sequence
        offset = 0
        for doc, start, ids, total in window:
            rows.append((doc, start, len(ids) // 4, ids, total, sequence, offset))
            offset += len(ids) // 4
        sequence += 1

    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in map(str.split, PIECES.split(", "))])

    def as_batch() -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(schema)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    end = array("I", [END]).tobytes()
    for part in (part for batch in batches for part in _portions(batch)):
        for doc, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(part["text"]), strict=True):
            ids = ids.as_py() + end
            total = len(ids) // 4
            for start in range(0, total, size):
                full = packer.add((doc, start, ids[4 * start:4 * (start + size)], total))
                if full:
                    close(full)
            if len(rows) >= 2000:
                yield as_batch()
                rows.clear()
    for window in packer.rest():
        close(window)
    yield as_batch()


def pack(docs: DataFrame, tokenizer: str, size: int = SIZE) -> DataFrame:
    """Pieces of documents with their token ids, sequence and offset in it.

    Every document ends with the closing id, so an empty or null text is a piece
    of one token. Texts over ``size`` tokens are cut; of the others only those
    that a task has left over at its end. Repeated rows are packed once each.
    ``tokenizer`` is a file that every executor can open.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _pack(batches, tokenizer, size), PIECES)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; token ids are given as checksums."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(documents(spark, root), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
