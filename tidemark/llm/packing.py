"""Packing token sequences along a space-filling curve.

Each document gets a vector from the hashes of its words, projected to three dimensions.  Its
place on a Hilbert curve through them is its sort key, so similar documents follow each other.
Documents are dealt into ranges of the curve and laid end to end into sequences of a fixed
length, cut where a sequence is full.  The rest at the end of a range is cut at powers of two, so
that no sequence needs padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import sampled, shuffle_partitions, splitters
from tidemark.llm.words import find_words, hash_words, mix, text_slices

DIMENSIONS, BITS = 3, 16
SEQUENCE_TOKENS = 2048
CACHED_WORDS = 150_000
SIGNS = ".,;:!?"
SAMPLES_PER_PARTITION = 100


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of integer ``points`` (rows) on the Hilbert curve, by Skilling's transform."""
    x = points.T.astype(np.uint64).copy()
    q = 1 << (bits - 1)
    while q > 1:
        low, top = np.uint64(q - 1), np.uint64(q)
        for i in range(len(x)):
            high = (x[i] & top) > 0
            swap = np.where(high, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0]) ^ swap
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn = np.where(x[-1] & np.uint64(q), turn ^ np.uint64(q - 1), turn)
        q >>= 1
    x ^= turn
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            out = out << np.uint64(1) | (row >> np.uint64(bit) & np.uint64(1))
    return out


def curve_keys(texts: pa.Array, ids: pa.Array) -> np.ndarray:
    """Sort keys: the place on the curve, then bits of the id, so that copies can be divided."""
    keys = []
    for _, _, data, offsets in text_slices(texts):
        words = find_words(data, offsets)
        hashes = mix(hash_words(words))
        means = np.empty((len(offsets) - 1, DIMENSIONS))
        for d in range(DIMENSIONS):
            part = ((hashes >> np.uint64(21 * d)) & np.uint64((1 << 21) - 1)).astype(np.float64) / (1 << 20) - 1
            sums = np.r_[0.0, np.cumsum(part)]
            means[:, d] = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(words.per_text, 1)
        keys.append(hilbert_index(np.clip((means + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1), BITS))
    numbers = np.array([hash(i) & 0x7FFFFFFFFFFFFFFF for i in ids.to_pylist()], np.uint64) if len(ids) else np.zeros(0, np.uint64)
    spread = mix(numbers) & np.uint64((1 << 15) - 1)
    return ((np.concatenate(keys) if keys else np.zeros(0, np.uint64)) << np.uint64(15) | spread).astype(np.int64)


class WordTokenizer(dict):
    """Token ids of whole texts by a tokenizer that never joins characters across white space.

    Maps words met before to their ids.  At ``CACHED_WORDS`` words the table starts anew, and the
    one before it still helps for as long again, so frequent words stay.  Words of Latin letters
    up to U+024F go straight to the model in lower case, as nothing else in them is normalised,
    and a sign after them is a token of its own.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        # Byte-level models write the bytes without a printable Latin-1 character from U+0100 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.before: dict[bytes, bytes] = {}

    def _ids(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text[:-1] if text[-1] in SIGNS else text
        # The capital dotted I becomes two characters, and the second would join the sign.
        if not stem.isalpha() or not (stem.isascii() or max(stem) < "\u0250" and stem.lower().isalpha()):
            return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        lower = stem.lower()
        if lower != text:
            return self[lower.encode()] + (self[word[-1:]] if stem is not text else b"")
        shown = text if text.isascii() else word.decode("latin-1").translate(self.letters)
        return array(self.code, [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.before.clear()
            self.before.update(self)
            self.clear()
        found = self.before.get(word) or self._ids(word)
        if len(word) < 64:
            self[word] = found
        return found

    def encode(self, text: bytes) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), self.dtype)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _tokens(path: str, cuts: list[int], end_id: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for row, stop, data, offsets in text_slices(batch.column(1)):
                ids = batch.column(0).slice(row, stop - row)
                keys = curve_keys(batch.column(1).slice(row, stop - row), ids)
                data = data.tobytes()
                tokens = [np.r_[tokenizer.encode(data[a:b]), end].astype(tokenizer.dtype).tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                ranges = np.searchsorted(np.array(cuts, np.int64), keys, side="right").astype(np.int32)
                yield pa.RecordBatch.from_arrays([ids, pa.array(keys), pa.array(ranges), pa.array(tokens, pa.binary())], ["doc_id", "key", "range", "tokens"])

    return tokenize


_PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def _pack(dtype: np.dtype, length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []  # pieces of the open sequence: doc_id, start, doc_tokens, ids
        filled = 0

        def laid_out(pieces: list[tuple], sizes: list[int]) -> Iterator[tuple]:
            """The pieces in sequences of the given sizes, which add up to theirs."""
            nonlocal sequence
            at, sizes = 0, iter(sizes)
            size = next(sizes, 0)
            for doc_id, start, total, ids in pieces:
                while len(ids):
                    part = ids[: size - at]
                    yield doc_id, start, total, sequence, at, part.astype("<u4").tobytes()
                    ids, start, at = ids[len(part) :], start + len(part), at + len(part)
                    if at == size:
                        sequence, at, size = sequence + 1, 0, next(sizes, 0)

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 5 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            rows: list[tuple] = []
            for doc_id, tokens in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(tokens.as_buffer(), dtype)
                waiting.append((doc_id, 0, len(ids), ids))
                filled += len(ids)
                if filled >= length:
                    last_id, last_start, total, last = waiting.pop()
                    rest = filled % length
                    waiting.append((last_id, last_start, total, last[: len(last) - rest]))
                    rows += laid_out(waiting, [length] * (filled // length))
                    waiting = [(last_id, len(last) - rest, total, last[len(last) - rest :])] if rest else []
                    filled = rest
                if len(rows) >= 256:
                    yield as_batch(rows)
                    rows = []
            yield as_batch(rows)
        yield as_batch(list(laid_out(waiting, [1 << b for b in range(filled.bit_length() - 1, -1, -1) if filled >> b & 1])))

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = 1) -> DataFrame:
    """Pieces of the token ids of ``docs`` (doc_id, text), packed into sequences.

    Each document is encoded by the ``tokenizer`` file and followed by ``end_id``; a null text is
    empty.  Returned per piece: doc_id, start (its document's ids before it), doc_tokens,
    sequence_id, offset (its place there) and ids (little-endian unsigned 32-bit numbers).
    Sequences hold exactly ``length`` ids, or a smaller power of two at the end of a range.

    Repeated rows are packed as often as they come, other columns are ignored, and an empty table
    gives an empty result.  Only words of one range's open sequence are held in memory.
    """
    partitions = shuffle_partitions(docs.sparkSession)
    docs = docs.select("doc_id", "text")

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(curve_keys(batch.column(1), batch.column(0)))], ["key"])

    cuts = splitters([r[0] for r in sampled(docs, SAMPLES_PER_PARTITION * partitions).mapInArrow(sample_keys, "key long").collect()], partitions)
    tokens = docs.mapInArrow(_tokens(tokenizer, cuts, end_id), "doc_id long, key long, range int, tokens binary")
    ranged = tokens.repartitionById(partitions, F.col("range")).sortWithinPartitions("key", "doc_id").select("doc_id", "tokens")
    return ranged.mapInArrow(_pack(word_tokenizer(tokenizer).dtype, length), _PIECES)


def packed_documents(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, and its checksum."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
