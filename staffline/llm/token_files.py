"""Files of token ids in ascending document order, Huffman-coded from the corpus's own counts.

A file starts with the code lengths of all ids and continues with independent blocks of whole
documents. Numbers are little-endian. Each part ends with a line feed::

    file    "IDS1", number of the file u32, ids in the vocabulary u32, code length of each id u8
    block   "IDSB", documents u32, token ids u64, words u64, then for each document its key i64,
            whether it has a key u8 and its number of ids u32, then checkpoints u64 and words u32
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.huffman import STRIDE, Code, code_lengths
from staffline.llm.shared import checkpointed, discard, shared_folder, stored, write_bytes
from staffline.llm.tokens import encoder, with_end
from staffline.llm.words import slices, starts_of

_FILE, _BLOCK = struct.Struct("<4sII"), struct.Struct("<4sIQQ")


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens`` and ``ids`` (little-endian 16-bit, or 32-bit for large vocabularies).

    Every document ends with ``end_id``, which is all that a null or empty text has.
    """

    def encoded(batches):
        kind = "<u2" if encoder(tokenizer).vocabulary_size() <= 1 << 16 else "<u4"
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                counts, ids = with_end(*encoder(tokenizer).encode(part.column("text")), end_id)
                ids = ids.astype(kind)
                at = starts_of(counts) * ids.itemsize
                blobs = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(counts, pa.int64()), blobs], ["key", "n_tokens", "ids"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encoded, "key long, n_tokens long, ids binary")


def _values(blobs: pa.Array, width: int) -> np.ndarray:
    """All ids of a binary column in one array."""
    offsets = np.frombuffer(blobs.buffers()[1], np.int32)[blobs.offset : blobs.offset + len(blobs) + 1]
    return np.frombuffer(blobs.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view(f"<u{width}") if len(blobs) and offsets[-1] > offsets[0] else np.zeros(0, np.uint16)


def _head(number: int, lengths: np.ndarray) -> bytes:
    return _FILE.pack(b"IDS1", number, len(lengths)) + lengths.tobytes()


def _block(rows: pa.RecordBatch, code: Code, width: int) -> bytes:
    keys, counts = rows.column("key"), rows.column("n_tokens").to_numpy()
    words, checkpoints = code.encode(_values(rows.column("ids"), width))
    return b"".join([
        _BLOCK.pack(b"IDSB", len(rows), int(counts.sum()), len(words)),
        keys.fill_null(0).to_numpy().astype("<i8").tobytes(),
        keys.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes(),
        counts.astype("<u4").tobytes(), checkpoints.tobytes(), words.tobytes(),
    ])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, *, key: str = "doc_id", text: str = "text", file_tokens: int = 8_000_000, block_tokens: int = 1_000_000, most_bits: int = 20) -> None:
    """Encode every document and write the files below ``path``.

    Documents are in ascending order of their integer key from file to file and within each, null
    keys first; repeated rows are all written. An empty table gives no blocks.
    """
    table, scratch = stored(encode_documents(docs, tokenizer, end_id, key=key, text=text), "ids")
    size = encoder(tokenizer).vocabulary_size()
    width = 2 if size <= 1 << 16 else 4

    def counted(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_values(batch.column(0), width), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["id", "number"])

    rows = table.select("ids").mapInArrow(counted, "id int, number long").groupBy("id").agg(F.sum("number").alias("number"))
    counts = np.zeros(size, np.int64)
    for row in rows.collect():  # at most one row for each id of the vocabulary
        counts[row["id"]] = row["number"]
    lengths = code_lengths(counts, most_bits)

    def written(batches):
        code, head = Code(lengths), _head(TaskContext.get().partitionId(), lengths)
        for batch in batches:
            part = np.cumsum(batch.column("n_tokens").to_numpy()) // block_tokens
            cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(part)]
            blocks = [_block(batch.slice(a, b - a), code, width) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array([head] * bool(head) + blocks, pa.binary())], ["part"])
            head = b""

    files = max(1, -(-int(counts.sum()) // file_tokens))
    ordered = table.repartitionByRange(files, "key").sortWithinPartitions("key", "n_tokens", F.crc32("ids"))
    write_bytes(ordered.mapInArrow(written, "part binary"), "part", path, "\n")
    discard(docs.sparkSession, scratch)


def blocks_of(content: memoryview):
    """File number, keys, whether each is known, numbers of ids and ids of every block in a file."""
    if not len(content):
        return
    magic, number, size = _FILE.unpack_from(content)
    if magic != b"IDS1":
        raise ValueError("not a file of token ids")
    at = _FILE.size + size
    code = Code(np.frombuffer(content[_FILE.size : at], np.uint8))
    at += 1
    while at < len(content):
        magic, docs, tokens, words = _BLOCK.unpack_from(content, at)
        at += _BLOCK.size
        arrays = []
        for kind, length in (("<i8", docs), ("u1", docs), ("<u4", docs), ("<u8", -(-tokens // STRIDE)), ("<u4", words)):
            end = at + length * np.dtype(kind).itemsize
            arrays.append(np.frombuffer(content[at:end], kind))
            at = end
        if magic != b"IDSB" or content[at : at + 1] != b"\n":
            raise ValueError("a block of token ids is damaged")
        at += 1
        yield number, *arrays[:3], code.decode(arrays[4], arrays[3], tokens)


def read_token_files(spark: SparkSession, path: str, *, with_ids: bool = True) -> DataFrame:
    """``file``, ``key``, ``first`` (ids before the document in its file), ``n_tokens``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers) and, unless switched off, ``ids``."""

    def decoded(batches):
        for batch in batches:
            for content in batch.column(0):
                before = 0
                for number, keys, known, counts, ids in blocks_of(memoryview(content.as_buffer())):
                    at = starts_of(counts)
                    raw = memoryview(ids.astype("<u4")).cast("B")
                    crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                    kept = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32))) if with_ids else pa.nulls(len(keys), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), number, np.int32)), pa.array(keys, mask=known == 0), pa.array(before + at[:-1]), pa.array(counts.astype(np.int64)), pa.array(crc, pa.int64()), kept],
                        ["file", "key", "first", "n_tokens", "ids_crc32", "ids"],
                    )
                    before += int(at[-1])

    files = spark.read.format("binaryFile").load(path).select("content")
    rows = files.mapInArrow(decoded, "file int, key long, first long, n_tokens long, ids_crc32 long, ids array<int>")
    return rows if with_ids else rows.drop("ids")


def token_index(docs: DataFrame, tokenizer: str, end_id: int, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token files of a corpus, read them back and say where each document's ids are.

    Returns the key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.
    """
    spark = docs.sparkSession
    path = shared_folder(spark, "token-files")
    write_token_files(docs, path, tokenizer, end_id, key=key, text=text)
    found = checkpointed(read_token_files(spark, path, with_ids=False))
    discard(spark, path)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return found.join(files, "file").select(F.col("key").alias(key), (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
