"""Token ids of a corpus in compressed files that can be read one document at a time.

A file is a run of independent zstandard frames, each holding the ids of some
whole documents as little-endian unsigned 32-bit integers. A last, skippable
frame holds the seek table:

    frames     per frame: offset u64, compressed bytes u64, CRC-32 of the compressed bytes u64, documents u64
    documents  per document: id i64 (the smallest number for a null id), ids u64
    tail       number of frames u64, number of documents u64, magic "TOKENSEEK1\\0\\0\\0\\0\\0\\0"

Spark's text writer puts the rows of a partition, here the frames, into files of
a fixed number of frames, and ends each with a separator. The separator is an empty skippable frame, so a
file is also a plain zstandard stream, and it is written through Spark's own
commit protocol to any file system that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.word_ids import CompactWordIds
from quarry.llm.words import code_words, column_of, spans, steps

SEPARATOR = b"P*M\x18\x00\x00\x00\x00"
TABLE_FRAME = b"Q*M\x18"
MAGIC = b"TOKENSEEK1".ljust(16, b"\0")
#: Ids of one frame at least, unless the file ends; a longer document is one frame.
FRAME_IDS = 1 << 18
#: Frames of one file, about 100 MB: a corpus of any size becomes more files, not larger ones.
FILE_FRAMES = 255
#: Stands for a null id in the files.
NO_ID = -(1 << 63)
#: Words passed to the tokenizer in one string.
TOGETHER = 64
#: A letter before a mark other than an apostrophe: tokenizers that split words from marks split here.
BEFORE_MARK = r"(\p{L})([!-&(-/:-@\[-`{-~])"


def word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Ids of single words by a tokenizer, without special tokens.

    Words of letters alone are passed on many at a time where the tokenizer marks the
    last id of a word, which tells them apart again.
    """
    mark = getattr(tokenizer.model, "end_of_word_suffix", None)
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[i for t, i in tokenizer.get_vocab().items() if mark and t.endswith(mark)]] = True

    def ids(words: list[str]) -> list[list[int]]:
        return [e.ids for k in range(0, len(words), 4096) for e in tokenizer.encode_batch_fast(words[k:k + 4096], add_special_tokens=False)]

    def encode(words: list[str]) -> list[list[int]]:
        plain = [i for i, w in enumerate(words) if mark and w.isalpha()]
        other = sorted(set(range(len(words))) - set(plain))
        out = [[]] * len(words)
        for i, found in zip(other, ids([words[i] for i in other])):
            out[i] = found
        for k in range(0, len(plain), TOGETHER):
            part = plain[k:k + TOGETHER]
            found = ids([" ".join(words[i] for i in part)])[0]
            cuts = (np.flatnonzero(last[found]) + 1).tolist()
            if len(cuts) != len(part):  # a letter for Python that the tokenizer splits off
                for i, alone in zip(part, ids([words[i] for i in part])):
                    out[i] = alone
                continue
            for i, start, end in zip(part, [0, *cuts], cuts):
                out[i] = found[start:end]
        return out

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", frame_ids: int = FRAME_IDS, file_frames: int = FILE_FRAMES) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of document id.

    The tokenizer must lower-case A-Z, drop white space and split letters from marks. Its added tokens, such as
    an end mark that stands in a text, get their own ids. Null and empty texts
    become the end id alone. Rows with a null id come first; rows that repeat an id are written one after
    the other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in pack_frames(_encoded(batches, Tokenizer.from_file(tokenizer_file), end_id), frame_ids, file_frames):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).cast("string").alias("text"))
    frames = rows.repartitionByRange(partitions, "id").sortWithinPartitions("id").mapInArrow(run, "frame binary")
    (frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode())
     .option("maxRecordsPerFile", file_frames + 1).text(path))  # each file ends with its seek table


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, end_id: int) -> Iterator[tuple]:
    """Document ids, id counts and ids, step by step."""
    words, added = CompactWordIds(word_encoder(tokenizer)), [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    for batch in steps(batches, "text", 4 << 20):
        texts = column_of(batch, "text")
        # the tokenizer looks for added tokens in whole texts, before it sees any words
        marked = np.zeros(len(texts), bool)
        for token in added:
            marked |= pc.match_substring(texts, token, ignore_case=True).to_numpy(zero_copy_only=False)
        whole = {int(i): tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids for i in np.flatnonzero(marked)}
        coded = code_words(pc.if_else(pa.array(marked), "", texts) if whole else texts)
        # words become parts, so that the tokenizer meets a word once whatever marks follow it
        parts = pc.split_pattern(pc.replace_substring_regex(coded.vocabulary, BEFORE_MARK, r"\1 \2"), " ")
        distinct = parts.flatten().dictionary_encode()
        ends, flat = words.learn(distinct.dictionary)(distinct.indices.to_numpy())
        limits = ends[parts.offsets.to_numpy()]
        counts = np.diff(limits)[coded.codes]
        ids = flat[spans(limits[:-1][coded.codes], counts)]
        bounds = np.concatenate([[0], np.cumsum(counts)])[coded.bounds]
        if whole:
            ids = np.concatenate([np.array(whole.get(i, ids[a:b]), np.uint32) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))])
            sizes = np.diff(bounds)
            sizes[list(whole)] = [len(x) for x in whole.values()]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
        out = np.insert(ids, bounds[1:], end_id).astype("<u4")
        yield batch.column("id").to_numpy(), np.diff(bounds) + 1, out


def pack_frames(parts: Iterator[tuple], frame_ids: int, file_frames: int = FILE_FRAMES) -> Iterator[bytes]:
    """The frames of one task, with a seek table after every ``file_frames`` of them and at the end."""
    press = zstandard.ZstdCompressor(level=3, write_checksum=False)
    frames, docs, at = [], [], 0

    def table() -> bytes:
        listed = np.concatenate(docs)
        body = np.array(frames, "<u8").tobytes() + listed.tobytes() + np.array([len(frames), len(listed)], "<u8").tobytes() + MAGIC
        return TABLE_FRAME + len(body).to_bytes(4, "little") + body

    for names, counts, ids in parts:
        ends = np.cumsum(counts)
        group = (ends - 1) // frame_ids
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(names)]
        for a, b in zip(cuts, cuts[1:]):
            frame = press.compress(ids[ends[a] - counts[a]:ends[b - 1]].tobytes())
            frames.append((at, len(frame), zlib.crc32(frame), b - a))
            docs.append(np.stack([names[a:b], counts[a:b]], axis=1).astype("<i8"))
            at += len(frame) + len(SEPARATOR)
            yield frame
            if len(frames) == file_frames:
                yield table()
                frames, docs, at = [], [], 0
    if frames:
        yield table()


def seek_table(content: memoryview) -> tuple[np.ndarray, np.ndarray]:
    """The frames and documents of a file, from its last bytes."""
    end = len(content) - len(SEPARATOR)
    if end < 32 or content[end - 16:end] != MAGIC:
        raise ValueError("the file has no seek table")
    n_frames, n_docs = np.frombuffer(content[end - 32:end - 16], "<u8").astype(int).tolist()
    at = end - 32 - 16 * n_docs
    docs = np.frombuffer(content[at:end - 32], "<i8").reshape(-1, 2)
    return np.frombuffer(content[at - 32 * n_frames:at], "<u8").astype(np.int64).reshape(-1, 4), docs


def read_documents(content: memoryview, wanted: set[int] | None = None) -> Iterator[tuple]:
    """Document ids, first positions in the file, id counts and ids, for each frame that holds a wanted document."""
    frames, docs = seek_table(content)
    before = np.cumsum(docs[:, 1]) - docs[:, 1]
    ask = np.ones(len(docs), bool) if wanted is None else np.isin(docs[:, 0], list(wanted))
    first = 0
    for offset, size, checksum, n in frames.tolist():
        rows, first = slice(first, first + n), first + n
        if not ask[rows].any():
            continue
        frame = content[offset:offset + size]
        if zlib.crc32(frame) != checksum:
            raise ValueError(f"the frame at byte {offset} is damaged")
        ids = np.frombuffer(zstandard.ZstdDecompressor().decompress(frame), "<u4")
        keep, starts, counts = ask[rows], before[rows] - before[rows][0], docs[rows, 1]
        if not keep.all():
            ids = ids[spans(starts[keep], counts[keep])]
        yield docs[rows, 0][keep], before[rows][keep], counts[keep], ids


def read_token_files(spark: SparkSession, path: str, wanted: set[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents, or of the ``wanted`` ids, from files of ``write_token_files``.

    ``start`` counts the ids of all earlier documents; ``ids`` is binary, four
    little-endian bytes each. Only frames that hold a wanted document are decompressed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                for names, starts, counts, ids in read_documents(memoryview(content.as_buffer()), wanted):
                    ends = np.concatenate([[0], np.cumsum(counts) * 4])
                    data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(names), [
                        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([file.as_py()] * len(names)), pa.array(names), pa.array(starts), pa.array(counts),
                        data.cast(pa.binary())], ["path", "doc_id", "start", "n_tokens", "ids"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(seek_table(memoryview(c.as_buffer()))[1][:, 1].sum()) for c in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(sums, pa.int64())], ["path", "total"])

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    before = F.coalesce(F.sum("total").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = files.mapInArrow(total, "path string, total long").select("path", before.alias("before"))  # a row per file
    found = files.mapInArrow(run, "path string, doc_id long, start long, n_tokens long, ids binary")
    return (found.join(F.broadcast(offsets), "path")
            .select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
