"""Token ids in compact binary files: byte planes of id blocks, each compressed, with an index of chunks."""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.text import IS_BLANK, LOWER, distinct_parts, read_table, slices, spread, utf8
from lendspark.session import ensure_checkpoint_dir

END_ID = 2
MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 18
# A file is closed once it holds so many ids, so that it can be read back as one value.
FILE_IDS = 1 << 25
_TEXT_BYTES = 8_000_000


class WordEncoder:
    """A tokenizer that encodes each word once and remembers it for a while.

    For vocabularies with word ends, whose tokenizers lower-case, drop white
    space and part letters from other characters, so that words are encoded
    on their own.
    """

    KEEP = 300_000
    # Longer parts, such as texts without spaces, hardly come again and are not remembered.
    LONGEST = 40

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.known: dict[str, bytes] = {}
        names = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(names.values()) + 1, bool)
        self.ends[[i for name, i in names.items() if name.endswith("</w>")]] = True

    def _learn(self, parts: list[str]) -> None:
        # Latin letters alone are one word to the tokenizer: many can go in at once, and word ends part their ids.
        plain = [p for p in parts if (w := p.lstrip()).isalpha() and w.islower() and max(w) < "\u0250"]
        rows = [plain[i : i + 1000] for i in range(0, len(plain), 1000)]
        for row, found in zip(rows, self.tokenizer.encode_batch_fast([" ".join(row) for row in rows], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, np.uint32)
            cuts = [0, *((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()]
            data = ids.tobytes()
            self.known.update(zip(row, (data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)), strict=True))
        other = [p for p in parts if p not in self.known]
        for part, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[part] = np.array(found.ids, np.uint32).tobytes()

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        data, offsets = utf8(texts)
        blank = IS_BLANK[data]
        cut = blank.copy()
        cut[1:] &= ~blank[:-1]
        if b"<|" not in data.tobytes():  # else a special token may stand there, which must stay whole and as it is
            data = LOWER[data]
            cut[1:] |= _PARTED[data[:-1], data[1:]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        parts, which = distinct_parts(data, starts)
        if len(self.known) > self.KEEP:
            self.known.clear()
        self._learn([p for p in parts if p not in self.known])
        found = [self.known[p] for p in parts]
        for part in parts:
            if len(part) > self.LONGEST:
                del self.known[part]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, count = spread(np.frombuffer(b"".join(found), np.uint32), sizes, which)
        ends = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(starts, offsets)]
        if end_id is None:
            return ids, np.diff(ends)
        return np.insert(ids, ends[1:], np.uint32(end_id)), np.diff(ends) + 1


_LETTER = np.zeros(256, bool)
_LETTER[ord("a") : ord("z") + 1] = True
_MARK = np.zeros(256, bool)
_MARK[0x21:0x7F] = True
_MARK &= ~_LETTER
# A letter before another ASCII character, or after one other than an apostrophe (which may start an ending like 's).
_PARTED = _LETTER[:, None] & _MARK
_PARTED |= (_MARK & (np.arange(256) != ord("'")))[:, None] & _LETTER


@lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """The encoder of this process for a tokenizer in its JSON form."""
    return WordEncoder(model)


class IdFile:
    """Builds one file: blocks of ids in planes, the documents they belong to, the index, and its size."""

    def __init__(self) -> None:
        self.parts, self.size, self.chunks = [MAGIC], len(MAGIC), []
        self.waiting: list[np.ndarray] = []
        self.held = self.ids = 0
        self.docs: list[np.ndarray] = []
        self.press = zstandard.ZstdCompressor(level=3)

    def _put(self, data: bytes) -> int:
        packed = self.press.compress(data)
        self.parts.append(packed)
        self.size += len(packed)
        return len(packed)

    def _flush(self, least: int) -> None:
        if self.held < least:
            return
        ids = np.concatenate(self.waiting)
        for at in range(0, len(ids) - least + 1 if least > 1 else len(ids), BLOCK_IDS):
            block = np.ascontiguousarray(ids[at : at + BLOCK_IDS], dtype="<u4")
            planes = block.view(np.uint8).reshape(-1, 4).T
            self.chunks.append([self.size, len(block), [self._put(plane.tobytes()) for plane in planes]])
        rest = ids[len(ids) // BLOCK_IDS * BLOCK_IDS :] if least > 1 else ids[:0]
        self.waiting, self.held = [rest], len(rest)

    def add(self, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.docs.append(np.stack([doc_ids, sizes]).astype("<i8"))
        self.waiting.append(ids)
        self.held += len(ids)
        self.ids += len(ids)
        self._flush(BLOCK_IDS)

    def finish(self) -> bytes:
        if self.held:
            self._flush(1)
        docs = np.concatenate(self.docs, axis=1) if self.docs else np.zeros((2, 0), "<i8")
        at = self.size
        index = {"chunks": self.chunks, "docs": [at, docs.shape[1], self._put(docs.tobytes())]}
        packed = self.press.compress(json.dumps(index).encode())
        return b"".join([*self.parts, packed, struct.pack("<Q", len(packed)), MAGIC])


class IdFileReader:
    """Reads a file of ids; any chunk can be read without the others."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC or content[-8:] != MAGIC:
            raise ValueError("not a complete file of token ids")
        self.content, self.press = content, zstandard.ZstdDecompressor()
        (size,) = struct.unpack("<Q", content[-16:-8])
        index = json.loads(self.press.decompress(content[-16 - size : -16]))
        self.chunks = index["chunks"]
        at, count, length = index["docs"]
        self.doc_ids, self.sizes = np.frombuffer(self.press.decompress(content[at : at + length]), "<i8").reshape(2, count) if count else np.zeros((2, 0), np.int64)

    def chunk(self, number: int) -> np.ndarray:
        at, count, lengths = self.chunks[number]
        planes = np.empty((count, 4), np.uint8)
        for k, length in enumerate(lengths):
            planes[:, k] = np.frombuffer(self.press.decompress(self.content[at : at + length]), np.uint8)
            at += length
        return planes.view("<u4").ravel()

    def ids(self) -> np.ndarray:
        return np.concatenate([np.zeros(0, "<u4"), *map(self.chunk, range(len(self.chunks)))])


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Where a folder lies; Hadoop writes local folders as file:/path, too."""
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Tokenise every text and write the ids to ``folder`` in the order of doc_id.

    Returns the list of files, one row for each: its name, how many ids and
    documents it has, and how many ids lie before it.  It is also written to
    the folder as ``_files``.  A task names each file afresh, and only files
    of tasks that ended well are listed, so retried and repeated tasks do no
    harm.  Null texts are empty and give the end id alone; a missing doc_id
    comes first and is stored as -1.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        part, number = TaskContext.get().partitionId(), 0
        out = IdFile()

        def close() -> pa.RecordBatch:
            name = f"ids-{part:06d}-{number:04d}-{uuid.uuid4().hex}.bin"
            with store.open_output_stream(f"{path}/{name}") as stream:
                stream.write(out.finish())
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "name": name, "ids": out.ids, "docs": sum(d.shape[1] for d in out.docs)}])

        for batch in batches:
            texts = batch.column("text")
            _, offsets = utf8(texts)
            doc_ids = batch.column("doc_id").fill_null(-1).to_numpy()
            for first, last in slices(offsets, _TEXT_BYTES):
                ids, sizes = word_encoder(model.value).encode(texts.slice(first, last - first), end_id)
                out.add(doc_ids[first:last], sizes, ids)
                if out.ids >= FILE_IDS:
                    yield close()
                    out, number = IdFile(), number + 1
        if out.docs:
            yield close()

    store, path = _file_system(folder)
    store.create_dir(path, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(write, "part long, number long, name string, ids long, docs long").collect()
    before, files = 0, []
    for row in sorted(rows):
        files.append((row.name, row.ids, row.docs, before))
        before += row.ids
    listed = spark.createDataFrame(files, "name string, ids long, docs long, start long")
    listed.write.parquet(f"{folder}/_files")
    return listed


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """From the files in ``folder``: doc_id, start, n_tokens and ids_crc32 of each document."""
    files = spark.read.parquet(f"{folder}/_files").select("name", "start")
    content = spark.read.format("binaryFile").option("pathGlobFilter", "ids-*.bin").load(folder)
    content = content.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stored in zip(batch.column("start").to_pylist(), batch.column("content"), strict=True):
                file = IdFileReader(stored.as_py())
                ids = memoryview(file.ids()).cast("B")
                ends = np.cumsum(file.sizes)
                sums = [zlib.crc32(ids[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), file.sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids), pa.array(ends - file.sizes + start), pa.array(file.sizes), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # One row for each file: the list is small by construction, the contents are not.
    return content.join(F.broadcast(files), "name").select("start", "content").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_as_tokens(spark: SparkSession, location: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents' token ids to files in the shared scratch folder, and report what the files hold."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = f"{ensure_checkpoint_dir(spark)}/token-ids-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, location, "documents"), folder, tokenizer_file)
    return read_token_files(spark, folder)
