"""SentencePiece encoding as a shortest path through a weighted finite-state transducer, and decoding."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.text import distinct_parts, read_table, slices, spread, utf8

SPACE = "▁"
_TEXT_BYTES = 4_000_000
_IDS = 400_000
_NEVER = float("inf")
_AHEAD = 6
# Longer parts, such as texts without spaces, hardly come again, so their paths are not kept.
_LONGEST = 40


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol buffer message."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (message[at] & 0x7F) << shift
            shift, at = shift + 7, at + 1
            if message[at - 1] < 0x80:
                return value, at

    at = 0
    while at < len(message):
        key, at = number(at)
        kind = key & 7
        if kind == 0:
            value, at = number(at)
        else:
            size, at = number(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = message[at : at + size], at + size
        yield key >> 3, value


class PieceTransducer:
    """The normaliser, pieces and byte fallback of a byte-pair SentencePiece model.

    States are the pieces read last.  An arc reads a piece's characters and
    writes its id; it weighs nothing if merging would leave this piece and
    the one before it whole, and infinitely much otherwise.  Merging has one
    outcome, so exactly one path through the arcs that fit a text has a finite
    weight: the shortest one, and the pieces that merging gives.  Characters
    without a piece take the path of their bytes.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        parts = list(_fields(model))
        trainer = dict(_fields(next((v for k, v in parts if k == 2), b"")))
        rules = dict(_fields(next((v for k, v in parts if k == 3), b"")))
        if trainer.get(3, 1) != 2 or rules.get(2):
            raise ValueError("only byte-pair models without a character map are supported")
        if rules.get(4, 1) or not rules.get(5, 1):
            raise ValueError("only models that keep every space are supported")
        self.prefix = bool(rules.get(3, 1))
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = library.get_piece_size()
        self.bytes = [0] * 256
        self.ids: dict[str, int] = {}
        self.texts: list[bytes] = []
        for i in range(count):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.texts.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                self.texts.append(b"")
            else:
                self.ids[piece] = i
                self.texts.append(piece.replace(SPACE, " ").encode())
        order = {i: -library.get_score(i) for i in self.ids.values()}
        # For each piece: what stands at its left and right edge as it is merged, and when the next merge takes that in.
        self.left: dict[int, list[tuple[str, float]]] = {}
        self.right: dict[int, list[tuple[str, float]]] = {}
        self.order = {p: order[i] for p, i in self.ids.items() if len(p) > 1}
        for piece, i in list(self.ids.items()):
            edges = self._merge(piece)
            if edges is None:  # no order of merges makes this piece
                del self.ids[piece]
            else:
                self.left[i], self.right[i] = edges
        # Lengths of the long pieces by their first characters, longest first.
        longer: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > _AHEAD:
                longer.setdefault(piece[:_AHEAD], set()).add(len(piece))
        self.longer = {start: tuple(sorted(sizes, reverse=True)) for start, sizes in longer.items()}
        self.length = {i: len(piece) for piece, i in self.ids.items()}
        self.shorter = {i: next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), -1) for piece, i in self.ids.items()}
        # Which ASCII characters stand side by side in some piece; between any others a text can be cut.
        self.joined = np.ones((256, 256), bool)
        self.joined[:128, :128] = False
        for piece in self.ids:
            text = piece.replace(SPACE, " ").encode()
            for a, b in zip(text, text[1:], strict=False):
                self.joined[a, b] = True
        self.sizes = np.array([len(x) for x in self.texts])
        self.letters = np.frombuffer(b"".join(self.texts), np.uint8)
        # Bytes that are only part of a character.
        self.partial = np.array([len(x) == 1 and x[0] >= 0x80 for x in self.texts])
        self._reset()

    def _reset(self) -> None:
        self.fits = lru_cache(maxsize=1 << 17)(self._fits)
        self.path = lru_cache(maxsize=1 << 17)(self._path)
        self.ahead = lru_cache(maxsize=1 << 17)(self._ahead)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("fits", "path", "ahead")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._reset()

    def _merge(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """Merge a piece's characters, best pair first; the edges met on the way, or None if they don't all merge."""
        row = list(piece)
        left, right = [], []
        while len(row) > 1:
            rank, at = min((self.order.get(a + b, _NEVER), k) for k, (a, b) in enumerate(zip(row, row[1:], strict=False)))
            if rank == _NEVER:
                return None
            if at == 0:
                left.append((row[0], rank))
            if at == len(row) - 2:
                right.append((row[-1], rank))
            row[at : at + 2] = [row[at] + row[at + 1]]
        return [*left, (piece, _NEVER)], [*right, (piece, _NEVER)]

    def _fits(self, before: int, after: int) -> bool:
        """Whether no merge over the border comes before the merges that complete both pieces."""
        order = self.order
        for a, a_ends in self.right[before]:
            for b, b_ends in self.left[after]:
                rank = order.get(a + b)
                # Of equal merges the one further left comes first.
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def _ahead(self, text: str) -> tuple[tuple[int, ...], int]:
        """For the next few characters: the lengths of longer pieces that may start here, and the longest piece among them."""
        piece = next((self.ids[text[:n]] for n in range(len(text), 0, -1) if text[:n] in self.ids), -1)
        return self.longer.get(text, ()), piece

    def _path(self, text: str) -> bytes:
        """The ids on the shortest path for a part of a text, as 32-bit numbers."""
        text = text.replace(" ", SPACE)
        ids, fits, ahead, shorter, length = self.ids, self.fits, self.ahead, self.shorter, self.length
        path: list[int] = []  # pieces taken so far; a character without a piece stands as a number below -1
        closed: set[int] = set()  # places from which no path of finite weight leads on
        at, size = 0, len(text)
        piece = -1
        while at < size:
            if piece == -1:
                sizes, piece = ahead(text[at : at + _AHEAD])
                for n in sizes:
                    if (found := ids.get(text[at : at + n])) is not None:
                        piece = found
                        break
                if piece == -1:
                    path.append(-2 - ord(text[at]))
                    at += 1
                    continue
            while piece != -1 and (at + length[piece] in closed or (path and path[-1] >= 0 and not fits(path[-1], piece))):
                piece = shorter[piece]
            if piece != -1:
                path.append(piece)
                at += length[piece]
                piece = -1
            else:  # go back and leave the last piece by a shorter one
                while piece == -1:
                    closed.add(at)
                    piece = path.pop()
                    at -= length[piece]
                    piece = shorter[piece]
        out = array("i")
        for piece in path:
            if piece >= 0:
                out.append(piece)
            else:
                out.extend(self.bytes[b] for b in chr(-2 - piece).encode())
        return out.tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has.

        Texts are cut wherever no piece reaches over, and each distinct part is composed once.
        """
        data, offsets = utf8(texts)
        filled = np.diff(offsets) > 0
        if self.prefix:
            data = np.insert(data, offsets[:-1][filled], 0x20)
            offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joined[data[:-1], data[1:]]
        cut[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        parts, which = distinct_parts(data, starts)
        paths = [self.path(part) if len(part) <= _LONGEST else self._path(part) for part in parts]
        sizes = np.fromiter(map(len, paths), np.int64, len(paths)) // 4
        ids, count = spread(np.frombuffer(b"".join(paths), np.int32), sizes, which)
        return ids, np.diff(np.concatenate([[0], np.cumsum(count)])[np.searchsorted(starts, offsets)])

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text as a list, worked out for a bounded slice of texts at a time."""
        _, offsets = utf8(texts)
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for first, last in slices(offsets, _TEXT_BYTES):
            part = self.encode(texts.slice(first, last - first))
            ids.append(part[0])
            sizes.append(part[1])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(ids)))

    def decode(self, ids: list[int]) -> str:
        """The text that a list of ids stands for."""
        text = b"".join(map(self.texts.__getitem__, ids))
        return (text[1:] if self.prefix and text[:1] == b" " else text).decode("utf-8", "replace")

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """The texts that lists of ids stand for; a null stands for an empty text."""
        count = lists.value_lengths().fill_null(0).to_numpy()
        out = [pa.array([], pa.string())]
        for first, last in slices(np.concatenate([[0], np.cumsum(count)]), _IDS):
            part = lists.slice(first, last - first)
            ids = part.flatten().to_numpy()
            if self.partial[ids].any():
                out.append(pa.array([self.decode(x.as_py() or []) for x in part], pa.string()))
                continue
            data, sizes = spread(self.letters, self.sizes, ids)
            bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(count[first:last])])]
            if self.prefix:
                begins = bounds[:-1][np.diff(bounds) > 0]
                begins = begins[data[begins] == 0x20]
                data, bounds = np.delete(data, begins), bounds - np.searchsorted(begins, bounds)
            out.append(pa.Array.from_buffers(pa.string(), last - first, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]))
        return pa.concat_arrays(out)


@lru_cache(maxsize=2)
def load_transducer(model_file: str) -> PieceTransducer:
    with open(model_file, "rb") as file:
        return PieceTransducer(file.read())


def coded_pieces(spark: SparkSession, transducer: PieceTransducer):
    """A column function: the SentencePiece ``ids`` of a text, and the text that they stand for as ``decoded``.

    Null and empty texts have no ids.  One function gives both, as Spark
    would encode a text once more for a separate function that decodes.
    """
    shared = spark.sparkContext.broadcast(transducer)

    @F.arrow_udf("ids array<int>, decoded string")
    def code(texts: pa.Array) -> pa.Array:
        ids = shared.value.encode_all(texts)
        return pa.StructArray.from_arrays([ids, shared.value.decode_all(ids)], ["ids", "decoded"])

    return code


def default_model() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """For each document its piece ids, their number, and whether they decode to the very same text.

    A text with the mark U+2581 in it decodes to a space there, so it doesn't.
    """
    spark, transducer = docs.sparkSession, load_transducer(model_file or default_model())
    coded = coded_pieces(spark, transducer)("text")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        coded["ids"].alias("ids"),
        F.size(coded["ids"]).cast("long").alias("n_ids"),
        (coded["decoded"] == F.col("text")).alias("round_trip"),
    )


def document_pieces(spark: SparkSession, location: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_pieces(read_table(spark, location, "documents"))
