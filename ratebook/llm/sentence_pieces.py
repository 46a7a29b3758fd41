"""Encoding texts as SentencePiece ids, and decoding them, for models that merge pairs.

The encoder reads a text once, from left to right. At each place it keeps the best way there: the piece that ends there
and where that piece begins. In a pair-merging model a path is admissible exactly if its neighbouring pieces are what
merging makes of them, and one admissible path leads to each place. Only places within the longest piece can still be
continued. As soon as the paths to all of them run through one boundary, the ids before it are final and leave the
window, so that memory does not grow with the text.

Characters without a piece are spelled in bytes. Null and empty texts have no ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .merging import Neighbours
from .storage import kept

#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_500_000
#: Stretches that no piece reaches beyond: letters, or other characters, with the blanks before them, and line ends.
_LETTER = r"[^\W\d_¹²³]"
_STRETCH = re.compile(rf" *{_LETTER}+| *(?:(?!{_LETTER})[^ \n])+|\n| +")


class Pieces(dict):
    """``pieces[stretch]``: the ids of a stretch of text as 32-bit integers in bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(read.get_piece_size())
        plain = [i for i in every if not (read.is_byte(i) or read.is_control(i) or read.is_unknown(i))]
        self.ids = {read.id_to_piece(i).replace("▁", " "): i for i in plain}
        self.bytes = {int(read.id_to_piece(i)[3:5], 16): i for i in every if read.is_byte(i)}
        if not all(map(_STRETCH.fullmatch, self.ids)):
            raise ValueError("the model has pieces that reach from letters into other characters")
        score = {piece: -read.get_score(i) for piece, i in self.ids.items()}
        self.fits = Neighbours(lambda a, b: score.get(a + b))
        self.beginnings = {x[:n] for x in self.ids for n in range(1, len(x) + 1)}
        self.longest = max(map(len, self.ids))
        self.spelled = [b""] * len(every)
        for piece, i in self.ids.items():
            self.spelled[i] = piece.encode()
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes((byte,))

    def stream(self, characters: Iterator[str]) -> Iterator[int]:
        """Ids of a text that is read character by character."""
        done, window, at = 0, "", 0  # window: the text from place ``done`` on
        way: dict[int, tuple[int, str]] = {0: (0, "")}
        opened: list[int] = []
        beginnings, ids, fits = self.beginnings, self.ids, self.fits
        for character in characters:
            window += character
            still = []
            for start in (*opened, at):
                piece = window[start - done :]
                if piece in beginnings:
                    still.append(start)
                    if at + 1 not in way and piece in ids and fits[way[start][1], piece]:
                        way[at + 1] = (start, piece)
            at += 1
            way.setdefault(at, (at - 1, ""))
            opened = still
            if not opened or len(window) > 4 * self.longest:
                boundary = self.boundary(way, done, [*opened, at])
                yield from self.path(way, done, boundary, window)
                window = window[boundary - done :]
                way = {place: x for place, x in way.items() if place >= boundary}
                done = boundary
        yield from self.path(way, done, at, window)

    @staticmethod
    def boundary(way: dict[int, tuple[int, str]], done: int, places: list[int]) -> int:
        """The last place that the paths to all ``places`` run through."""
        while len(set(places)) > 1:
            last = max(places)
            places = [way[x][0] if x == last and x > done else x for x in places]
        return places[0]

    def path(self, way: dict[int, tuple[int, str]], first: int, last: int, window: str) -> list[int]:
        out: list[int] = []
        place = last
        while place > first:
            start, piece = way[place]
            out += [self.ids[piece]] if piece else [self.bytes[b] for b in reversed(window[start - first : place - first].encode())]
            place = start
        return out[::-1]

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[stretch] = ids = np.fromiter(self.stream(iter(stretch)), dtype=np.int32).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text, which is read as if it began with a blank."""
        return b"".join(map(self.__getitem__, _STRETCH.findall(" " + text.replace("▁", " ")))) if text else b""

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


def model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def pieces_of(path: str) -> Pieces:
    return Pieces(model_bytes(path))


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, the ids, and whether decoding them gives the text back."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = kept(pieces_of, model_path)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = [x or "" for x in part.column(1).to_pylist()]
                ids = [np.frombuffer(pieces.encode(x), dtype=np.int32) for x in texts]
                ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                restored = [pieces.decode(x.tolist()) == text for x, text in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array(restored)], ["doc_id", "piece_ids", "restored"]
                )

    docs = docs.select("doc_id", F.col("text").cast("string"))
    return docs.mapInArrow(encode, f"doc_id {docs.schema[0].dataType.simpleString()}, piece_ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the text of each list of ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = kept(pieces_of, model_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([pieces.decode(x or []) for x in batch.column(1).to_pylist()], pa.string())], ["doc_id", "text"])

    encoded = encoded.select("doc_id", "piece_ids")
    return encoded.mapInArrow(decode, f"doc_id {encoded.schema[0].dataType.simpleString()}, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "restored")
