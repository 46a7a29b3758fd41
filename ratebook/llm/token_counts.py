"""Token counts of a byte-level BPE tokenizer from a compiled finite-state transducer.

The transducer reads the bytes of a pretoken (a word with its leading space, a number, ...). Each transition carries the
change in the number of tokens, so that a pretoken's count is the sum along its path. States and transitions are
compiled when a text first needs them. Pretokens start in the start state, so the state map of a chunk that begins with
one is constant, and the maps compose by adding up: a prefix sum over the pretokens of a block gives every document's
count.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .merging import Neighbours, byte_letters
from .storage import kept
from .words import blocks, hash_runs

#: States, and pretokens with known counts, that a worker keeps before it starts afresh.
STATES = 300_000
REMEMBERED = 2_000_000

SPACE_CHAR, OTHER_SPACE, LETTER, NUMBER, OTHER = range(5)
#: White space characters beyond the separators.
_CONTROLS = (*range(0x09, 0x0E), 0x85)


def character_kinds() -> np.ndarray:
    """Kind of every code point as the split pattern sees it."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for code in range(0x110000):
        first = unicodedata.category(chr(code))[0]
        if first != "C":
            kinds[code] = {"L": LETTER, "N": NUMBER}.get(first, OTHER)
            if unicodedata.category(chr(code)) in ("Zs", "Zl", "Zp"):
                kinds[code] = OTHER_SPACE
    kinds[list(_CONTROLS)] = OTHER_SPACE
    kinds[0x20] = SPACE_CHAR
    return kinds


class Transducer:
    """Number of tokens of a pretoken."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            described = json.load(file)
        self.special = [x["content"] for x in described["added_tokens"]]
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        spelled = lambda token: bytes(map(byte.__getitem__, token))
        merges = [x if isinstance(x, list) else x.split(" ") for x in described["model"]["merges"]]
        ranks = {(spelled(a), spelled(b)): rank for rank, (a, b) in enumerate(merges)}
        self.fits = Neighbours(lambda a, b: ranks.get((a, b)))
        tokens = {spelled(x) for x in described["model"]["vocab"] if x not in self.special}
        self.beginnings = {x[:n] for x in tokens for n in range(1, len(x) + 1)}
        self.tokens = tokens
        self.restart()

    def restart(self) -> None:
        #: What a state knows: the last token, and for each open ending of the text that a token may still cover, the
        #: token before it and how many tokens the text has beyond it.
        self.states: list[tuple] = [(b"", ())]
        self.numbers = {self.states[0]: 0}
        self.next: dict[int, tuple[int, int]] = {}

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        last, endings = self.states[state]
        still, change, token = [], 0, b""
        for ending, before, beyond in (*endings, (b"", last, 0)):
            longer = ending + bytes((byte,))
            if longer in self.beginnings:
                still.append((longer, before, beyond))
                if not token and longer in self.tokens and self.fits[before, longer]:
                    token, change = longer, 1 - beyond
        known = (token, tuple((ending, before, beyond + change) for ending, before, beyond in still))
        if known not in self.numbers:
            self.numbers[known] = len(self.states)
            self.states.append(known)
        self.next[state << 8 | byte] = out = (self.numbers[known], change)
        return out

    def count(self, pretoken: bytes) -> int:
        state = total = 0
        follow = self.next
        for byte in pretoken:
            step = follow.get(state << 8 | byte) or self.compile(state, byte)
            state = step[0]
            total += step[1]
        if len(self.states) > STATES:
            self.restart()
        return total


def pretokens(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Start of each pretoken of a block of texts.

    Letters, numbers and other characters form runs; the last blank of a run of white space goes with what follows it;
    after a run's end, 's 't 'm 'd 're 've 'll stand alone.
    """
    size = len(data)
    lead = (data & 0xC0) != 0x80
    code = data.astype(np.uint32)
    padded = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint32) & 0x3F
    for low, more in ((0xC0, 1), (0xE0, 2), (0xF0, 3)):
        at = np.flatnonzero((data >= low) & (data < (0xE0, 0xF0, 0xF8)[more - 1]))
        value = data[at].astype(np.uint32) & (0x3F >> more)
        for k in range(1, more + 1):
            value = value << 6 | padded[at + k]
        code[at] = value
    at = np.flatnonzero(lead)
    kind = kinds[code[at]]
    blank = kind <= OTHER_SPACE
    first = np.searchsorted(at, offsets)  # first character of each text
    begins = np.zeros(len(at) + 1, dtype=bool)
    begins[first] = True
    begins = begins[:-1]
    previous = np.concatenate(([OTHER], kind[:-1])).astype(np.uint8)
    after_blank = np.concatenate(([False], blank[:-1])) & ~begins
    start = np.where(blank, ~after_blank, (previous != kind) & (previous != SPACE_CHAR)) | begins
    # White space before a word: its last character stands alone, or goes with the word if it is a blank.
    last_blank = blank & ~np.concatenate((blank[1:], [True])) & ~np.concatenate((begins[1:], [True]))
    start |= last_blank
    text = code[at]
    quote = np.flatnonzero((text == 0x27) & start)
    if len(quote):
        ahead = np.concatenate((text, np.zeros(2, np.uint32)))
        end = np.searchsorted(first, quote, side="right")
        room = np.concatenate((first, [len(at)]))[end] - quote
        one, two = ahead[quote + 1], ahead[quote + 2]
        short = np.isin(one, [ord(x) for x in "stmd"]) & (room > 1)
        long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))) & (room > 2)
        start[(quote + 1)[short | long]] = False
        stop = np.concatenate(((quote + 2)[short], (quote + 3)[long]))
        start[stop[stop < len(at)]] = True
    return at[start] if size else at


class Counter:
    """Token counts of Arrow string columns."""

    def __init__(self, tokenizer_path: str):
        self.transducer = Transducer(tokenizer_path)
        self.kinds = character_kinds()
        self.known: dict[int, int] = {}

    def block(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        start = pretokens(data, offsets, self.kinds)
        end = np.append(start[1:], len(data))[: len(start)]
        keys, sample, which = np.unique(hash_runs(data, start, end), return_index=True, return_inverse=True)
        counts = list(map(self.known.get, keys.tolist()))
        if None in counts:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            raw = data.tobytes()
            for i, value in enumerate(counts):
                if value is None:
                    at = sample[i]
                    counts[i] = self.known[int(keys[i])] = self.transducer.count(raw[start[at] : end[at]])
        sums = np.concatenate(([0], np.cumsum(np.array(counts, dtype=np.int64)[which]))) if len(start) else np.zeros(1, np.int64)
        return np.diff(sums[np.searchsorted(start, offsets)])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a special token's string in a text is that token."""
        texts = texts.fill_null("").cast(pa.large_string())
        total = np.zeros(len(texts), dtype=np.int64)
        parts, owner = texts, np.arange(len(texts))
        for special in self.transducer.special:
            split = pc.split_pattern(parts, special)
            pieces = split.value_lengths().to_numpy(zero_copy_only=False)
            np.add.at(total, owner, pieces - 1)
            parts, owner = split.flatten(), np.repeat(owner, pieces)
        counts = [self.block(data, offsets) for _, data, offsets in blocks(parts)]
        if counts:
            np.add.at(total, owner, np.concatenate(counts))
        return total


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, UTF-8 length and number of tokens of every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept(Counter, tokenizer_path)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            arrays = [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(counter.count(texts))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_tokens"])

    docs = docs.select("doc_id", F.col("text").cast("string"))
    return docs.mapInArrow(count, f"doc_id {docs.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Token count of every document, and whether it exceeds ``limit``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = with_token_counts(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
