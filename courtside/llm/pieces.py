"""Encode texts to the ids of a sentence-piece model, and decode them, through a table of distinct words.

A model marks every space. Where no piece holds a marker after another
character, what stands between two marked places never influences its
neighbours, so a text is cut there into marked words. A task segments each
distinct word once, keeps the ids in a table and joins them back to all places
where the word stands; only the table's lookups are done per word.

A null text is an empty one and has no pieces but the end id. Texts of any
length are read whole; the table is emptied when it grows past a fixed size,
which costs time but changes no result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
TABLE_CHARS, GROUP_CHARS = 1 << 22, 1 << 20


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``values[start : start + size]`` one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def groups(texts: pa.Array) -> Iterator[list[str]]:
    """Whole texts, about a million characters at a time."""
    group, chars = [], 0
    for value in texts:
        group.append(value.as_py() or "")
        chars += len(group[-1])
        if chars > GROUP_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


class WordTable(dict):
    """Numbers of the distinct marked words met so far, and the ids of each. The empty word is a text's end."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("the model has pieces that cross a space, so words cannot be segmented one by one")
        self.prefixed = self.processor.normalize("a").startswith(MARK)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self[""] = 0
        self.fresh: list[str] = []
        self.chars = 0
        self.ids, self.sizes = np.array([self.processor.eos_id()], np.int32), np.ones(1, np.int64)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number

    def learn(self) -> None:
        """Segment the words met since the last call. The model itself puts a marker before each of them."""
        texts = [w[1:] if self.prefixed and w[0] == MARK else w for w in self.fresh]
        mark = [self.processor.piece_to_id(MARK)]
        found = [ids or mark for ids in self.processor.encode(texts, num_threads=1)]
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64, len(found))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
        self.chars += sum(map(len, self.fresh))
        self.fresh = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        if self.chars > TABLE_CHARS:
            self.forget()
        numbers, ends = array("i"), []
        for text in texts:
            numbers.extend(map(self.__getitem__, map(itemgetter(0), MARKED_WORD.finditer(self.processor.normalize(text)))))
            numbers.append(0)
            ends.append(len(numbers))
        if self.fresh:
            self.learn()
        numbers = np.frombuffer(numbers, np.int32)
        sizes = self.sizes[numbers]
        totals = np.concatenate([[0], np.cumsum(sizes)])[[0, *ends]]
        return gathered(self.ids, (np.cumsum(self.sizes) - self.sizes)[numbers], sizes), np.diff(totals)


@lru_cache(2)
def word_table(model: bytes) -> WordTable:
    return WordTable(model)


def read_model(path: str) -> bytes:
    """The model file, read where the job is started; it travels to the tasks with the function."""
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column | str, model: bytes) -> Column:
    """Ids of each text, as the model's own library gives them, with the end id last."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        table = word_table(model)
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for group in groups(texts):
            for parts, part in zip((ids, sizes), table.encode(group)):
                parts.append(part)
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(ids))

    return encoded(text)


class Surfaces:
    """The bytes that each id stands for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        p = self.processor = SentencePieceProcessor(model_proto=model)
        unknown = p.decode([p.unk_id()]).encode()
        surfaces = [
            unknown if p.is_unknown(i) else b"" if p.is_control(i) else bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i)
            else p.id_to_piece(i).replace(MARK, " ").encode()
            for i in range(p.vocab_size())
        ]
        self.marked = np.array([p.id_to_piece(i).startswith(MARK) for i in range(p.vocab_size())])
        self.sizes = np.array([len(s) for s in surfaces], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(surfaces), np.uint8)
        self.prefixed = p.normalize("a").startswith(MARK)

    def decode(self, ids: np.ndarray) -> str:
        """The text of one list of ids. The marker that the model put first goes."""
        letters = gathered(self.letters, self.starts[ids], self.sizes[ids]).tobytes()
        try:
            text = letters.decode()
        except UnicodeDecodeError:  # bytes that no text encodes to: the library's own replacement rule
            return self.processor.decode(ids.tolist())
        led = self.marked[ids[self.sizes[ids] > 0][:1]].any()
        return text[1:] if self.prefixed and led else text


@lru_cache(2)
def surfaces_of(model: bytes) -> Surfaces:
    return Surfaces(model)


def decode(ids: Column | str, model: bytes) -> Column:
    """The text that each list of ids stands for; null for null."""

    @F.arrow_udf(StringType())
    def decoded(lists: pa.Array) -> pa.Array:
        surfaces = surfaces_of(model)
        return pa.array([surfaces.decode(v.values.to_numpy()) if v.is_valid else None for v in lists], pa.string())

    return decoded(ids)
