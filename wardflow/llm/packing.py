"""Packing documents into training sequences of a fixed number of tokens.

Whole sequences are cut from long documents as they come.  What remains of each
document waits in a pool, from which sequences are filled by minimum bin slack:
the longest piece goes in first, and a subset-sum search over the lengths of the
others finds the multiset that fills the rest most closely.  Where even that
leaves room, one more piece is cut to fit.  A task packs the documents of its
own partition, so neither tokens nor lengths are shuffled.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.alignment import byte_letters
from wardflow.llm.tables import read_corpus_table

CAPACITY = 2048
#: Id that ends every document.
END_OF_DOCUMENT = 1
#: Tokens that wait in the pool of a task before packing starts.
POOL_TOKENS = 1 << 22
#: Bytes of text that a task tokenizes at a time.
ENCODED_BYTES = 1 << 20
#: Packed tokens that a task hands back to Spark at a time.
WRITTEN_TOKENS = 1 << 19
#: Memory for the ids of words that a process has met: the first ones, so mostly common ones.
WORD_MEMORY = 100 << 20
#: What an entry takes besides its letters, counted as four bytes each.
ENTRY_BYTES = 180

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("ids", pa.list_(pa.int32()))])
PIECES_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                 "sequence_id long, offset long, ids array<int>")


class WordTokenizer:
    """A tokenizer that drops white space, run once per distinct word.

    Only for byte-level BPE vocabularies that mark word ends, split text into
    letters, single digits and other signs, and have their ids in the order of
    their merges; then the ids of a text are those of its words in turn, and the
    ids of a word those of its parts.  Parts are merged by tiktoken, which takes
    a fifth of the time: it sees a space after each part, as the mark of its end.
    """

    #: Words without combining marks or special tokens, split alike by any Unicode version.
    PLAIN = re.compile("[!-;=-~\u00c0-\u024f\u2010-\u2027]*")
    PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+| ")
    WORD_END = "</w>"

    def __init__(self, path: str, memory: int = WORD_MEMORY):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._tokenizer, self._memory = Tokenizer.from_file(path), memory
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token.removesuffix(self.WORD_END))) + b" " * token.endswith(self.WORD_END):
                 number for token, number in self._tokenizer.get_vocab(with_added_tokens=False).items()}
        self._merges = Encoding(os.path.basename(path), pat_str="[^ ]+ |  ", mergeable_ranks=ranks, special_tokens={})
        self._between_words = ranks[b"  "]
        self.forget()

    def forget(self) -> None:
        """Free the memory of the words met so far."""
        self._words: dict[str, bytes] = {}
        self._room = self._memory

    def encode(self, texts: list[str] | pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        if not len(texts):
            return []
        texts = texts.cast(pa.string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        # One long string turns into Python's strings far sooner than Arrow's many short ones.
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary), " ")
        ids = self._look_up(joined[0].as_py().split(" "))
        _, offsets, data = pa.array(ids, pa.large_binary()).take(words.indices).buffers()
        stops = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()] // 4
        return np.split(np.frombuffer(data or b"", "<u4")[:stops[-1]], stops[1:-1])

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        ids = list(map(self._words.get, words))
        new = [word for word, known in zip(words, ids) if known is None]
        if new:
            found = self._encode_words(new)
            self._remember(new, found)
            rest = iter(found)
            ids = [next(rest) if known is None else known for known in ids]
        return ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        plain = [word if self.PLAIN.fullmatch(word) else "" for word in words]
        # The space between two words is followed by another one, and both make one token.
        parts = self.PART.findall(" ".join(plain).lower())
        ids = self._merges.encode_to_numpy(" ".join([*parts, ""]))
        stops, data = 4 * np.flatnonzero(ids == self._between_words), ids.astype("<u4").tobytes()
        bounds = zip([0, *(stops + 4).tolist()], [*stops.tolist(), len(data)])
        return [data[start:stop] if same == word else np.array(self._ids(word), "<u4").tobytes()
                for word, same, (start, stop) in zip(words, plain, bounds, strict=True)]

    def _remember(self, words: list[str], ids: list[bytes]) -> None:
        """Add the first of these words, as many as there is room for."""
        sizes = list(accumulate(ENTRY_BYTES + 4 * len(word) for word in words))
        fitting = bisect_right(sizes, self._room)
        if fitting:
            self._room -= sizes[fitting - 1]
            self._words.update(zip(words[:fitting], ids))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@cache
def word_tokenizer(path: str, memory: int) -> WordTokenizer:
    """One tokenizer per process, so that tasks share the words it remembers."""
    return WordTokenizer(path, memory)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:length]),
                self._replace(start=self.start + length, ids=self.ids[length:]))


def closest_fill(available: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``room`` most closely.

    Bit n of ``reached`` says that some multiset adds up to n.  Counts enter in
    powers of two, and going back through the steps tells which were needed.
    """
    reached, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted(available, reverse=True):
        if reached >> room:
            break
        count, group = min(available[length], room // length), 1
        while count and not reached >> room:
            group = min(group, count)
            steps.append((length, group, reached))
            reached |= reached << (length * group) & full
            count, group = count - group, group * 2
    total, taken = reached.bit_length() - 1, defaultdict(int)
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            total -= length * group
            taken[length] += group
    return dict(taken)


class Packer:
    """Deals the tokens of documents out to sequences; every token lands in exactly one."""

    def __init__(self, capacity: int, first_sequence: int, with_ids: bool):
        self.capacity, self.sequence, self.with_ids = capacity, first_sequence, with_ids
        self.pool: dict[int, list[Piece]] = defaultdict(list)
        self.waiting, self.rows = 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        rest = Piece(doc_id, 0, len(ids), ids)
        while len(rest.ids) >= self.capacity:
            whole, rest = rest.split(self.capacity)
            self._write([whole])
        self._keep(rest)

    def pack(self, until: int) -> None:
        """Fill sequences until fewer than ``until`` tokens, or than a sequence holds, wait."""
        while self.waiting >= max(until, self.capacity):
            pieces = [self._take(max(self.pool))]
            room = self.capacity - len(pieces[0].ids)
            counts = {length: len(held) for length, held in self.pool.items() if length <= room}
            for length, count in closest_fill(counts, room).items():
                pieces += [self._take(length) for _ in range(count)]
                room -= length * count
            if room:
                fitting, rest = self._take(max(self.pool)).split(room)
                pieces.append(fitting)
                self._keep(rest)
            self._write(pieces)

    def packed(self, until: int) -> Iterator[pa.RecordBatch]:
        """What ``pack`` writes, a part at a time, so that a full pool isn't held twice."""
        while self.waiting >= max(until, self.capacity):
            self.pack(max(until, self.waiting - WRITTEN_TOKENS))
            yield self.written()

    def finish(self) -> None:
        """Pack all; the tokens left over go to sequences as long as powers of two.

        Such sequences need no padding.
        """
        self.pack(0)
        rest = [self._take(length) for length in sorted(self.pool, reverse=True)
                for _ in range(len(self.pool[length]))]
        left = sum(len(piece.ids) for piece in rest)
        while left:
            room, pieces = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                piece = rest.pop(0)
                if len(piece.ids) > room:
                    piece, after = piece.split(room)
                    rest.insert(0, after)
                pieces.append(piece)
                room -= len(piece.ids)
            self._write(pieces)

    def _keep(self, piece: Piece) -> None:
        if len(piece.ids):
            # A part of an array would hold all of its document in memory.
            self.pool[len(piece.ids)].append(piece._replace(ids=piece.ids.copy()))
            self.waiting += len(piece.ids)

    def _take(self, length: int) -> Piece:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.waiting -= length
        return piece

    def _write(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            length = len(piece.ids)
            self.rows.append((piece.doc_id, piece.start, length, zlib.crc32(piece.ids.tobytes()),
                              piece.doc_tokens, self.sequence, offset,
                              piece.ids.astype(np.int32) if self.with_ids else None))
            offset += length
        self.sequence += 1

    def written(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [[]] * len(PIECES)
        return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, PIECES)],
                               schema=PIECES)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   with_ids: bool = True, word_memory: int = WORD_MEMORY, keep_words: bool = True) -> DataFrame:
    """Pieces of documents by sequence and offset, covering every token exactly once.

    A document's tokens are those of its whole text and one end id, so a missing
    or empty text has just that id.  Sequences have ``capacity`` tokens, except
    those with what each task has left, whose lengths are powers of two.
    Sequence ids differ between tasks.  Repeated rows are packed separately.
    ``ids`` is null unless ``with_ids``.  The tasks of a worker process share the
    words it remembers, in up to ``word_memory`` bytes for as long as it lives.
    Without ``keep_words``, each task forgets them at its end: that takes more time,
    but leaves the memory to whatever the process does next.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path, word_memory)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33, with_ids)
        end = np.array([END_OF_DOCUMENT], "<u4")
        try:
            for batch in batches:
                at_once = 100 * max(1, batch.num_rows * ENCODED_BYTES // (100 * max(1, batch.nbytes)))
                for first in range(0, batch.num_rows, at_once):
                    ids, texts = batch.slice(first, at_once).columns
                    documents = zip(ids.to_pylist(), tokenizer.encode(texts))
                    while some := list(islice(documents, 100)):
                        for doc_id, tokens in some:
                            packer.add(doc_id, np.concatenate([tokens, end]))
                        if packer.waiting >= POOL_TOKENS:
                            yield from packer.packed(POOL_TOKENS // 2)
                        yield packer.written()
        finally:
            if not keep_words:
                tokenizer.forget()
        yield from packer.packed(0)
        packer.finish()
        yield packer.written()

    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(pack, PIECES_SCHEMA))


def default_tokenizer(folder: str | None = None) -> str:
    """The path of the vocabulary that documents are packed with; ``folder`` defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"), default_tokenizer(),
                          with_ids=False).drop("ids")
