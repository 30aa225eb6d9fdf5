"""Aligning the tokens of two tokenizers over the same text.

Both token lists are given by where their tokens end, in bytes.  Over long
stretches the two agree token by token, only at different places of their lists:
at a fixed shift between the two indexes.  Such stretches are found by probing
1, 2, 4, ... ends ahead at the current shift.  Where the lists disagree, the
shorter token is followed until the ends meet again, which gives the next shift.

How often two ids are linked is counted over all texts.  Texts are encoded once
and kept as counts of id pairs, in lots that share one list of their pairs.  The
corpus-wide counts of a lot's pairs then go back to that lot alone, so neither
links nor the table of all pairs is ever sent to every task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import read_corpus_table, stored

#: How byte-level BPE cuts text into words before it merges their bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Ids of both tokenizers are below this.
ID_LIMIT = 1 << 16
LOW = (1 << 32) - 1
LONG_BLANK = 10_000
#: Counts of id pairs in a lot of texts.
LOT_PAIRS = 1 << 20


class Alignment(NamedTuple):
    """Groups as the index after their last token in each list, and the pairs of tokens that overlap."""

    a_stops: np.ndarray
    b_stops: np.ndarray
    a_links: np.ndarray
    b_links: np.ndarray


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """The groups and links of two lists of token ends.

    A group lies between neighbouring places where both lists have an end.
    Both lists must rise and end at the same place; no token is empty.
    """
    a, b = a_ends.tolist(), b_ends.tolist()
    # As bytes, stretches of ends are compared at memory speed.
    a_raw, b_raw = a_ends.astype("<u4").tobytes(), b_ends.astype("<u4").tobytes()
    i = j = 0
    runs, stops, links = [], [], []
    while True:
        at, to, step = 4 * i, 4 * j, 16
        while (ahead := a_raw[at:at + step]) == (other := b_raw[to:to + step]) and ahead:
            at, to, step = at + step, to + step, 2 * step
        unlike = int.from_bytes(ahead, "little") ^ int.from_bytes(other, "little")
        first = ((unlike & -unlike).bit_length() - 1) // 32 if unlike else 0
        alike = min(at // 4 + first, len(a)) - i
        if alike:
            runs += i, j, alike
            i, j = i + alike, j + alike
        if i == len(a):
            break
        x, y = a[i], b[j]
        links.append(i << 32 | j)
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
            links.append(i << 32 | j)
        i, j = i + 1, j + 1
        stops.append(i << 32 | j)
    a_runs, b_runs, counts = np.array(runs, np.int64).reshape(-1, 3).T
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    alone = (np.repeat(a_runs, counts) + within) << 32 | np.repeat(b_runs, counts) + within
    stops = np.sort(np.r_[alone + (1 << 32 | 1), np.array(stops, np.int64)])
    links = np.r_[alone, np.array(links, np.int64)]
    return Alignment(stops >> 32, stops & LOW, links >> 32, links & LOW)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printing]
    return {chr(byte): byte for byte in printing} | {chr(256 + n): byte for n, byte in enumerate(others)}


class _Vocabulary:
    """The bytes of each id, and how long they are."""

    def __init__(self, entries: dict[int, bytes]):
        self.bytes = [entries.get(number, b"") for number in range(max(entries) + 1)]
        self._lengths = np.array([len(entry) for entry in self.bytes])

    def ends(self, ids: list[int]) -> np.ndarray:
        return np.cumsum(self._lengths[ids])

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


class ByteLevelTokenizer(_Vocabulary):
    """Byte-level BPE from a ``tokenizers`` file whose ids are in the order of its merges."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["content"] for token in described["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): number
                 for token, number in described["model"]["vocab"].items() if token not in special}
        super().__init__({number: token for token, number in ranks.items()})
        self._path = path
        self._encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._slower.encode(text, add_special_tokens=False).ids
                if len(text) > LONG_BLANK and self.BLANK.search(text) else self._encoding.encode_ordinary(text)
                for text in texts]

    #: tiktoken runs out of stack within very long white space.
    BLANK = re.compile(rf"\s{{{LONG_BLANK}}}")

    @cached_property
    def _slower(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.encode_special_tokens = True  # what looks like one is plain text
        return tokenizer


class PieceTokenizer(_Vocabulary):
    """A SentencePiece model; it puts a space before each text."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(self._model.vocab_size()))
        super().__init__(dict(enumerate(map(self._piece_bytes, pieces))))

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@cache
def _tokenizers(byte_level: str, pieces: str) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    return ByteLevelTokenizer(byte_level), PieceTokenizer(pieces)


@cache
def _numbers() -> pa.Array:
    """Every id with each mark that may follow it."""
    return pa.array([f"{number}{mark}" for number in range(ID_LIMIT) for mark in ",|;"])


def describe_groups(a: np.ndarray, b: np.ndarray, found: Alignment) -> bytes:
    """The ids of each group as ``a1,a2|b1``, joined by ``;``."""
    entries = np.empty(len(a) + len(b), np.int64)
    for ids, stops, before, mark in ((a, found.a_stops, np.r_[0, found.b_stops[:-1]], 1),
                                     (b, found.b_stops, found.a_stops, 2)):
        marked = 3 * ids
        marked[stops - 1] += mark
        entries[np.arange(len(ids)) + np.repeat(before, np.diff(stops, prepend=0))] = marked
    # The strings taken lie one after another in memory, which joins them.
    _, offsets, joined = _numbers().take(pa.array(entries)).buffers()
    return joined[:np.frombuffer(offsets, np.int32)[len(entries)] - 1].to_pybytes()


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ENCODED = pa.schema([
    ("lot", pa.int64()), ("doc_id", pa.int64()), *((name, pa.int64()) for name in COUNTS),
    ("groups_sha256", pa.string()), ("slots", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
    ("pairs", pa.list_(pa.int64())), ("totals", pa.list_(pa.int64()))])
ENCODED_SCHEMA = ("lot long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                  "slots array<int>, times array<int>, pairs array<long>, totals array<long>")
RESULT = pa.schema([*ENCODED][1:7] + [("n_best", pa.int64()), ("count_sum", pa.int64())])


class _Lot:
    """Aligned texts that share one list of id pairs."""

    def __init__(self, number: int):
        self.number, self.size, self._rows, self._pairs, self._times = number, 0, [], [], []

    def add(self, doc_id: int | None, counts: tuple[int, ...], groups: str, links: np.ndarray) -> None:
        pairs, times = np.unique(links, return_counts=True)
        self._rows.append((doc_id, *counts, groups))
        self._pairs.append(pairs)
        self._times.append(times)
        self.size += len(pairs) + 1

    def written(self) -> pa.RecordBatch:
        """A row for each text and, last, one for the pairs that their ``slots`` point at."""
        pairs, slots = np.unique(np.concatenate(self._pairs), return_inverse=True)
        times = np.concatenate(self._times)
        totals = np.bincount(slots, times, len(pairs)).astype(np.int64)
        n = len(self._rows)
        ends = np.r_[0, np.cumsum([len(p) for p in self._pairs])]
        of_texts = [pa.ListArray.from_arrays(pa.array(np.r_[ends, ends[-1]], pa.int32()), pa.array(values, pa.int32()))
                    for values in (slots, times)]
        of_lot = [pa.array([None] * n + [values], pa.list_(pa.int64())) for values in (pairs, totals)]
        columns = [pa.array([*column, None], field.type) for column, field in zip(zip(*self._rows), list(ENCODED)[1:7])]
        return pa.record_batch([pa.array([self.number] * (n + 1)), *columns, *of_texts, *of_lot], schema=ENCODED)


def _encoded(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each text's counts, groups and id pairs, by lot."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _tokenizers(byte_level, pieces)
        lot = _Lot(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                ids, texts = (column.to_pylist() for column in batch.slice(start, 100).columns)
                for doc_id, text, a, b in zip(ids, texts, first.encode([" " + t for t in texts]), second.encode(texts)):
                    whole = b" " + text.encode()
                    if text and first.joined(a) == whole == second.joined(b):
                        found = align(first.ends(a), second.ends(b))
                        a, b = np.array(a), np.array(b)
                        groups = hashlib.sha256(describe_groups(a, b, found)).hexdigest()
                        links = a[found.a_links] * ID_LIMIT + b[found.b_links]
                        lot.add(doc_id, (len(a), len(b), len(found.a_stops), len(links)), groups, links)
                    else:
                        lot.add(doc_id, (0, 0, 0, 0), "", np.empty(0, np.int64))
                    if lot.size >= LOT_PAIRS:
                        yield lot.written()
                        lot = _Lot(lot.number + 1)
        if lot.size:
            yield lot.written()

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, ENCODED_SCHEMA)


def _summed(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """The texts of one lot with the sums of their links' corpus-wide counts."""
    count, best = np.zeros((2, counts.num_rows), np.int64)
    slot = counts["slot"].to_numpy()
    count[slot], best[slot] = counts["count"].to_numpy(), counts["is_best"].to_numpy()
    texts = texts.combine_chunks()
    slots, times = (texts[name].combine_chunks() for name in ("slots", "times"))
    ends = slots.offsets.to_numpy()
    slots, times = slots.values.to_numpy(), times.values.to_numpy().astype(np.int64)
    for name, weight in (("n_best", best), ("count_sum", count)):
        total = np.r_[0, np.cumsum(times * weight[slots])]
        texts = texts.append_column(name, pa.array(total[ends[1:]] - total[ends[:-1]]))
    return texts.select(RESULT.names)


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each text, and how usual its pairs of ids are.

    ``byte_level`` is the path of a byte-level BPE vocabulary for ``tokenizers``
    (its tokens are called a), ``pieces`` that of a SentencePiece model (b); all
    machines must have both.  Both see the text after one space.  Special tokens
    are plain text.

    Returns for every row ``doc_id``; ``n_a`` and ``n_b``, its tokens;
    ``n_groups``, the stretches between places where both have an end;
    ``n_links``, the pairs of tokens that overlap; ``groups_sha256``, a hash of
    the ids of each group as ``a1,a2|b1``, joined by ``;``; ``n_best``, the links
    whose pair of ids is, over all texts, linked most often among those of its b
    id, ties included; and ``count_sum``, the sum over links of how often their
    pair is linked in all texts.  A missing or empty text, and one that a
    tokenizer doesn't give back unchanged, has zeros and an empty hash.
    """
    encoded = stored(_encoded(documents, byte_level, pieces), "aligned-texts")
    in_lots = (encoded.filter("pairs is not null")
               .select("lot", F.posexplode(F.arrays_zip("pairs", "totals")).alias("slot", "of"))
               .select("lot", "slot", "of.pairs", "of.totals"))
    b_id = F.col("pairs") % ID_LIMIT
    counted = (in_lots.groupBy("pairs").agg(F.sum("totals").alias("count"))
               .withColumn("is_best", F.col("count") == F.max("count").over(Window.partitionBy(b_id))))
    back = in_lots.drop("totals").join(counted, "pairs").select(F.col("lot").alias("of_lot"), "slot", "count", "is_best")
    texts = encoded.filter("pairs is null").drop("pairs", "totals")
    return texts.groupBy("lot").cogroup(back.groupBy("of_lot")).applyInArrow(
        _summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                 "n_best long, count_sum long")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up in every document; vocabularies from $TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_corpus_table(spark, data_dir, "documents"),
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
