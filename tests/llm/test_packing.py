"""Sequences hold every token exactly once, without gaps and with next to no padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardflow.llm.packing import Packer, WordTokenizer, closest_fill, pack_documents
from wardflow.llm.tables import read_corpus_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_closest_fill_matches_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        lengths, room = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))], rng.randint(0, 80)
        best = max(s for n in range(len(lengths) + 1) for c in combinations(lengths, n)
                   if (s := sum(c)) <= room)
        available = {v: lengths.count(v) for v in lengths}
        taken = closest_fill(available, room)
        assert sum(k * v for k, v in taken.items()) == best
        assert all(v <= available[k] for k, v in taken.items())


def test_ids_by_word_equal_ids_of_the_whole_text(spark, sf001):
    texts = [r.text or "" for r in read_corpus_table(spark, sf001, "documents").collect()]
    texts += ["a b\x1cc ̈x é \t\n İX <|endoftext|> don't ΟΔΟΣ 日本 語", " ", "\n\n"]
    whole, by_word = Tokenizer.from_file(PATH), WordTokenizer(PATH)
    for text, ids in zip(texts, by_word.encode(texts)):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_ids_stay_right_when_no_more_words_are_remembered():
    whole, by_word = Tokenizer.from_file(PATH), WordTokenizer(PATH, memory=1_500)
    rng = random.Random(8)
    for _ in range(200):
        text = "".join(rng.choices("aBé_1'sıİßÅ×÷ \n.,<|>!ǰ\u0301\u00a0µªΣ中١", k=rng.randint(0, 40)))
        assert by_word.encode([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_plain_words_are_encoded_together(monkeypatch):
    """Only words with marks or special tokens need a call of their own, the others get equal ids without one."""
    rng, whole = random.Random(5), Tokenizer.from_file(PATH)
    letters = "abcdefghijklmnopqrstuvwxyzABCÉéèñßöĳŒ×÷İıǅȺ0123456789'’“”—…-_.,!?#$%&|" + "etaoins" * 5
    words = ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(20_000)]
    words += ["ab" * 3_000, "a" * 5_000, "!?" * 2_000, "don't", "'S"]
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + ["", " ", "a\n\nb "]
    alone, slow = [], WordTokenizer._ids
    monkeypatch.setattr(WordTokenizer, "_ids", lambda self, text: alone.append(text) or slow(self, text))
    ids = WordTokenizer(PATH).encode([*texts, "x<|endoftext|>y a\u0301"])
    for text, found in zip(texts, ids):
        assert found.tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sorted(alone) == ["a\u0301", "x<|endoftext|>y"]


def test_ids_are_the_same_for_both_kinds_of_text_columns():
    texts, by_word = ["a b", "", "b c\nd"], WordTokenizer(PATH)
    short, long = (by_word.encode(pa.array(texts, kind)) for kind in (pa.string(), pa.large_string()))
    assert [x.tolist() for x in short] == [x.tolist() for x in long]
    assert by_word.encode([]) == []


def test_every_token_lands_once(spark, sf001):
    docs = read_corpus_table(spark, sf001, "documents").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "x y"), (-3, "one " * 70_000)],
                                docs.schema)
    docs = docs.unionByName(odd)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces, sequences, whole = defaultdict(list), defaultdict(list), Tokenizer.from_file(PATH)
    for r in pack_documents(docs, PATH).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, total = [], 0
        for start, part, total in sorted(pieces[doc_id]):
            assert start == len(ids)
            ids += part
        assert len(ids) == total
        assert ids == whole.encode(text, add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 2048 or at & (at - 1) == 0


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 6)], "doc_id long, text string, ids int")
    rows = pack_documents(docs, PATH).collect()
    assert sum(r.length for r in rows) == 6
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_words_are_remembered_up_to_a_size():
    """Words as long as in texts without spaces don't fill the memory, and all ids stay the same."""
    texts = [" ".join("字词" * 2_000 + str(i * 10 + j) for j in range(10)) for i in range(20)] + ["a b", "a c"]
    small, large = (WordTokenizer(PATH, memory) for memory in (100_000, 1 << 28))
    for text in texts:
        assert small.encode([text])[0].tolist() == large.encode([text])[0].tolist()
    assert sum(map(len, small._words)) * 4 < 100_000 < sum(map(len, large._words)) * 4


def test_tasks_can_forget_their_words(spark):
    """What a process remembers after a task is up to the caller; the pieces are the same."""
    from wardflow.llm.packing import word_tokenizer

    docs = spark.createDataFrame([(1, "some words here"), (2, "and some there")], "doc_id long, text string").coalesce(1)

    def remembered(batches):
        yield from batches
        yield pa.record_batch([pa.array([len(word_tokenizer(PATH, memory)._words)])], ["id"])

    pieces = []
    for memory, keep in ((1 << 20, True), (1 << 21, False)):
        packed = pack_documents(docs, PATH, word_memory=memory, keep_words=keep)
        pieces.append(sorted(map(tuple, packed.collect())))
        held = spark.range(0, 64, 1, 64).filter("id < 0").mapInArrow(remembered, "id long").collect()
        assert any(r.id for r in held) == keep
    assert pieces[0] == pieces[1]


def test_waiting_pieces_do_not_hold_their_whole_documents():
    packer = Packer(16, 0, True)
    for doc_id in range(10):
        packer.add(doc_id, np.arange(1000, dtype="<u4"))
    held = [piece.ids for pieces in packer.pool.values() for piece in pieces]
    assert len(held) == 10 and all(ids.base is None for ids in held)
