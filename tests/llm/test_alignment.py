"""Token alignment against a plain comparison of all tokens, corpus-wide counts included."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from wardflow.llm import alignment
from wardflow.llm.alignment import align, align_tokenizers


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_groups(a, b):
    """Groups and overlapping pairs of two lists of token lengths, token by token."""
    spans = lambda sizes: list(zip(np.cumsum([0, *sizes]), np.cumsum(sizes)))
    links = [(i, j) for i, (s, e) in enumerate(spans(a)) for j, (t, f) in enumerate(spans(b)) if s < f and t < e]
    common = sorted(set(np.cumsum(a)) & set(np.cumsum(b)))
    return [int((np.cumsum(a) <= end).sum()) for end in common], links


def test_random_cuts_match_the_plain_comparison():
    rng = random.Random(1)
    for _ in range(400):
        size, density = rng.randint(1, 90), rng.random()
        shared = {n for n in range(1, size) if rng.random() < density}
        cuts = [sorted(shared | {n for n in range(1, size) if rng.random() < 0.1} | {size}) for _ in range(2)]
        a, b = (np.diff([0, *ends]) for ends in cuts)
        found = align(np.cumsum(a), np.cumsum(b))
        stops, links = plain_groups(a, b)
        assert found.a_stops.tolist() == stops
        assert sorted(zip(found.a_links.tolist(), found.b_links.tolist())) == links


def plainly(texts, files):
    """The whole result, with the tokenizers called one by one."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    # Each byte's letter, from how the library itself writes the characters that hold it.
    letters = {}
    for char in map(chr, [*range(0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x10FFFF, 4096)]):
        written = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(char)[0][0]
        letters.update(zip(written, char.encode()))

    def piece(number):
        name = second.id_to_piece(number)
        return bytes([int(name[3:5], 16)]) if second.is_byte(number) else name.replace("▁", " ").encode()

    rows, counts = {}, Counter()
    for number, text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [piece(i) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            rows[number] = None
            continue
        ends = [np.cumsum([len(t) for t in tokens]).tolist() for tokens in (a_bytes, b_bytes)]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            to_i, to_j = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            links += [(a[m], b[n]) for m in range(i, to_i) for n in range(j, to_j)
                      if ends[0][m] - len(a_bytes[m]) < ends[1][n] and ends[1][n] - len(b_bytes[n]) < ends[0][m]]
            i, j = to_i, to_j
        rows[number] = len(a), len(b), len(groups), ";".join(groups), links
        counts.update(links)
    highest = {}
    for (_, b), count in counts.items():
        highest[b] = max(count, highest.get(b, 0))
    return {number: (0, 0, 0, 0, "", 0, 0) if row is None else (
        *row[:3], len(row[4]), hashlib.sha256(row[3].encode()).hexdigest(),
        sum(counts[link] == highest[link[1]] for link in row[4]), sum(counts[link] for link in row[4]))
        for number, row in rows.items()}


def test_texts_match_the_plain_comparison(spark, sf0001, files, monkeypatch):
    given = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = ["", None, " ", "  two  spaces ", "\n\n\t", "<|endoftext|> </s> <s> <0x41> <unk>", "a▁b", " x",
           "\U0001d11e clef 你好", "é ﬁ \x00 \x7f", "\r\n", "x" * 5_000, " " * 12_000 + "end"]
    extra = spark.createDataFrame([(-1 - n, text) for n, text in enumerate(odd)], "doc_id long, text string")
    table = given.union(extra)
    got = {r[0]: tuple(r[1:]) for r in align_tokenizers(table.repartition(3), *files).collect()}
    assert got == plainly([tuple(row) for row in table.collect()], files)


def test_lots_of_any_size_give_the_same(spark, files, monkeypatch):
    rows = [(n % 7, f"word{n % 5} and more of it été {n}") for n in range(60)] + [(None, "word1"), (None, None)]
    table = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, lot int").coalesce(1)
    whole = sorted(map(str, align_tokenizers(table, *files).collect()))
    assert len(whole) == len(rows)
    lot_size = 25
    monkeypatch.setattr(alignment, "LOT_PAIRS", lot_size)
    assert sorted(map(str, align_tokenizers(table, *files).collect())) == whole
    assert align_tokenizers(table.limit(0), *files).count() == 0
