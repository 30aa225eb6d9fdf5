"""Credentials are found as a plain regular-expression scan finds them.  All are made up."""

from __future__ import annotations

import random
import re
import zlib

from wardflow.llm.secrets import BASE62, find_spans, mask_secrets, mask_text, scan_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)


def plainly(text):
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def checked_token(body):
    crc, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        crc, d = divmod(crc, 62)
        digits = BASE62[d] + digits
    return f"ghp_{body}{digits}"


def test_random_texts_match_the_plain_scan():
    rng = random.Random(5)
    pieces = ["password", "Passwd", "SECRET", "token", "api_key", "apiKEY", "=", ": ", '"', "'", " ",
              "AKIA", "AKIAQWERTY123456", "0123456789abcdef", "deadbeef" * 4, "é", "ſecret", "İ", "𝄞",
              "x", "longvalue99", "\n", "  = ", "token=", "KEY"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        assert [tuple(s) for s in find_spans(text)] == plainly(text), text


def test_only_tokens_with_a_right_checksum_count():
    good = checked_token("a1B2c3D4e5" * 3)
    bad = good[:-1] + ("0" if good[-1] != "0" else "1")
    assert [s.kind for s in find_spans(f"é {good} {bad}")] == ["checked_token"]
    assert mask_text(f"é {good} {bad}") == f"é [SECRET] {bad}"


def test_rows_with_nulls_repeats_and_other_columns(spark):
    rows = [(1, None, "a"), (1, "", "b"), (None, "token = abcdefgh1", "c"), (2, "clean", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted(scan_secrets(docs).collect(), key=lambda r: (r.doc_id or 0, r.spans))
    assert [(r.doc_id, r.n_assign, r.spans) for r in got] == [
        (None, 1, "assign:0:17"), (1, 0, ""), (1, 0, ""), (2, 0, "")]
    assert [r.text for r in mask_secrets(docs).collect()] == [None, "", "[SECRET]", "clean"]
    assert scan_secrets(docs.limit(0)).count() == 0
