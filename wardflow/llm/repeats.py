"""Removing passages that already stand earlier in the corpus, byte for byte.

Prefix doubling tells repeated strings from unique ones without comparing texts:
Spark sorts positions by the string that starts there, drops those whose string
is unique, and goes on with longer strings for the rest, until they are unique
or as long as the threshold.

Doing so for every position would shuffle many times the corpus.  Each string of
threshold length contains the smallest hash among its ``GRAM``-byte parts, and
equal strings contain it at the same place.  So the first round sorts only these
selected positions, about one in forty, each standing for the run of windows
that select it.  The second takes the whole text of such a run: runs that are
copied whole, as most are, are settled at once.  Only where copies differ nearby
does the last round compare windows one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.hashing import PartHashes, mixed
from wardflow.llm.tables import id_filter, read_corpus_table, stored

LENGTH = 100
GRAM = 20
#: Windows that are hashed at once; also the room for a place in a sort key.
BLOCK = 1 << 19

RUNS = "gram long, context long, doc_id long, place long"
SPANS = "doc_id long, tag int, start long, end long"


def lowest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def window_runs(data: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring windows that select the same position.

    Yields the hash of the selected gram, the hash of the text that the run
    covers, the run's first window and its number of windows.
    """
    for base in range(0, len(data) - length + 1, BLOCK):
        hashes = PartHashes(data[base:base + BLOCK + length - 1])
        grams = hashes.every(GRAM)
        place = np.arange(len(grams), dtype=np.uint64)
        room = np.uint64(BLOCK.bit_length())
        selected = lowest_of(grams >> room << room | place, length - GRAM + 1) & np.uint64((1 << int(room)) - 1)
        starts = np.flatnonzero(np.r_[True, selected[1:] != selected[:-1]])
        ends = np.r_[starts[1:], len(selected)]
        chosen = selected[starts].astype(np.int64)
        context = mixed(hashes.part(starts, ends + length - 1) + (chosen - starts).astype(np.uint64))
        yield grams[chosen], context, starts + base, ends - starts


def _runs(documents: DataFrame, length: int) -> DataFrame:
    """All runs; ``place`` holds the first window, the number of windows and the text's tag."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, tag, text in zip(*batch.columns):
                for gram, context, start, count in window_runs(np.frombuffer(text.as_buffer(), np.uint8), length):
                    place = start << 24 | count << 16 | tag.as_py()
                    yield pa.record_batch([gram.view(np.int64), context.view(np.int64),
                                           np.full(len(start), doc_id.as_py()), place],
                                          ["gram", "context", "doc_id", "place"])

    return documents.filter(F.length("data") >= length).select("doc_id", "tag", "data").mapInArrow(cut, RUNS)


def _differing(documents: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Windows of ``runs`` whose string starts earlier too, found by comparing all windows."""
    wanted = runs.groupBy("doc_id", "tag").agg(F.collect_set(F.struct("gram", "start", "count")).alias("runs"))

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, tag, text, runs in zip(*batch.columns):
                text, rows = text.as_buffer(), runs.values
                gram, start, count = (rows.field(name) for name in ("gram", "start", "count"))
                parts = [text[s:s + c + length - 1].to_pybytes()
                         for s, c in zip(start.to_pylist(), count.to_pylist())]
                yield pa.record_batch([gram, pa.repeat(doc_id, len(parts)), pa.repeat(tag, len(parts)),
                                       start, count, pa.array(parts, pa.binary())],
                                      ["gram", "doc_id", "tag", "start", "count", "part"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, last = np.empty(0, np.uint64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            gram, doc_id, tag, start, count = (c.to_numpy() for c in batch.columns[:5])
            part = batch.column("part")
            at = np.frombuffer(part.buffers()[1], np.int32)[part.offset:part.offset + len(part) + 1]
            data = np.frombuffer(part.buffers()[2], np.uint8)[at[0]:at[-1]]
            row = np.repeat(np.arange(len(gram)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            window = (at[:-1] - at[0])[row] + step
            strings = PartHashes(data).part(window, window + length)
            # Rows come by gram and then by position, so the first of equal strings is the earliest.
            _, first, same = np.unique(strings, return_index=True, return_inverse=True)
            repeated = (first[same] != np.arange(len(row))) | np.isin(strings, seen)
            # Strings of the last gram may go on in the next batch.
            going_on = strings[gram[row] == gram[-1]]
            seen = np.union1d(seen, going_on) if last == gram[-1] else np.unique(going_on)
            last = gram[-1]
            found = np.flatnonzero(repeated)
            if len(found):
                new = np.r_[True, (np.diff(found) != 1) | (np.diff(row[found]) != 0)]
                begin, end = found[new], found[np.r_[new[1:], True]]
                yield pa.record_batch([doc_id[row[begin]], tag[row[begin]], start[row[begin]] + step[begin],
                                       start[row[end]] + step[end] + length], ["doc_id", "tag", "start", "end"])

    near = documents.filter(id_filter(wanted, "doc_id")).join(wanted, ["doc_id", "tag"])
    parts = near.select("doc_id", "tag", "data", "runs").mapInArrow(
        texts, "gram long, doc_id long, tag int, start long, count int, part binary")
    by_position = ["gram", "doc_id", "start", "tag"]
    return (parts.repartition("gram").dropDuplicates(by_position).sortWithinPartitions(*by_position)
            .mapInArrow(compare, SPANS))


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of bytes covered by strings that start earlier too: ``doc_id``, ``tag``, ``start``, ``end``.

    ``documents`` has ``doc_id``, ``tag`` and ``data``.  Spans may overlap.
    """
    by_gram = Window.partitionBy("gram").orderBy("doc_id", "place")
    by_context = Window.partitionBy("gram", "context").orderBy("doc_id", "place")
    here = F.struct("doc_id", "place")
    # First the unique strings go, then whole runs that stand earlier too are told from the others.
    ranked = (_runs(documents, length)
              .withColumn("earliest", F.first(here).over(by_gram))
              .withColumn("more", F.lead("gram").over(by_gram).isNotNull())
              .filter((here != F.col("earliest")) | F.col("more"))
              .withColumn("copied", F.first(here).over(by_context) != here)
              .withColumn("contexts", F.count(F.when(~F.col("copied"), 1)).over(Window.partitionBy("gram")))
              .filter("copied or contexts > 1")
              .select("gram", "doc_id", "copied", F.shiftright("place", 24).alias("start"),
                      F.shiftright("place", 16).bitwiseAND(255).cast("int").alias("count"),
                      F.col("place").bitwiseAND(65535).cast("int").alias("tag")))
    ranked = stored(ranked, "repeated-runs")
    copied = ranked.filter("copied").select(
        "doc_id", "tag", "start", (F.col("start") + F.col("count") + length - 1).alias("end"))
    return copied.union(_differing(documents, ranked.filter("not copied"), length))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that touch or overlap as one, in order."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def _without(data: Column, spans: Column) -> Column:
    @F.arrow_udf("struct<removed:array<struct<start:long,end:long>>,kept:binary>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, found):
            text = text.as_py()
            runs = merged([(s["start"], s["end"]) for s in spans.as_py()])
            edges = [0, *(edge for run in runs for edge in run), len(text)]
            rows.append({"removed": [{"start": s, "end": e} for s, e in runs],
                         "kept": b"".join(text[s:e] for s, e in zip(edges[::2], edges[1::2]))})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    return cut(data, spans)


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each text's UTF-8 bytes without those that repeat earlier ones.

    A byte goes if a string of ``length`` bytes around it also starts earlier: in
    a row with a smaller id, or further up in the same text.  All strings are
    judged on the given texts.  Returns ``doc_id``, ``data`` (all bytes),
    ``removed`` (the maximal removed spans) and ``kept`` (the bytes left) for
    every row.

    A missing text counts as empty and a missing id as the smallest.  Rows that
    repeat an id count as one text when it comes to what is earlier; equal rows
    are treated alike.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    documents = documents.select(
        F.col("doc_id").alias("id"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), data.alias("data"),
        F.xxhash64("text").bitwiseAND(65535).cast("int").alias("tag"))
    spans = stored(repeated_spans(documents.drop("id"), length), "repeated-spans")
    by_text = spans.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    affected = id_filter(spans, "doc_id")
    untouched = documents.filter(~affected).withColumn("spans", F.lit(None))
    cut = (documents.filter(affected).join(by_text, ["doc_id", "tag"], "left")
           .withColumn("cut", F.when(F.col("spans").isNotNull(),
                                     _without(F.col("data"), F.coalesce("spans", F.array())))))
    none = F.array().cast("array<struct<start:long,end:long>>")
    return untouched.select(F.col("id").alias("doc_id"), "data", none.alias("removed"), F.col("data").alias("kept")).union(
        cut.select("id", "data", F.coalesce("cut.removed", none), F.coalesce("cut.kept", "data")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that stand earlier."""
    cut = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    n_bytes, n_kept = F.length("data").cast("long"), F.length("kept").cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - n_kept).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
