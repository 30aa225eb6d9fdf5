"""Telling prose from junk by how far a text's make-up lies from that of its language.

Plain counts (repeated lines and passages, symbols) rule out the worst.  For
the rest, two histograms of each text, of its kinds of characters and of the most
common words, are compared with the average ones of its language by the
Jensen-Shannon distance.  A histogram of a short text says little, so each is only
judged from a least length on.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.hashing import combine_windows, word_hashes
from wardflow.llm.tables import read_corpus_table, stored

#: Function words that make up much of any text in the languages at hand.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on with as be at by this are from or have not an which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "fr": "de la le et les des en un du une que est pour qui dans par pas sur plus au ne se ce il avec",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus o",
}
#: First letters, or whole names, of the Unicode categories that are told apart.
CHARACTER_CLASSES = ("Lu", "Ll", "L", "M", "N", "P", "S", "Z", "C")
SYMBOLS = b"#*$%&|<>"

#: Words of a window; texts fail if too many words stand in windows that occur again.
WINDOW, MOST_REPEATED_PERCENT = 8, 30
LEAST_WORDS = 20
#: From how many words on each histogram is judged, and the greatest distance from the language's
#: average: a constant, and what chance adds in a text of n words, divided by the root of n.
LIMITS = {"characters": (20, 0.08, 0.8), "common": (50, 0.2, 3.0)}
#: Shares are added up as whole numbers, so that sums don't depend on their order.
SHARE_UNITS = 1e12

_SPACES = b" \t\n\x0b\x0c\r"


@cache
def _character_classes() -> np.ndarray:
    """The class of every code point below 65,536; further ones count as the last of these."""
    names = map(unicodedata.category, map(chr, range(1 << 16)))
    return np.array([next(n for n, known in enumerate(CHARACTER_CLASSES) if name.startswith(known))
                     for name in names], np.uint8)


@cache
def _common_words() -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes of the common words, as such and capitalised, with the number of each word; how many there are."""
    words = sorted({word for listed in COMMON_WORDS.values() for word in listed.split()})
    numbers = {int(word_hashes(form.encode())[0]): number
               for number, word in enumerate(words) for form in (word, word.capitalize())}
    return np.array(sorted(numbers), np.uint64), np.array([numbers[h] for h in sorted(numbers)]), len(words)


def repeated_words(words: np.ndarray) -> int:
    """How many words stand in windows of ``WINDOW`` words that the text holds at least twice."""
    _, window, count = np.unique(combine_windows(words, WINDOW), return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[window] > 1)
    edges = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + WINDOW, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def describe_text(text: str) -> tuple[int, int, int, int, int, np.ndarray, np.ndarray]:
    """The counts and histograms that ``judge_texts`` works with."""
    raw = text.encode("utf-8", "surrogatepass")
    data, words = np.frombuffer(raw, np.uint8), word_hashes(raw)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lines = [line for line in raw.split(b"\n") if line.strip(_SPACES)]
    known, numbers, size = _common_words()
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    common = np.bincount(numbers[at[known[at] == words]], minlength=size + 1)
    common[size] = len(words) - common.sum()
    return (len(words), len(text) - sum(map(raw.count, map(bytes, zip(_SPACES)))),
            int(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)).sum()), len(lines) - len(set(lines)),
            repeated_words(words),
            np.bincount(_character_classes()[np.minimum(points, 0xFFFF)], minlength=len(CHARACTER_CLASSES)), common)


def _described(documents: DataFrame) -> DataFrame:
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), *((name, pa.int64()) for name in counts),
                        *((name, pa.list_(pa.int32())) for name in LIMITS)])

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id.as_py(), lang.as_py(), *describe_text(text.as_py() or ""))
                    for doc_id, lang, text in zip(*batch.columns)]
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text").mapInArrow(
        describe, "doc_id long, lang string, " + ", ".join(f"{name} long" for name in counts)
        + ", characters array<int>, common array<int>")


def _shares(counts: str) -> Column:
    return F.transform(counts, lambda n: n / F.col(f"all_{counts}"))


def jensen_shannon(one: Column, other: Column) -> Column:
    """The distance, from 0 to 1, of two arrays of shares."""
    part = lambda x, sum_: F.when(x > 0, x * F.log2(2 * x / sum_)).otherwise(0.0)
    parts = F.zip_with(one, other, lambda x, y: part(x, x + y) + part(y, x + y))
    # Rounding can leave the sum of equal distributions just below zero.
    return F.sqrt(F.abs(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2))


def _references(described: DataFrame) -> DataFrame:
    """The average shares of each language, over its texts that don't fail the plain rules."""
    sound = described.filter("not base_failed")
    averages = None
    for name in LIMITS:
        average = (sound.select("lang", F.posexplode(_shares(name)).alias("bin", "share"))
                   .groupBy("lang", "bin").agg(F.sum((F.col("share") * SHARE_UNITS).cast("decimal(20,0)")).alias("sum"))
                   .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("bin", "sum"))).alias("bins"))
                   .select("lang", F.transform("bins", lambda b: b["sum"].cast("double")).alias("sums")))
        total = F.aggregate("sums", F.lit(0.0), lambda a, b: a + b)
        average = average.select("lang", F.transform("sums", lambda s: s / total).alias(f"usual_{name}"))
        averages = average if averages is None else averages.join(average, "lang")
    return averages


def judge_texts(documents: DataFrame) -> DataFrame:
    """What speaks for and against keeping each text as training data.

    Words are runs of characters other than ASCII white space.  Returns for every
    row ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that are equal to an earlier one), ``n_repeat_words`` (words in windows of
    eight that the text holds at least twice), ``base_failed`` (under 20 words, or
    over 30% of them repeated), ``characters_distance`` and ``common_distance``
    (how far its two histograms lie from the average of ``lang``), and ``kept``.

    The averages are taken over all texts of a language that don't fail; texts
    without ``lang`` are one of their own.  A missing or blank text has zeros and
    fails.  Distances are null for texts without words and languages of which
    every text fails.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    # Added up here, as a sum within the shares would be worked out again for each of them.
    sums = {f"all_{name}": F.aggregate(name, F.lit(0).cast("long"), lambda a, b: a + b) for name in LIMITS}
    described = stored(_described(documents).withColumns({"base_failed": failed, **sums}), "text-histograms")
    # Stored, so that its size is known when the join is planned.
    usual = stored(_references(described), "language-histograms")
    distance = lambda name: F.when(F.col("n_words") > 0, jensen_shannon(_shares(name), F.col(f"usual_{name}")))
    judged = described.join(usual, "lang", "left").withColumns(
        {f"{name}_distance": distance(name) for name in LIMITS})
    kept = ~F.col("base_failed")
    for name, (least, constant, chance) in LIMITS.items():
        unusual = F.col(f"{name}_distance") > constant + chance / F.sqrt("n_words")
        kept &= ~F.coalesce((F.col("n_words") >= least) & unusual, F.lit(False))
    return judged.withColumn("kept", kept).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        *(f"{name}_distance" for name in LIMITS), "kept")


def keep_good_texts(documents: DataFrame) -> DataFrame:
    """``documents`` without those that ``judge_texts`` wouldn't keep; of rows that repeat an id, one good text keeps all."""
    good = judge_texts(documents).filter("kept").select("doc_id").distinct()
    return documents.join(good, documents["doc_id"].eqNullSafe(good["doc_id"]), "left_semi")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict on every document."""
    return judge_texts(read_corpus_table(spark, data_dir, "documents"))
