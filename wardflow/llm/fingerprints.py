"""Document fingerprints whose likeness follows the edit distance (Order MinHash).

A text is seen as its k-mers, each numbered by its occurrence, so repeats count.
Every component of a fingerprint puts the numbered k-mers in an order of its
own, selects the first few, brings those back into the order in which they stand
in the text, and hashes that tuple.  Two texts agree in a component only if they
share the selected k-mers in the same sequence; a set-based signature would not
notice that passages were moved.

The orders are one random order entered at evenly spaced places, so a text is
hashed once however many components there are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.hashing import mixed, window_hashes
from wardflow.llm.tables import read_corpus_table, stored

WINDOW = 16
COMPONENTS = 64
SELECTED = 2
#: Numbered k-mers looked at first per component; all of them where these are too few.
NEARBY = 12

NEIGHBOUR_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                    "edited_fingerprint string, near_edited double, near_next double")
_STEP = np.uint64((1 << 64) // COMPONENTS)
_STARTS = np.arange(COMPONENTS, dtype=np.uint64) * _STEP


def numbered(kmers: np.ndarray) -> np.ndarray:
    """A random-looking value for each (k-mer, occurrence), in text order."""
    order = np.argsort(kmers)  # several times faster than a stable sort, so repeats are put right below
    ranked, occurrence = kmers[order], np.zeros(len(kmers), np.uint64)
    same = ranked[1:] == ranked[:-1]
    if same.any():
        repeats = np.flatnonzero(np.r_[same, False] | np.r_[False, same])
        run = np.cumsum(np.r_[True, ~same])[repeats]
        order[repeats] = np.sort(run * len(kmers) + order[repeats]) % len(kmers)
        first = np.r_[True, run[1:] != run[:-1]]
        place = np.arange(len(run))
        occurrence[repeats] = place - np.maximum.accumulate(np.where(first, place, 0))
    values = np.empty_like(kmers)
    values[order] = mixed(ranked + occurrence * np.uint64(0x9E3779B97F4A7C15))
    return values


def components(text: str | None) -> np.ndarray:
    """The fingerprint of a text as ``COMPONENTS`` 16-bit numbers; zeros without text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.zeros(COMPONENTS, np.uint16)
    values = numbered(window_hashes(data, min(WINDOW, len(data))))
    reach = int(_STEP) * NEARBY * COMPONENTS // len(values)
    if reach < int(_STEP):
        near = np.flatnonzero(values % _STEP < np.uint64(reach))
        picked, complete = _first_after(values[near], reach)
        if complete:
            return _tuples(values, near[picked])
    return _tuples(values, _first_after(values, None)[0])


def _first_after(values: np.ndarray, reach: int | None) -> tuple[np.ndarray, bool]:
    """For each start the places of the first values after it, and whether all lie within reach."""
    if len(values) < SELECTED and reach is not None:
        return np.empty(0, int), False
    order = np.argsort(values)
    take = min(SELECTED, len(values))
    at = np.searchsorted(values[order], _STARTS)[:, None] + np.arange(take)
    picked = order[at % len(values)]
    return picked, reach is None or bool((values[picked] - _STARTS[:, None] < np.uint64(reach)).all())


def _tuples(values: np.ndarray, picked: np.ndarray) -> np.ndarray:
    in_text_order = values[np.sort(picked, axis=1)]
    total = np.zeros(COMPONENTS, np.uint64)
    for column in in_text_order.T:
        total = mixed(total * np.uint64(3) + column)
    return (total >> np.uint64(48)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of components that two fingerprints have in common."""
    return float(np.mean(one == other))


def as_string(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.astype("<u2").tobytes()).decode()


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the next one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(doc_id, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> tuple:
    changed = edited(text, following)
    changed_own = components(changed)
    return (doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
            as_string(own), as_string(changed_own), likeness(own, changed_own),
            likeness(own, next_own))


def fingerprint_neighbours(documents: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprints of each text and of its edited text, compared with each other and the next.

    The next document is the one that follows by ``doc_id``, then by text; after
    the last comes the first.  A missing id comes first and a missing text
    counts as empty.  One row per input row; a single row follows itself.

    Rows are dealt out by ranges of ids and each task walks through its range.
    It sets aside the first and the last text of the range, and these few
    (two per task) are matched up afterwards.
    """
    spark = documents.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text"))

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, before = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = components(text)
                if before is None:
                    rows.append((None,) * 7 + (number, 0, doc_id, text))
                else:
                    rows.append(_compare(*before, text, own) + (None,) * 4)
                before = (doc_id, text, own)
            yield _batch(rows, edges)
        if before is not None:
            yield _batch([(None,) * 7 + (number, 1, *before[:2])], edges)

    edges = f"{NEIGHBOUR_SCHEMA}, part int, side int, edge_id long, edge_text string"
    walked = stored(ranged.mapInArrow(walk, edges), "fingerprints")

    in_order = Window.orderBy("part", "side")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = (walked.filter("part is not null")
            .withColumn("next_text", F.coalesce(F.lead("edge_text").over(in_order),
                                                F.first("edge_text").over(everything)))
            .filter("side = 1").select("edge_id", "edge_text", "next_text"))

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([_compare(doc_id, text, components(text), after, components(after))
                          for doc_id, text, after in zip(*(c.to_pylist() for c in batch.columns))],
                         NEIGHBOUR_SCHEMA)

    inner = walked.filter("part is null").select("doc_id", *_names(NEIGHBOUR_SCHEMA)[1:])
    return inner.unionByName(ends.mapInArrow(match, NEIGHBOUR_SCHEMA))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(",")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_neighbours(read_corpus_table(spark, data_dir, "documents"))
