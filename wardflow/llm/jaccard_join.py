"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets are one class.  Classes that may be similar are
brought together in small groups, and a prefix tree then finds all links of a
group exactly: it stores the sets in one global order, so sets that begin alike
share nodes and the overlaps summed up so far, and it leaves out subtrees whose
remaining length cannot lift the overlap to the threshold.

All classes that share a band of min-hashes are in one group.  Two sets at the
threshold share none of the 64 bands with a probability under one in ten million,
and more similar ones far more rarely still, whatever other texts there are.
Prefix filtering would be certain, but a quarter of all n-grams would have to be
shuffled, and texts that share a common passage would meet by the thousands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.hashing import combine_windows, mixed, word_hashes
from wardflow.llm.tables import id_filter, read_corpus_table, stored

WORDS = 5
#: Links need 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
BANDS, BAND_ROWS = 64, 5
#: N-grams and sets that are joined at once; larger groups are joined two parts at a time, as large together.
PART_NGRAMS, PART_SETS = 1_000_000, 4_000

_PERMUTATIONS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32) | 1
_SALTS = np.random.Generator(np.random.PCG64(8)).integers(0, 1 << 64, (2, BANDS), np.uint64)


def ngrams(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams; see ``link_texts``."""
    hashes = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    grams = combine_windows(hashes, min(words, len(hashes))) if len(hashes) else hashes
    return np.unique(mixed(grams + np.uint64(min(words, len(hashes)))))


def set_hash(grams: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit hashes of a whole set, as signed numbers."""
    return tuple(int(mixed(grams ^ salt).sum(dtype=np.uint64).astype(np.int64)) for salt in _SALTS[:, 0])


def bands(grams: np.ndarray) -> np.ndarray:
    """``BANDS`` hashes, each of ``BAND_ROWS`` min-hashes of the set."""
    low, least = grams.astype(np.uint32), None
    for start in range(0, len(low), 512):
        part = (low[start:start + 512, None] * _PERMUTATIONS).min(axis=0)
        least = part if least is None else np.minimum(least, part)
    total = _SALTS[1].copy()
    for row in least.reshape(BAND_ROWS, BANDS):
        total = mixed(total + row)
    return total.view(np.int64)


def similar(overlap: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (one + other - overlap)


class _Paths:
    """The sets as paths of a prefix tree, in a few flat arrays.

    Only n-grams that several sets share matter; those that lie in the same sets
    act as one item with a weight.  Items are numbered in the global order, those
    of many sets first, so that similar sets begin alike.  The sets are sorted by
    their items and numbered anew: those below any node of the tree then are
    neighbours, and a node is a range of sets and a depth.
    """

    def __init__(self, sets: list[np.ndarray]):
        n = len(sets)
        sizes = np.array([len(s) for s in sets])
        grams = np.concatenate(sets)
        order = np.argsort(grams, kind="stable")
        grams, owner = grams[order], np.repeat(np.arange(n, dtype=np.int32), sizes)[order]
        starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        counts = np.diff(starts, append=len(grams))
        starts, counts = starts[counts > 1], counts[counts > 1]
        del grams, order
        marks = np.r_[np.uint64(0), np.cumsum(mixed(owner.astype(np.uint64) + np.uint64(1)))]
        _, first, self.weight = np.unique(marks[starts + counts] - marks[starts], return_index=True, return_counts=True)
        del marks
        common = np.argsort(-counts[first], kind="stable")
        first, self.weight = first[common], self.weight[common]
        self.held_by = counts[first]  # sets that hold each item
        self.holders_at = np.cumsum(self.held_by) - self.held_by
        holders = owner[_ranges(starts[first], self.held_by)]
        item = np.repeat(np.arange(len(first), dtype=np.int32), self.held_by)
        by_set = np.argsort(holders, kind="stable")
        lengths = np.bincount(holders, minlength=n)
        ends = np.cumsum(lengths)
        path = item[by_set]
        keys = [path[end - length:end].astype(">i4").tobytes() for end, length in zip(ends, lengths)]
        #: The former number of each set.
        self.set_number = np.array(sorted(range(n), key=keys.__getitem__))
        self.sizes, self.lengths = sizes[self.set_number], lengths[self.set_number]
        self.items = path[_ranges((ends - lengths)[self.set_number], self.lengths)]
        self.at = np.cumsum(self.lengths) - self.lengths
        renamed = np.empty(n, np.int32)
        renamed[self.set_number] = np.arange(n)
        self.holders = renamed[holders]
        # What the items behind each one of the same set weigh together.
        upto = np.cumsum(self.weight[self.items])
        self.rest = np.repeat(np.r_[0, upto][self.at + self.lengths], self.lengths) - upto

    def holding(self, items: np.ndarray) -> np.ndarray:
        """For each set the weight of those of ``items`` that it holds."""
        counts = self.held_by[items]
        holders = self.holders[_ranges(self.holders_at[items], counts)]
        return np.bincount(holders, np.repeat(self.weight[items], counts), len(self.sizes)).astype(np.int64)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def join_sets(sets: list[np.ndarray], percent: int = SIMILARITY) -> np.ndarray:
    """For each set the number of the first one that it is linked with, directly or along others.

    Every node of the tree is visited with the sets that may still be similar to
    one below it, and with their overlap so far.
    """
    tree = _Paths(sets)
    sizes, group = tree.sizes, np.arange(len(sets))

    def link(member: int, probes: np.ndarray, overlap: np.ndarray) -> None:
        linked = probes[similar(overlap, sizes[probes], sizes[member], percent)]
        joined = np.unique(group[np.r_[linked, member]])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]

    # Neighbours wait with what their parent was visited with, so that only one path is in memory.
    stack = [(0, len(sets), 0, None, 0, np.arange(len(sets)), np.zeros(len(sets), np.int64))]
    while stack:
        low, high, depth, item, longest_rest, probes, overlap = stack.pop()
        below = group[low:high]
        # A pair is looked at from its latter set only, and not at all once both are in one group.
        open_ = probes < high
        if (below == below[0]).all():
            open_ &= group[probes] != below[0]
        probes, overlap = probes[open_], overlap[open_]
        if item is not None:
            overlap = overlap + tree.holding(np.array([item]))[probes]
            reachable = np.minimum(overlap + longest_rest, sizes[probes])
            alive = similar(reachable, sizes[probes], sizes[low:high].min(), percent)
            probes, overlap = probes[alive], overlap[alive]
        if not len(probes):
            continue
        if high - low == 1:
            rest = tree.items[tree.at[low] + depth:tree.at[low] + tree.lengths[low]]
            link(low, probes, overlap + tree.holding(rest)[probes])
            continue
        while low < high and tree.lengths[low] == depth:  # sets that end here come first
            link(low, probes, overlap)
            low += 1
        here = tree.at[low:high] + depth
        items, rests = tree.items[here], tree.rest[here]
        starts = np.flatnonzero(np.r_[True, items[1:] != items[:-1]]) if len(items) else []
        for start, end in zip(starts, [*starts[1:], high - low]):
            stack.append((low + start, low + end, depth + 1, items[start], rests[start:end].max(), probes, overlap))
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, group, tree.set_number)
    found = np.empty(len(sets), np.int64)
    found[tree.set_number] = first[group]
    return found


def _sketched(documents: DataFrame) -> DataFrame:
    """Size, set hashes and bands of each text; no bands for empty sets."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns):
                doc_id, grams = doc_id.as_py(), ngrams(text.as_py())
                rows.append((doc_id, len(grams), *set_hash(grams), bands(grams) if len(grams) else None))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(),) * 4 + (pa.list_(pa.int64()),)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  ["doc_id", "n_shingles", "hash_a", "hash_b", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, hash_a long, hash_b long, bands array<long>")


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``set_id`` and ``group`` of the classes that may have a link."""
    banded = classes.select("set_id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("set_id").alias("leader"), F.count("*").alias("n"))
    # One shared band is enough: similar classes may have another leader in each band they share.
    common = banded.join(leaders.filter("n > 1").drop("n"), "band").select("set_id", "leader")
    return connected_components(common).toDF("set_id", "group")


def _links(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of ``set_id`` that connect all linked classes."""
    candidates = stored(_candidate_groups(classes).join(classes.drop("bands"), "set_id"), "candidates")
    size = F.greatest(F.sum("n_shingles") / PART_NGRAMS, F.count("*") / PART_SETS)
    parts = candidates.groupBy("group").agg(
        F.when(size <= 1, 1).otherwise(F.ceil(2 * size)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    # A set goes to all pairs of parts that include its own, so every two sets meet.
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    pairs = F.when(F.col("parts") == 1, F.array(F.struct(part.alias("low"), part.alias("high")))).otherwise(
        F.transform(F.filter(others, lambda p: p != part),
                    lambda p: F.struct(F.least(p, part).alias("low"), F.greatest(p, part).alias("high"))))
    placed = (candidates.join(parts, "group").withColumn("place", F.explode(pairs))
              .select("doc_id", "set_id", "hash_a", "hash_b",
                      F.xxhash64("group", "place.low", "place.high").alias("place")))
    # One row per text however many places it goes to, so texts are cut into n-grams once.  A broadcast of
    # few places would filter and cut texts in the same tasks, each with two Python processes that then stay.
    texts = documents.select("doc_id", "text").filter(id_filter(candidates, "doc_id")).join(
        placed.groupBy("doc_id", "set_id", "hash_a", "hash_b").agg(F.collect_list("place").alias("places"))
        .hint("merge"), "doc_id")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text, set_id, hash_a, hash_b, places in zip(*batch.columns):
                grams = ngrams(text.as_py())
                # Rows that repeat an id may have another text.
                if set_hash(grams) == (hash_a.as_py(), hash_b.as_py()):
                    places = places.as_py()
                    yield pa.record_batch(
                        [pa.array(places, pa.int64()), pa.array([set_id.as_py()] * len(places), pa.int64()),
                         pa.array([grams.view(np.int64)] * len(places), pa.list_(pa.int64()))],
                        ["place", "set_id", "grams"])

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sets = None, {}
        for batch in batches:
            for at, set_id, grams in zip(*batch.columns):
                if at.as_py() != place:
                    yield joined(sets)
                    place, sets = at.as_py(), {}
                if set_id.as_py() not in sets:
                    sets[set_id.as_py()] = grams.values.to_numpy()
        yield joined(sets)

    def joined(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        ids = np.fromiter(sets, np.int64, len(sets))
        first = ids[join_sets(list(sets.values()))] if len(sets) > 1 else ids
        linked = ids != first
        return pa.record_batch([pa.array(ids[linked]), pa.array(first[linked])], ["a", "b"])

    return (texts.mapInArrow(cut, "place long, set_id long, grams array<long>")
            .repartition("place").sortWithinPartitions("place").mapInArrow(join, "a long, b long"))


def _linked(documents: DataFrame) -> DataFrame:
    """What ``link_texts`` returns, with each row's set hashes and ``group``, null without n-grams."""
    sketched = stored(_sketched(documents), "text-sketches")
    classes = stored(
        sketched.filter("bands is not null and doc_id is not null").groupBy("hash_a", "hash_b", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
        .withColumn("set_id", F.monotonically_increasing_id()), "text-classes")
    joined = connected_components(_links(documents, classes)).toDF("set_id", "group")
    grouped = (classes.drop("bands", "n_shingles").join(joined, "set_id", "left")
               .withColumn("group", F.coalesce("group", "set_id")))
    lowest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = stored(grouped.join(lowest, "group").select("hash_a", "hash_b", "group", "component_id"), "text-groups")
    return sketched.drop("bands").join(found, ["hash_a", "hash_b"], "left").withColumn(
        "component_id",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id")))


def link_texts(documents: DataFrame) -> DataFrame:
    """The component of each text under links of similar n-gram sets.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text with fewer than ``WORDS`` words has all of them as its one
    n-gram.  Texts link when their sets have a Jaccard similarity of 0.75 or more.

    Returns ``doc_id``, ``n_shingles`` (the size of the set) and
    ``component_id``, the smallest id reachable by links, for every row.  A null,
    empty or blank text has no n-grams and links with nothing.  Rows without an
    id have no component of their own and lend none to others.
    """
    return _linked(documents).select("doc_id", "n_shingles", "component_id")


def _set_hashes(texts: pa.Array) -> pa.Array:
    """Hashes of each text's n-gram set; null without n-grams."""
    sets = map(ngrams, texts.to_pylist())
    return pa.array([dict(zip(("hash_a", "hash_b"), set_hash(grams))) if len(grams) else None for grams in sets],
                    pa.struct({"hash_a": pa.int64(), "hash_b": pa.int64()}))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """``documents`` without near duplicates: of each group of linked texts one row with the smallest id stays.

    Texts without words all stay, as do rows without an id.  Rows that repeat an
    id are judged each by its own text.
    """
    linked = stored(_linked(documents).filter("doc_id is not null"), "text-links")
    per_id = linked.groupBy("doc_id").agg(
        F.max(F.expr("doc_id = component_id")).alias("stays"), F.count("*").alias("rows"))
    judged = stored(per_id.filter("not stays or rows > 1").drop("rows"), "judged-texts")
    doubtful = id_filter(judged, "doc_id")
    row = documents.select("doc_id", F.struct(*documents.columns).alias("row"))
    others = row.filter(doubtful).join(judged, "doc_id", "left").filter("stays is null or stays")
    alone = others.filter("stays is null")
    # What is left has a repeated id, so only the text tells which row stands for its group.
    chosen = (linked.filter("doc_id = component_id and group is not null")
              .join(judged.filter("stays"), "doc_id", "left_semi")
              .groupBy("group").agg(F.min(F.struct("doc_id", "hash_a", "hash_b")).alias("first"))
              .select("first.*", F.lit(True).alias("chosen")))
    hashes = F.arrow_udf(_set_hashes, "hash_a long, hash_b long")
    repeated = (others.filter("stays").withColumn("set", hashes("row.text")).select("doc_id", "row", "set.*")
                .join(chosen, ["doc_id", "hash_a", "hash_b"], "left").filter("chosen or hash_a is null")
                .withColumn("blank", F.when(F.col("hash_a").isNull(), F.monotonically_increasing_id())))
    once = repeated.groupBy("doc_id", "hash_a", "hash_b", "blank").agg(F.first("row").alias("row"))
    return row.filter(~doubtful).select("row.*").union(alone.select("row.*")).union(once.select("row.*"))


def text_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return link_texts(read_corpus_table(spark, data_dir, "documents"))
