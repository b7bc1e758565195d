"""Find groups of texts whose sets of word shingles overlap, and group them.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold; a group is everything that links reach. No link is missed and no
pair of texts is compared without cause:

1. Texts with equal sets become one set.
2. A set may lack only a few shingles of a similar one. So of its smallest
   hashes, a prefix a little longer than that number must contain something
   both have. Shingles that few prefixes hold are indexed one by one. Shingles
   in very many prefixes say little alone; they are indexed as pairs within
   narrow hash ranges, for which prefixes are extended, since one missing
   shingle can spoil all pairs of a range.
3. Sets that share an index entry are candidates if counts of their shingles
   in hash ranges allow the similarity. Large sets have more ranges, since full
   ranges look alike in unrelated sets. Each entry yields at most one link
   per set, a spanning forest of its candidates, never all pairs.
4. Candidate groups are small and hold every similar pair. The whole sets meet
   in one, and the similarity is computed exactly.

Index entries and candidate groups over a fixed size are dealt out as pairs of
blocks, so that no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradejot.llm.tables import briefly_stored, connected_components, stored
from tradejot.llm.text_hash import mix, shingle_set, small_batches, texts
from tradejot.llm.workers import tidy

_RANGES = (64, 512, 4096)  # of sets up to 1,024 shingles, up to 8,192, and of larger ones
_COMMON = 256  # prefixes that hold a shingle, from which on it is indexed in pairs
_BLOCK = 1024  # sets of one index entry or candidate group that meet in a task
_SMALL = 64  # sets under this size have every shingle indexed alone


def _levels(size: int, percent: int) -> range:
    """Widths of hash ranges to index a set under; similar sets have one in common.

    0 stands for shingles indexed alone.
    """
    low, high = -(-size * percent // 100), size * 100 // percent
    level = lambda n: 0 if n < _SMALL else n.bit_length() - 3
    return sorted({level(n) for n in (low, size, high)})


def _ranges(hashes: np.ndarray, level: int) -> np.ndarray:
    return hashes >> np.uint64(64 - level)


def _prefix(hashes: np.ndarray, percent: int) -> int:
    """How many of the smallest hashes are enough even if all are common."""
    lacks = len(hashes) * (100 - percent) // 100
    need = lacks + 1
    for level in _levels(len(hashes), percent):
        if level:
            ranges = _ranges(hashes, level)
            new = np.concatenate(([True], ranges[1:] != ranges[:-1]))
            held = np.arange(1, len(hashes) + 1) - np.cumsum(new)
            need = max(need, int(np.searchsorted(held, lacks + 1)) + 1)
    return min(need, len(hashes))


def _counts(hashes: np.ndarray) -> bytes:
    """How many hashes fall in each range, 255 at most."""
    ranges = _RANGES[(len(hashes) > 1024) + (len(hashes) > 8192)]
    found = np.bincount((hashes & np.uint64(ranges - 1)).astype(np.int64), minlength=ranges)
    return np.minimum(found, 255).astype(np.uint8).tobytes()


class _Counts:
    """Counts of many sets; two sets are compared by as many ranges as both have."""

    def __init__(self, counts: list[bytes]):
        own = [np.frombuffer(x, np.uint8) for x in counts]
        self.levels = []
        for ranges in _RANGES:
            has = np.array([len(x) >= ranges for x in own], bool)
            # Ranges are low bits of the hashes, so those of a finer division fold into a coarser one.
            folded = [x.reshape(-1, ranges).sum(0, dtype=np.int32) for x, yes in zip(own, has) if yes]
            self.levels.append((has, np.cumsum(has) - 1, np.stack(folded) if folded else None))

    def allow(self, one: np.ndarray, two: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Whether the sets may differ in no more than ``most`` shingles."""
        hit = np.ones(len(one), bool)
        for has, row, counts in self.levels:
            open_ = np.flatnonzero(hit & has[one] & has[two])
            for at in range(0, len(open_), 1 << 12):
                part = open_[at : at + (1 << 12)]
                hit[part] = np.abs(counts[row[one[part]]] - counts[row[two[part]]]).sum(1) <= most[part]
        return hit


def _digests(words: int, percent: int):
    """(id, ver, size, two hashes of the set, its prefix, its counts by hash range) of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(text, words) for text in texts(batch["text"])]
            marks = [(mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    batch["ver"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(np.array([m[k] for m in marks], np.uint64).view(np.int64)) for k in (0, 1)),
                    pa.array([s[: _prefix(s, percent)].view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    pa.array([_counts(s) for s in sets], pa.binary()),
                ],
                ["id", "ver", "size", "mark", "mark2", "prefix", "counts"],
            )

    return tidy(rows)


def _entries(percent: int):
    """(entry, id) of each set from its repeated prefix shingles ``rare`` and ``common``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, counts = [], np.zeros(len(batch), np.int64)
            columns = (batch[c].to_pylist() for c in ("size", "rare", "common"))
            for i, (size, rare, common) in enumerate(zip(*columns, strict=True)):
                own = [np.array(rare, np.int64).view(np.uint64)]
                common = np.sort(np.array(common, np.int64).view(np.uint64))
                for level in _levels(size, percent):
                    if not level:
                        own.append(common)
                        continue
                    ranges = _ranges(common, level)
                    for step in range(1, len(common)):
                        pairs = np.flatnonzero(ranges[step:] == ranges[:-step])
                        if not len(pairs):
                            break
                        own.append(mix(common[pairs] * np.uint64(3) + common[pairs + step] + np.uint64(level)))
                found += own
                counts[i] = sum(map(len, own))
            row = pa.array(np.repeat(np.arange(len(batch)), counts))
            entry = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(entry.view(np.int64)), batch["id"].take(row)], ["entry", "id"])

    return tidy(rows)


def _blocks(count: Column) -> Column:
    """The blocks in which the set ``id`` meets the others of a key that so many sets have.

    All sets of a small key meet in block 0. Those of a large key are dealt out
    to parts, and every two parts meet in a block.
    """
    parts = F.ceil(count / _BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    pair = lambda other: F.least(own, other).cast("bigint") * (1 << 31) + F.greatest(own, other)
    return F.transform(F.sequence(F.lit(0), parts - 1), pair)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from sorted batches, with the end row of each row's group."""
    held = None

    def ends(table: pa.Table) -> np.ndarray:
        columns = [table[k].to_numpy() for k in keys]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        bounds = np.concatenate(([0], new, [len(table)]))
        return np.repeat(bounds[1:], np.diff(bounds))

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        end = ends(held) if len(held) else np.zeros(0, np.int64)
        last = int(np.searchsorted(end, len(held)))
        if last:
            yield held.slice(0, last), end[:last]
            held = held.slice(last)
    if held is not None and len(held):
        yield held, ends(held)


def _forest(end: np.ndarray, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each row the first row that similar pairs lead to within its group.

    Rows are compared at growing distance; pairs already connected are skipped.
    """
    label = np.arange(len(end))
    row, step = label, 1
    while len(row := row[row + step < end[row]]):
        open_ = row[label[row] != label[row + step]]
        for at in range(0, len(open_), 1 << 16):
            one = open_[at : at + (1 << 16)]
            two = one + step
            hit = similar(one, two)
            one, two = one[hit], two[hit]
            while len(one):
                low, high = np.minimum(label[one], label[two]), np.maximum(label[one], label[two])
                np.minimum.at(label, high, low)
                while np.any((above := label[label]) != label):
                    label = above
                apart = label[one] != label[two]
                one, two = one[apart], two[apart]
        step += 1
    return label


def _links(keys: list[str], percent: int, exact: bool):
    """Star edges (a, b) between the sets of a group that are, or may be, similar."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, end in _whole_groups(batches, keys):
            size = table["size"].to_numpy()
            counts = _Counts(table["counts"].to_pylist())
            sets = list(texts(table["shingles"])) if exact else []

            def similar(one: np.ndarray, two: np.ndarray) -> np.ndarray:
                # Sets of a and b shingles may differ in (a + b) * (100 - p) / (100 + p) of them.
                most = (size[one] + size[two]) * (100 - percent) // (100 + percent)
                hit = np.abs(size[one] - size[two]) <= most
                hit[hit] = counts.allow(one[hit], two[hit], most[hit])
                if exact:
                    for i in np.flatnonzero(hit).tolist():
                        a, b = sets[one[i]].view(np.uint64), sets[two[i]].view(np.uint64)
                        both = len(np.intersect1d(a, b, assume_unique=True))
                        hit[i] = 100 * both >= percent * (len(a) + len(b) - both)
                return hit

            label = _forest(end, similar)
            own = np.flatnonzero(label != np.arange(len(label)))
            ids = table["id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[label[own]])], ["a", "b"])

    return tidy(rows)


def _shingles(words: int):
    """The whole shingle set of each text, as bytes; once in a task if rows are repeated."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            ids = batch["id"].to_pylist()
            batch = batch.filter(pa.array([i not in seen and not seen.add(i) for i in ids], pa.bool_()))
            sets = pa.array([shingle_set(text, words).tobytes() for text in texts(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("component", "id", "size", "counts", "blocks")), sets],
                ["component", "id", "size", "counts", "blocks", "shingles"],
            )

    return tidy(rows)


def similar_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(id, n_shingles, component_id)`` for every text of ``docs``.

    Texts link when ``100 * shared >= percent * all`` over their distinct
    shingles of ``words`` words; a text with fewer words has one shingle, all
    of them. ``component_id`` is the smallest id that links reach, the text's
    own included. A null or wordless text has no shingle and no link. Ids are
    whole numbers; a row with a null id has the component of an equal text, or
    null. Rows that share an id are one document: what links to one of
    their texts reaches what links to another.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    text = F.col(text_col).cast("string")
    keyed = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text).alias("ver"), text.alias("text"))
    marks, standing = ["size", "mark", "mark2"], ["size", "mark", "mark2", "id", "ver"]
    digests = keyed.mapInArrow(
        _digests(words, percent), "id bigint, ver bigint, size bigint, mark bigint, mark2 bigint, prefix array<bigint>, counts binary"
    )
    with briefly_stored(digests, "shingle-sets") as described:
        all_sets = stored(described.select(*standing), "set-marks")
        known = all_sets.filter("size > 0 and id is not null")
        # Every distinct set gets a key of its own, and one text stands for it.
        distinct = stored(
            known.groupBy(*marks).agg(F.min(F.struct("id", "ver")).alias("first")).select("*", F.monotonically_increasing_id().alias("set")),
            "distinct-sets",
        )
        # Sets of this size or more can differ and still be similar.
        varied = -(-percent // max(100 - percent, 1))
        indexed_sets = (
            described.filter(F.col("size") >= varied)
            .join(distinct.select("set", *marks, "first.*"), standing)
            .dropDuplicates(standing)
            .select(F.col("set").alias("id"), F.struct("id", "ver").alias("text_of"), "size", "prefix", "counts")
        )
        sets = stored(indexed_sets.drop("prefix"), "indexed-sets")
        shingle = indexed_sets.select("id", "size", F.explode("prefix").alias("shingle"))
        held = shingle.groupBy("shingle").count().filter("count > 1")
        common: Column = F.col("count") > _COMMON
        indexed = (
            shingle.join(held.hint("shuffle_hash"), "shingle")
            .groupBy("id", "size")
            .agg(
                F.collect_list(F.when(~common, F.col("shingle"))).alias("rare"),
                F.collect_list(F.when(common, F.col("shingle"))).alias("common"),
            )
        )
        entries = stored(indexed.mapInArrow(_entries(percent), "entry bigint, id bigint").distinct(), "index-entries")

    shared = entries.groupBy("entry").count().filter("count > 1")
    candidates = (
        entries.join(shared.hint("shuffle_hash"), "entry")
        .select("entry", "id", F.explode(_blocks(F.col("count"))).alias("block"))
        .join(sets.select("id", "size", "counts").hint("shuffle_hash"), "id")
    )
    maybe = connected_components(_linked(candidates, "entry", percent, exact=False))

    groups = maybe.join(maybe.groupBy("component").count(), "component").withColumn("blocks", _blocks(F.col("count")))
    texts_of = sets.join(groups.hint("shuffle_hash"), "id").select(
        F.col("text_of.id").alias("_text"), "text_of.ver", "id", "component", "size", "counts", "blocks"
    )
    whole = (
        keyed.withColumnRenamed("id", "_text")
        .join(texts_of.hint("shuffle_hash"), ["_text", "ver"])
        .mapInArrow(_shingles(words), "component bigint, id bigint, size bigint, counts binary, blocks array<bigint>, shingles binary")
        .withColumn("block", F.explode("blocks"))
        .drop("blocks")
    )
    links = _linked(whole, "component", percent, exact=True).unionByName(_same_document(known, distinct, marks))
    linked = connected_components(links).withColumnRenamed("id", "set")
    own = distinct.join(linked, "set", "left").select(*marks, F.coalesce("component", "set").alias("component"), "first.id")
    smallest = own.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = all_sets.select("id", *marks).join(own.drop("id").join(smallest, "component"), marks, "left")
    return groups.select("id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _same_document(known: DataFrame, distinct: DataFrame, marks: list[str]) -> DataFrame:
    """Edges between the sets of texts that share an id."""
    mark = F.struct(*marks)
    several = known.groupBy("id").agg(F.min(mark).alias("low"), F.max(mark).alias("high")).filter("low <> high").select("id")
    held = known.join(several, "id").join(distinct.select("set", *marks), marks).select("id", "set")
    return held.join(held.groupBy("id").agg(F.min("set").alias("b")), "id").select(F.col("set").alias("a"), "b")


def _linked(rows: DataFrame, key: str, percent: int, exact: bool) -> DataFrame:
    keys = [key, "block"]
    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, "size", "id")
        .mapInArrow(_links(keys, percent, exact), "a bigint, b bigint")
    )


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group ``documents`` that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return similar_groups(docs, words=3, percent=90).withColumnRenamed("id", "doc_id")
