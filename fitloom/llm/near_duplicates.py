"""Exact Jaccard join of documents on word shingles.

Equal shingle sets are one class from the start. A class whose overlap with
everything else is too small to reach the threshold is out at once: shingles
that occur in one class only can't be shared. The others are filtered under
several global orders of the shingles. Under each order, two sets that reach
the threshold share a shingle in their prefixes, so a pair is verified only if
its prefixes meet under every order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.exchange import LOW, PACKED, bits_for, joined, packed, unpacked
from fitloom.llm.graph import components
from fitloom.llm.tables import partitions, stored, texts
from fitloom.llm.tokens import ranges, release_vocabularies
from fitloom.llm.words import Words, blocks, mix, texts_of, words_of
from fitloom.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
#: Classes of a tile. Those of one tile, or of two, are compared in one go.
TILE = 1024


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's distinct shingles: (text, key) in order, and a key of each
    whole set, 0 for an empty one. Fewer words than `size` are one shingle."""
    at, key = words.runs(size)
    owner = words.text_of[at]
    for short in range(1, size):
        if (words.counts == short).any():
            at, more = words.runs(short)
            own = words.text_of[at]
            fits = words.counts[own] == short
            owner, key = np.append(owner, own[fits]), np.append(key, mix(more[fits] + np.uint64(short)))
    order = np.argsort(key)
    order = order[np.argsort(owner[order].astype(np.uint32 if len(words.counts) > 65535 else np.uint16), kind="stable")]
    owner, key = owner[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    owner, key = owner[new], key[new]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(key ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    ends = np.searchsorted(owner, np.arange(len(words.counts) + 1))
    sets = mix(total[ends[1:]] - total[ends[:-1]] + np.diff(ends).astype(np.uint64))
    return owner, key, np.where(np.diff(ends) > 0, sets, 0).astype(np.uint64).view(np.int64)


def set_sizes(docs: DataFrame, size: int) -> DataFrame:
    """Per document: how many shingles it has, and the class of its set."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_vocabularies()
        for block in blocks(batches, "text"):
            owner, _, sets = shingle_sets(words_of(texts_of(block.column("text")), lower=True), size)
            count = np.bincount(owner, minlength=block.num_rows)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(count, pa.int64()), pa.array(sets, mask=sets == 0)],
                names=["doc_id", "n_shingles", "class"],
            )

    return docs.mapInArrow(sizes, "doc_id long, n_shingles long, class long")


def dealt_shingles(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """Every block's shingles, dealt to buckets. A block sends a class once and
    names it by its place in the block, in two bytes; a row of its own has the
    classes and sizes of all its sets."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in blocks(batches, "text", 4 << 20):
            for start in range(0, block.num_rows, PLACES):
                texts = texts_of(block.slice(start, PLACES).column("text"))
                owner, key, sets = shingle_sets(words_of(texts, lower=True), size)
                first = np.zeros(len(sets), bool)
                first[np.unique(sets, return_index=True)[1]] = True
                own = first[owner]
                columns = packed(key[own], owner[own], np.arange(len(sets), dtype=np.uint16), bits)
                same = pa.array(np.full(len(columns[0]), number), pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, same, pa.nulls(len(same), pa.binary())], names=DEALT)
                names = np.append(sets, np.bincount(owner, minlength=len(sets)))
                row = [number % (1 << bits), None, None, None, number, names.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, DEALT_TYPES)], names=DEALT)
                number += 1

    return docs.mapInArrow(deal, f"{PACKED}, block long, classes binary")


def shared_shingles(docs: DataFrame, size: int, shingles: int, percent: int = 0) -> DataFrame:
    """Per class: its shingles that other classes have too, how often each occurs,
    and the least of their hashes, which similar classes are likely to have in
    common. Only classes with `percent` hundredths of their shingles shared or
    more. `shingles`: how many there are in all documents."""
    bits = bits_for(partitions(docs.sparkSession), shingles)

    def count(group: tuple, rows: pa.Table) -> pa.Table:
        names = rows.filter(pc.is_valid(rows.column("classes"))).select(["block", "classes"])
        rows = rows.filter(pc.is_valid(rows.column("keys")))
        key, place = unpacked(rows, np.uint16)
        order = np.argsort(key)
        new = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        times = np.diff(np.append(new, len(key)))
        number = np.empty(len(key), np.uint32)
        number[order] = np.repeat(times, times)
        shared = number > 1
        ends = np.cumsum(pc.binary_length(rows.column("keys")).to_numpy() // (LOW // 8))
        ends = np.append(0, np.cumsum(shared))[np.append(0, ends)]
        key = key[shared] | np.uint64((group[0].as_py() & 0xFFFF) << 48)
        cut = [pa.array(pieces(x, ends), pa.binary()) for x in (place[shared], key, number[shared])]
        found = pa.table([rows.column("block"), *cut], names=["block", "places", "keys", "numbers"])
        return pa.concat_tables([found.filter(pa.array(np.diff(ends) > 0)), names], promote_options="default").select(COUNTED)

    def gather(rows: pa.Table) -> pa.Table:
        """A block's classes that may have enough shared shingles. Those of a class
        that other blocks have as well all look shared here."""
        types = (np.uint16, np.uint64, np.uint32, np.int64)
        place, key, number, names = (joined(rows.column(c), t) for c, t in zip(COUNTED[1:], types))
        sets, n = names.reshape(2, -1)
        enough = (100 * np.bincount(place, minlength=len(n)) >= percent * n)[place]
        place, key, number = place[enough], key[enough], number[enough]
        order = np.lexsort((key, place))
        own, first = np.unique(place[order], return_index=True)
        ends = np.append(first, len(order))
        cut = [pa.array(pieces(x[order], ends), pa.binary()) for x in (key, number)]
        return pa.table([pa.array(sets[own]), pa.array(n[own]), *cut], names=["class", "n", "keys", "numbers"])

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only shingles that occur more often than in the blocks with the class."""
        for batch in batches:
            key, number = (joined(batch.column(c), t) for c, t in (("keys", np.uint64), ("numbers", np.uint32)))
            n, times = (batch.column(c).to_numpy() for c in ("n", "blocks"))
            owner = np.repeat(np.arange(len(n)), pc.binary_length(batch.column("keys")).to_numpy() // 8)
            shared = number > times[owner]
            count = np.bincount(owner[shared], minlength=len(n))
            enough = (count > 0) & (100 * count >= percent * n)
            shared &= enough[owner]
            key, number, count = key[shared], number[shared], count[enough]
            ends = np.append(0, np.cumsum(count))
            least = np.minimum.reduceat(mix(key), ends[:-1]).view(np.int64) if len(key) else np.zeros(0, np.int64)
            own = batch.column("class").filter(pa.array(enough))
            cut = [pa.array(pieces(x, ends), pa.binary()) for x in (key, number)]
            yield pa.RecordBatch.from_arrays([own, pa.array(count, pa.int64()), pa.array(least), *cut], names=SHARED)

    counted = dealt_shingles(docs, size, bits).groupBy("bucket").applyInArrow(
        count, "block long, places binary, keys binary, numbers binary, classes binary"
    )
    found = counted.groupBy("block").applyInArrow(gather, "class long, n long, keys binary, numbers binary")
    # All blocks with a class have found the same shingles of it.
    once = found.groupBy("class", "n").agg(F.count("*").alias("blocks"), F.first("keys").alias("keys"), F.first("numbers").alias("numbers"))
    return once.mapInArrow(elsewhere, "class long, n_shared long, least long, keys binary, numbers binary")


def pieces(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The values between every two neighbouring `ends`."""
    return [values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]


#: Texts of a block at most, as many as two bytes can number.
PLACES = 1 << 16
DEALT = ["bucket", "keys", "owners", "counts", "block", "classes"]
DEALT_TYPES = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
COUNTED = ["block", "places", "keys", "numbers", "classes"]
SHARED = ["class", "n_shared", "least", "keys", "numbers"]


def orders(keys: np.ndarray, numbers: np.ndarray) -> Iterator[np.ndarray]:
    """Sort values of shingles under three global orders. All of them put
    shingles of a single class first: rare before frequent; rare before
    frequent by powers of four, then by chance; and by chance alone."""
    yield numbers.astype(np.uint64) << np.uint64(32) | keys >> np.uint64(32)
    yield (np.log2(numbers) / 2).astype(np.uint64) << np.uint64(58) | mix(keys) >> np.uint64(6)
    yield mix(keys ^ np.uint64(0xD1B54A32D192ED03))


def prefix_length(n: np.ndarray, n_shared: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's shared shingles are in its prefix: all but as many
    as a partner must share less one."""
    return n_shared - (percent * n + 99) // 100 + 1


def prefixes(values: np.ndarray, owner: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Places of the first `length` shingles of each set in order of `values`."""
    order = np.lexsort((values, owner))
    count = np.bincount(owner, minlength=len(length))
    return order[ranges(np.cumsum(count) - count, length)]


def tiled(classes: DataFrame, tile: int) -> DataFrame:
    """Put every class in a tile of about `tile` classes at most, with those that
    have the same least hash. Too many of those are dealt to several tiles."""
    number = 2 * classes.count() // tile + 1
    classes = classes.withColumn("bucket", F.pmod("least", F.lit(number)))
    parts = classes.groupBy("bucket").agg(F.ceil(F.count("*") / tile).alias("parts")).where("parts > 1")
    part = F.pmod(F.hash("class"), F.coalesce("parts", F.lit(1)))
    return classes.join(stored(parts, "large-tiles"), "bucket", "left").withColumn("tile", F.col("bucket") + number * part)


def meetings(classes: DataFrame, percent: int) -> DataFrame:
    """Which tiles have a candidate for a class, that is another class whose prefix
    meets its own under the first order: rows (class, tile, other)."""

    def first_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, numbers = (joined(batch.column(c), t) for c, t in (("keys", np.uint64), ("numbers", np.uint32)))
            n, shared, own, tile = (batch.column(c).to_numpy() for c in ("n_shingles", "n_shared", "class", "tile"))
            length = prefix_length(n, shared, percent)
            at = prefixes(next(orders(keys, numbers)), np.repeat(np.arange(len(n)), shared), length)
            columns = np.repeat(own, length), np.repeat(tile, length), keys[at].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["class", "tile", "key"])

    # Dealt by key once, for the count and for the join.
    entries = classes.mapInArrow(first_prefix, "class long, tile long, key long").repartition("key")
    places = entries.groupBy("key", F.col("tile").alias("other")).agg(F.min("class").alias("low"), F.max("class").alias("high"))
    candidates = entries.join(places, "key").where("low <> class or high <> class")
    return candidates.select("class", "tile", "other").distinct()


def linked(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For the classes of one tile, or across two: how many documents each is
    linked with here, and the smallest class that links connect it to. A class is
    compared with those that an index of the first prefixes names."""
    n, shared, own, side, copies = (rows.column(c).to_numpy() for c in ("n_shingles", "n_shared", "class", "tile", "copies"))
    keys, numbers = (joined(rows.column(c), t) for c, t in (("keys", np.uint64), ("numbers", np.uint32)))
    owner = np.repeat(np.arange(len(n)), shared)
    names, key = np.unique(keys, return_inverse=True)
    start, length = np.cumsum(shared) - shared, prefix_length(n, shared, percent)
    prefix_start = np.cumsum(length) - length
    filters = [key[prefixes(values, owner, length)] for values in orders(keys, numbers)]
    has_key = np.repeat(np.arange(len(n)), length)[np.argsort(filters[0], kind="stable")]
    holders = np.bincount(filters[0], minlength=len(names))
    first_holder = np.cumsum(holders) - holders
    across = len(np.unique(side)) > 1
    links, least = np.zeros(len(n), np.int64), own.copy()
    mark = np.zeros(len(names), np.int32)
    for x in range(len(n) - 1):
        own_prefix = filters[0][prefix_start[x] : prefix_start[x] + length[x]]
        candidate = np.zeros(len(n), bool)
        candidate[has_key[ranges(first_holder[own_prefix], holders[own_prefix])]] = True
        rest = np.flatnonzero(candidate[x + 1 :]) + x + 1
        rest = rest[100 * np.minimum(n[rest], n[x]) >= percent * np.maximum(n[rest], n[x])]
        if across:
            rest = rest[side[rest] != side[x]]
        for prefix in filters[1:]:
            rest = rest[_overlaps(mark, prefix, prefix_start, length, x, rest) > 0]
        both = _overlaps(mark, key, start, shared, x, rest)
        rest = rest[100 * both >= percent * (n[x] + n[rest] - both)]
        if len(rest):
            links[x] += copies[rest].sum()
            links[rest] += copies[x]
            met = np.unique(least[np.append(rest, x)])
            if len(met) > 1:
                least[np.isin(least, met)] = met[0]
    return links, least


def _overlaps(mark: np.ndarray, keys: np.ndarray, start: np.ndarray, length: np.ndarray, x: int, rest: np.ndarray) -> np.ndarray:
    """How many keys set x shares with each set in `rest`."""
    if not len(rest):
        return np.zeros(0, np.int64)
    own = keys[start[x] : start[x] + length[x]]
    mark[own] = 1
    found = np.add.reduceat(mark[keys[ranges(start[rest], length[rest])]], np.cumsum(length[rest]) - length[rest])
    mark[own] = 0
    return found


def verified_links(classes: DataFrame, percent: int, tile: int = TILE) -> DataFrame:
    """Compare every class with its candidates: rows (a, b, links), b being the
    smallest class that a is connected to in that comparison. A class is sent to
    the tiles that have a candidate for it, so the work follows the candidates."""
    classes = tiled(classes, tile)
    met = stored(meetings(classes, percent), "meetings")
    tasks = max(8 * partitions(classes.sparkSession), met.count() // (4 * tile))
    meeting = F.xxhash64(F.least("tile", "other"), F.greatest("tile", "other"))
    met = met.select("class", "tile", meeting.alias("meeting")).withColumn("task", F.pmod("meeting", F.lit(tasks)))
    sets = classes.select("class", "n_shingles", "n_shared", "copies", "keys", "numbers")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("meeting")
        at = np.append(np.unique(rows.column("meeting").to_numpy(), return_index=True)[1], rows.num_rows)
        found = [linked(rows.slice(a, b - a), percent) for a, b in zip(at[:-1], at[1:])]
        links, least = (np.concatenate(x) for x in zip(*found))
        found = pa.table([rows.column("class"), pa.array(least), pa.array(links)], names=["a", "b", "links"])
        return found.filter(pa.array(links > 0))

    return sets.join(met, "class").groupBy("task").applyInArrow(compare, "a long, b long, links long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least `percent` hundredths, directly or through others.

    Per document: doc_id, n_shingles, component_id (smallest doc_id of the
    group) and n_links (documents that reach the threshold with it). Documents
    without words link with nothing. Rows without an id are grouped like
    others but never name a group, unless none in it has an id."""
    docs = texts(docs)
    sets = stored(set_sizes(docs, size), "shingle-sets")
    classes = sets.where("class is not null").groupBy("class", "n_shingles").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    shared = stored(shared_shingles(docs, size, shingles, percent).join(classes, "class"), "shared-shingles")
    links = stored(verified_links(shared, percent), "similar-sets")
    groups = components(links.select("a", "b"))
    near = links.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("near"))
    placed = classes.join(near, "class", "left").join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "first_id", F.coalesce("component", "class").alias("component"),
        (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return sets.join(placed.join(names, "component"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return near_duplicates(read_table(spark, tables, "documents"))
