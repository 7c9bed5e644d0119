"""Passages repeated across documents: MinHash banding over paragraphs.

A document's paragraphs are its lines and its blocks between blank lines, whole
and of any length from ``PASSAGE_WORDS`` words.  ``BANDS`` bands of ``BAND_ROWS``
minima each bring a pair of Jaccard similarity ``s`` together with probability
``1 - (1 - s ** BAND_ROWS) ** BANDS``: 99.4 % at 0.8, while paragraphs that share
no more than a common phrase rarely meet.  Band keys are written once per distinct
paragraph.  Paragraphs that collide are compared by exact Jaccard similarity of
their shingles, and connected components become one group.

Texts also repeat in passages that do not follow line breaks, so the words are cut
as well into overlapping pieces of ``PASSAGE_WORDS`` words that start where the text
itself says so: at the lowest shingle hash of every ``ANCHOR_WINDOW`` consecutive
starts.  A passage of at least ``ANCHOR_WINDOW + PASSAGE_WORDS - 1`` words therefore
yields an equal piece wherever it occurs, and equal pieces are one group without any
band: at this length a similarity of 0.8 leaves room for one other word at an end only.

Pieces leave words between and around them.  Each repeat is therefore extended
to both sides as far as the text agrees with the group's first occurrence, up to
``ANCHOR_WINDOW`` words: no further word of a passage can lie from the nearest
piece inside it.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.batches import map_batches, slices
from flowlens.llm.components import connected_components
from flowlens.llm.simhash import LOWER
from flowlens.sources.tables import materialise, stages_removed

SHINGLE_WORDS, SIMILARITY = 5, 0.8
PASSAGE_WORDS, ANCHOR_WINDOW = 20, 32
BANDS, BAND_ROWS = 5, 2
REMEMBERED = 1_000_000
#: Longs in the outline of a set of shingles.
OUTLINE = 4
#: A bucket of so many paragraphs is crowded: it starts from its most typical one.
CROWDED = 16
FACTORS = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(SHINGLE_WORDS + BANDS * BAND_ROWS + 1)], np.uint64)


class WordHashes(dict):
    """64-bit hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * factor
    return values ^ (values >> np.uint64(29))


def _divisions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every long enough line and block between blank
    lines, each once, from the number of words in each line."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    filled = np.concatenate(([False], sizes > 0, [False]))
    opens, closes = filled[1:-1] & ~filled[:-2], filled[1:-1] & ~filled[2:]
    spans = np.concatenate((starts << 32 | ends, starts[opens] << 32 | ends[closes]))
    spans = np.unique(spans[(spans & 0xFFFFFFFF) - (spans >> 32) >= PASSAGE_WORDS])
    return spans >> 32, spans & 0xFFFFFFFF


class Cut:
    """Lines, blocks and pieces of a text, by their first word and the end of their shingles."""

    def __init__(self, text: str, hashes: WordHashes) -> None:
        lines = [line.split() for line in text.encode().translate(LOWER).split(b"\n")]
        words = list(chain.from_iterable(lines))
        self.long_enough = len(words) >= PASSAGE_WORDS
        if not self.long_enough:
            return
        codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        count = len(words) - SHINGLE_WORDS + 1
        self.shingles = _mixed(sum(codes[i : i + count] * FACTORS[i] for i in range(SHINGLE_WORDS)), FACTORS[-1])
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.shingles)))
        self.first, ends = _divisions(np.fromiter(map(len, lines), np.int64, len(lines)))
        self.last = ends - SHINGLE_WORDS + 1

    def pieces(self) -> np.ndarray:
        """First word of each piece."""
        starts = self.shingles[: len(self.shingles) + SHINGLE_WORDS - PASSAGE_WORDS]
        lowest = sliding_window_view(starts, min(ANCHOR_WINDOW, len(starts))).argmin(axis=1)
        lowest += np.arange(len(lowest))
        return lowest[np.concatenate(([True], lowest[1:] != lowest[:-1]))]

    def contents(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """64-bit hash of what stands between."""
        return _mixed(self.sums[last] - self.sums[first], FACTORS[0]).view(np.int64)

    def own_shingles(self) -> list[np.ndarray]:
        """The set of shingles of each line and block."""
        short = self.shingles.astype(np.uint32)
        return [np.unique(short[a:b]) for a, b in zip(self.first.tolist(), self.last.tolist())]

    def sizes(self) -> np.ndarray:
        """Number of different shingles of each line and block."""
        if len(np.unique(self.shingles.astype(np.uint32))) == len(self.shingles):
            return self.last - self.first
        return np.fromiter(map(len, self.own_shingles()), np.int64, len(self.first))

    def bands(self) -> np.ndarray:
        """Band keys of each line and block, one row each."""
        edges = np.stack((self.first, self.last), axis=1).reshape(-1)
        keys = np.zeros((BANDS, len(self.first)), np.uint64)
        if len(edges):
            shingles = np.append(self.shingles, self.shingles[-1])
            hashed = _mixed(shingles, FACTORS[SHINGLE_WORDS : SHINGLE_WORDS + BANDS * BAND_ROWS, None])
            lowest = np.minimum.reduceat(hashed, edges, axis=1)[:, ::2].reshape(BANDS, BAND_ROWS, -1)
            for k in range(BAND_ROWS):
                keys = _mixed(keys + lowest[:, k], FACTORS[:BANDS, None])
        return np.ascontiguousarray(keys.T).view(np.int64)


def _lists(values: list[np.ndarray], widths: list[int], kind: pa.DataType) -> pa.ListArray:
    flat = np.concatenate(values) if values else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(widths, dtype=np.int64))), pa.int32()), pa.array(flat, kind))


def cut_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_words`` and ``content`` of every piece, line and
    block of every whole text; lines and blocks also have their number of different
    shingles as ``size`` and their ``bands``, pieces 0 and none."""

    def run(batches):
        hashes = WordHashes()
        for part, texts in slices(batches):
            rows, start, n_words, content, size, bands, widths = [], [], [], [], [], [], []
            for i, text in enumerate(texts):
                cut = Cut(text, hashes)
                if not cut.long_enough:
                    continue
                pieces = cut.pieces()
                rows.append(np.full(len(pieces) + len(cut.first), i))
                start += [pieces, cut.first]
                n_words += [np.full(len(pieces), PASSAGE_WORDS), cut.last - cut.first + SHINGLE_WORDS - 1]
                content += [cut.contents(pieces, pieces + PASSAGE_WORDS - SHINGLE_WORDS + 1), cut.contents(cut.first, cut.last)]
                size += [np.zeros(len(pieces), np.int64), cut.sizes()]
                bands.append(cut.bands().reshape(-1))
                widths += [np.zeros(len(pieces), np.int64), np.full(len(cut.first), BANDS)]
            if rows:
                columns = [part.column("doc_id").take(pa.array(np.concatenate(rows)))]
                columns += [pa.array(np.concatenate(c)) for c in (start, n_words, content, size)]
                columns.append(_lists(bands, np.concatenate(widths), pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_words", "content", "size", "bands"])

    schema = "doc_id bigint, start bigint, n_words bigint, content bigint, size bigint, bands array<bigint>"
    return map_batches(docs.select("doc_id", "text"), run, schema)


def cut_shingles(docs: DataFrame) -> DataFrame:
    """``content`` and ``shingles`` of every line and block."""

    def run(batches):
        hashes = WordHashes()
        for _, texts in slices(batches):
            for text in texts:
                cut = Cut(text, hashes)
                if cut.long_enough and len(cut.first):
                    own = [s.view(np.int32) for s in cut.own_shingles()]
                    columns = [pa.array(cut.contents(cut.first, cut.last)), _lists(own, [len(s) for s in own], pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, names=["content", "shingles"])

    return map_batches(docs.select("doc_id", "text"), run, "content bigint, shingles array<int>")


def outlined(shingles: DataFrame) -> DataFrame:
    """``content``, ``shingles`` and their ``outline``: ``64 * OUTLINE`` bits, of which every shingle flips one.

    Two outlines differ in no more bits than the sets in shingles, which rules
    out most pairs of a bucket without a look at their shingles.
    """

    def run(batches):
        for batch in batches:
            sets = batch.column("shingles")
            flat, widths = sets.flatten().to_numpy().view(np.uint32), sets.value_lengths().to_numpy()
            bits, place = np.uint64(1) << (flat & np.uint32(63)).astype(np.uint64), flat >> np.uint32(6) & np.uint32(OUTLINE - 1)
            flips = np.zeros((len(flat) + 1, OUTLINE), np.uint64)
            flips[np.arange(len(flat)), place] = bits
            outline = np.bitwise_xor.reduceat(flips, np.cumsum(widths) - widths, axis=0) * (widths > 0)[:, None].astype(np.uint64)
            columns = [*batch.columns, _lists([outline.view(np.int64).reshape(-1)], [OUTLINE] * len(widths), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["content", "shingles", "outline"])

    return map_batches(shingles.select("content", "shingles"), run, "content bigint, shingles array<int>, outline array<bigint>")


def jaccard_at_least(x: Column, y: Column, least: float) -> Column:
    """Whether two sets of shingles, without repeats, have at least this Jaccard similarity."""
    common, sizes = F.size(F.array_intersect(x, y)), F.size(x) + F.size(y)
    close = F.least(F.size(x), F.size(y)) >= F.lit(least) * F.greatest(F.size(x), F.size(y))
    return close & (common >= F.lit(least) * (sizes - common))


def similar_sets(x: str, y: str) -> Column:
    """Whether the shingles of rows ``x`` and ``y`` are similar, by their outlines first."""
    a, b = F.col(f"{x}.shingles"), F.col(f"{y}.shingles")
    flipped = sum(F.bit_count(F.col(f"{x}.outline")[i].bitwiseXOR(F.col(f"{y}.outline")[i])) for i in range(OUTLINE))
    # Sets with this similarity differ in no more than this share of their sizes; the 1 is for rounding.
    most = F.lit((1 - SIMILARITY) / (1 + SIMILARITY)) * (F.size(a) + F.size(b)) + 1
    return (flipped <= most) & jaccard_at_least(a, b, SIMILARITY)


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold different paragraphs from different documents."""
    ends = [F.min("content").alias("a"), F.max("content").alias("b"), F.min("low").alias("low"), F.max("high").alias("high")]
    mixed = members.groupBy("bucket").agg(*ends).where("a <> b and low <> high")
    return members.join(mixed.select("bucket"), "bucket", "left_semi")


def _similar(paragraphs: DataFrame, docs: DataFrame) -> DataFrame:
    """Edges between different lines and blocks that collide and have similar shingles.

    Similar sets differ little in size, so a bucket falls apart into classes of
    size that overlap.  The shingles are cut anew, from one document per
    paragraph in question.
    """
    ends = [F.min("doc_id").alias("low"), F.max("doc_id").alias("high")]
    distinct = materialise(paragraphs.where("size > 0").groupBy("content", "size", "bands").agg(*ends), "distinct-paragraphs")
    colliding = _mixed_buckets(distinct.select(F.explode("bands").alias("bucket"), "content", "size", "low", "high"))
    step = F.floor(F.log(F.col("size")) / -np.log(SIMILARITY))
    classes = F.explode(F.array(F.xxhash64("bucket", step), F.xxhash64("bucket", step + 1))).alias("bucket")
    members = materialise(_mixed_buckets(colliding.select(classes, "content", "low", "high")), "colliding")
    sources = docs.join(members.select(F.col("low").alias("doc_id")).distinct(), "doc_id", "left_semi")
    wanted = members.select("content").distinct()
    shingles = materialise(cut_shingles(sources).join(wanted, "content", "left_semi").distinct(), "shingles")
    return _links(members, shingles)


def _leaders(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """The paragraph ``b`` of each bucket that the others are compared with first.

    Among many near copies, most resemble the one whose shingles the others share
    most, while a copy with many changes resembles few.  Only paragraphs of crowded
    buckets are weighed; elsewhere any leader will do.
    """
    crowded = members.groupBy("bucket").count().where(F.col("count") >= CROWDED)
    weighed = members.join(crowded, "bucket", "left_semi").select("content").distinct()
    each = shingles.join(weighed, "content", "left_semi").select("content", F.explode("shingles").alias("shingle"))
    shared = each.join(each.groupBy("shingle").agg(F.count("*").alias("n")), "shingle").groupBy("content").agg(F.avg("n").alias("shared"))
    return members.join(shared, "content", "left").groupBy("bucket").agg(F.max(F.struct("shared", "content"))["content"].alias("b"))


def _links(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Edges that connect every pair of similar paragraphs sharing a bucket.

    Each paragraph is first compared with the leader of its buckets, once per
    pair.  Only what this leaves unconnected inside a bucket is compared in full,
    so a large group of near copies costs one link per copy.
    """
    led = members.join(_leaders(members, shingles), "bucket").where("content <> b").select("bucket", "content", "b")
    led = materialise(led, "led")
    pairs = led.select(F.greatest("content", "b").alias("a"), F.least("content", "b").alias("b")).distinct()
    both = pairs.join(shingles.toDF("a", "x"), "a").join(shingles.toDF("b", "y"), "b")
    stars = materialise(both.where(jaccard_at_least(F.col("x"), F.col("y"), SIMILARITY)).select("a", "b"), "stars")

    placed = led.join(connected_components(stars).withColumnRenamed("node", "content"), "content", "left")
    placed = materialise(placed.select("bucket", "content", F.coalesce("root", "content").alias("root")), "placed")
    apart = placed.groupBy("bucket").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("content")).alias("all")
    )
    apart = apart.where("low <> high").groupBy("low", "high", "n", "all").agg(F.min("bucket").alias("bucket"))  # equal buckets once
    rest = materialise(placed.join(apart.select("bucket"), "bucket", "left_semi").join(outlined(shingles), "content"), "unconnected")
    x, y = rest.alias("x"), rest.alias("y")
    more = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") < F.col("y.root")) & similar_sets("x", "y"))
    return stars.union(more.select("x.root", "y.root").distinct())


def _groups(paragraphs: DataFrame, roots: DataFrame) -> DataFrame:
    """``content``, ``component_id`` and the group's lowest document ``low``, for
    all content whose group lies in several documents."""
    ends = paragraphs.groupBy("content").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    members = materialise(
        ends.join(roots.withColumnRenamed("node", "content"), "content", "left")
        .where("low <> high or root is not null")
        .select("content", F.coalesce("root", "content").alias("component_id"), "low", "high"),
        "group-members",
    )
    spread = members.groupBy("component_id").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high")
    return members.select("content", "component_id").join(spread.select("component_id", "low"), "component_id")


def _surroundings(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The ``spans``, whether each is ``removed``, and the words ``before`` and
    ``after`` it: 32-bit codes of the nearest ``ANCHOR_WINDOW`` words, nearest
    first, 0 beyond the text.  Removed spans have them only as far as no other
    removed span of the document covers them."""

    def around(text: str, places: pa.RecordBatch, doc_id: int, hashes: WordHashes) -> list[pa.Array]:
        words = text.encode().translate(LOWER).split()
        codes = np.zeros(len(words) + 2 * ANCHOR_WINDOW, np.uint32)
        hashed = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        codes[ANCHOR_WINDOW : ANCHOR_WINDOW + len(words)] = hashed >> np.uint64(32) | np.uint64(1)
        component, start, n_words, low = np.unique(
            np.stack([places.column(n).to_numpy() for n in ("component_id", "start", "n_words", "low")]), axis=1
        )
        removed = (low != doc_id) | np.concatenate(([False], component[1:] == component[:-1]))
        inside = start + n_words <= len(words)  # rows of one doc_id may have different texts
        component, start, n_words, removed = (c[inside] for c in (component, start, n_words, removed))
        begin, end = start + ANCHOR_WINDOW, start + n_words + ANCHOR_WINDOW
        change = np.bincount(begin[removed], minlength=len(codes) + 1) - np.bincount(end[removed], minlength=len(codes) + 1)
        taken = np.concatenate(([-ANCHOR_WINDOW], np.flatnonzero(np.cumsum(change)), [len(codes) + ANCHOR_WINDOW]))
        free_before = np.where(removed, begin - 1 - taken[np.searchsorted(taken, begin) - 1], ANCHOR_WINDOW).clip(0, ANCHOR_WINDOW)
        free_after = np.where(removed, taken[np.searchsorted(taken, end)] - end, ANCHOR_WINDOW).clip(0, ANCHOR_WINDOW)
        backwards = codes[::-1]
        before = [backwards[len(codes) - b :][:n].tobytes() for b, n in zip(begin.tolist(), free_before.tolist())]
        after = [codes[e : e + n].tobytes() for e, n in zip(end.tolist(), free_after.tolist())]
        return [pa.array(c) for c in (np.full(len(start), doc_id), start, n_words, component, removed)] + [pa.array(c, pa.binary()) for c in (before, after)]

    def run(batches):
        hashes = WordHashes()
        for part, texts in slices(batches):
            ids, places = part.column("doc_id").to_pylist(), part.column("places")
            for i, text in enumerate(texts):
                yield pa.RecordBatch.from_arrays(around(text, pa.RecordBatch.from_struct_array(places[i].values), ids[i], hashes), names=names)

    names = ["doc_id", "start", "n_words", "component_id", "removed", "before", "after"]
    listed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words", "component_id", "low")).alias("places"))
    schema = "doc_id bigint, start bigint, n_words bigint, component_id bigint, removed boolean, before binary, after binary"
    return map_batches(docs.select("doc_id", "text").join(listed, "doc_id"), run, schema)


def _extended(found: DataFrame) -> DataFrame:
    """Repeats with the words around them that agree with their group's first occurrence."""

    def agreeing(own: pa.Array, first: pa.Array) -> np.ndarray:
        width = 4 * ANCHOR_WINDOW
        x, y = (np.frombuffer(b"".join(v.ljust(width, b"\0") for v in c.to_pylist()), np.uint32).reshape(-1, ANCHOR_WINDOW) for c in (own, first))
        return np.logical_and.accumulate((x == y) & (x > 0), axis=1).sum(axis=1)

    def run(batches):
        for batch in batches:
            left, right = (agreeing(batch.column(n), batch.column(f"first_{n}")) for n in ("before", "after"))
            start, n_words = (batch.column(n).to_numpy() for n in ("start", "n_words"))
            columns = [batch.column("doc_id"), pa.array(start - left), pa.array(n_words + left + right), batch.column("component_id")]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_words", "component_id"])

    columns = ["doc_id", "start", "n_words", "component_id"]
    room = F.length("before") + F.length("after") > 0
    firsts = found.where("not removed").dropDuplicates(["component_id"])
    firsts = firsts.select("component_id", F.col("before").alias("first_before"), F.col("after").alias("first_after"))
    longer = map_batches(
        found.where("removed").where(room).join(firsts, "component_id"), run, "doc_id bigint, start bigint, n_words bigint, component_id bigint"
    )
    repeats = longer.union(found.where("removed").where(~room).select(columns)).withColumn("removed", F.lit(True))
    return found.where("not removed").select(*columns, "removed").union(repeats).distinct()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that occur in more than one document.

    Columns ``doc_id``, ``start`` (number of the first word), ``n_words`` (spans
    of one document may overlap; together they cover the repeated text),
    ``component_id`` (one per group of similar paragraphs) and ``removed``:
    false only for the group's first occurrence by ``doc_id`` and position.
    Texts below ``PASSAGE_WORDS`` words, null and empty ones have no paragraph;
    rows without ``doc_id`` are left out, rows repeating one count as one
    document; other columns are ignored.
    """
    known = docs.where("doc_id is not null")
    with stages_removed(docs.sparkSession):
        paragraphs = materialise(cut_passages(known), "paragraphs")
        with stages_removed(docs.sparkSession):
            roots = materialise(connected_components(_similar(paragraphs, known)), "similar", outlast=True)
        spans = paragraphs.select("doc_id", "start", "n_words", "content").join(_groups(paragraphs, roots), "content")
        found = materialise(_surroundings(known, spans), "repeated", outlast=True)
    return _extended(found).withColumn("n_words", F.col("n_words").cast("int"))
