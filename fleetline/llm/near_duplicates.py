"""Near duplicates: texts whose sets of five-word shingles are alike.

Two texts link when their sets have a Jaccard similarity of 0.75 or more, that
is when their Jaccard distance, a metric, is at most 0.25. The join finds which
texts hang together by links, exactly, without comparing all pairs:

1. Equal sets are one point. Each point is placed near the pivots that a partner
   could share with it. A first pivot is a single shingle. The shingles of a set
   are put in one order for all texts, rare ones first; a point belongs to the
   region of its first shingle, and because a partner within the distance lacks
   at most a quarter of its shingles, it is copied to the regions of that many
   more: partners always meet in the region of their first common shingle.
2. In each region one point becomes the next pivot. At first every point is
   measured against one pivot of its regions, which near copies have in common.
   Points within 0.25 are linked to it.
3. In regions whose points don't hang together yet, the points apart from the
   region's main group are its next pivots, measured against all points of other groups.
   By the triangle inequality two points that are linked have distances
   to any pivot that differ by at most 0.25, so only such pairs are measured,
   and only if their sizes, the shingles left from the region's on and short
   sketches of their sets allow a link.
4. Regions with many points apart, as large groups of near copies have, are taken
   together by main group, as crowds. Their pivot is the crowd's middle: the
   shingles that most of some of its texts have. Points near the middle hang together by
   the triangle inequality. Any other point can only link to one that differs
   from the middle in some of the same shingles, so points meet in regions of
   the shingles in which they differ from it, again the rare ones first.

Regions of very common shingles are parted at first, and the parts' pivots meet
in a region of their own, so no task gets a whole hot region.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline.llm.tables import bucketed, saved
from fleetline.llm.words import WHITE_SPACE, mix, split_words, text_chunks, windows

SHINGLE_WORDS = 5
SHINGLE_BYTES = 5
PERCENT = 75
#: Cells of the shingle counts by which shingles are ordered; it bounds what a task holds and what is sent to the workers.
CELLS = 1 << 24
FILTER_BYTES = 8 << 20
#: Texts of a region's part. Points apart that a region may have before it is part of a crowd, and texts that make a crowd's middle.
PART_TEXTS = 10_000
PIVOTS = 32
#: Pairs for each point of the crowds beyond which points are first measured against few others, and against how many for each shingle.
PAIRS_PER_POINT = 16
PROBES = 8
#: Longs in the sketch of a set.
SKETCH_LONGS = 8
LINKED = f"distance <= {1 - PERCENT / 100}"


def shingle_sets(documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` but its text, then n_shingles, point (hash of the set; NULL for an empty one) and shingles, the sorted set in packed form."""
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text")
    return documents.mapInArrow(_sets_of_texts, f"{kept}, n_shingles long, point long, shingles binary")


def region_members(sets: DataFrame) -> DataFrame:
    """Points of regions with more than one: region, point, pivot, and size and room of both (see ``may_link``)."""
    sets = sets.where("point is not null").select("point", "shingles")
    cells = sets.mapInArrow(_common_cells, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("cell < 0 or n > 3").toArrow()
    cells = cells.sort_by("cell")
    cell, n = cells.column("cell").to_numpy(), cells.column("n").to_numpy()
    usual = n[cell < 0].sum() / CELLS
    above = (cell >= 0) & (n >= 2 * usual)
    common = sets.sparkSession.sparkContext.broadcast((cell[above].astype(np.int64), n[above], usual))
    members = sets.mapInArrow(partial(_region_rows, common, PART_TEXTS), "region long, point long, size int, room int, part int")

    def with_pivot(rows: DataFrame, *keys: str) -> DataFrame:
        group = Window.partitionBy(*keys)
        of_pivot = lambda c: F.max(F.when(F.col("point") == F.col("pivot"), F.col(c))).over(group).alias(f"pivot_{c}")
        rows = rows.withColumn("pivot", F.min("point").over(group)).withColumn("last", F.max("point").over(group))
        return rows.where("part > 0 or pivot != last").select("region", "part", "point", "size", "room", "pivot", of_pivot("size"), of_pivot("room"))

    by_size = Window.partitionBy("region", "part").orderBy("size")
    most = F.floor((100 + PERCENT) * F.col("room") / PERCENT) - F.col("size")
    # The largest partner that a member can have; one without any in its region is left out at once.
    members = members.withColumns({"next": F.lead("size").over(by_size), "reach": F.max(most).over(by_size.rowsBetween(Window.unboundedPreceding, -1))})
    members = members.where((F.col("part") > 0) | (F.col("next") <= most) | (F.col("reach") >= F.col("size"))).drop("next", "reach")
    members = saved(with_pivot(members, "region", "part"), "region-members")
    of_parts = members.where("part > 0 and point = pivot").select("region", F.lit(0).alias("part"), "point", "size", "room").distinct()
    return members.unionByName(with_pivot(of_parts, "region")).drop("part")


def may_link(size: str, room: str, other_size: str, other_room: str) -> Column:
    """Whether two points that first meet in a region can share enough shingles.

    ``room`` is the number of a point's shingles from the region's on; the pair
    shares none before it and at most the lesser room from it on.
    """
    return (100 + PERCENT) * F.least(room, other_room).cast("long") >= PERCENT * (F.col(size).cast("long") + F.col(other_size))


def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of (point, pivot) with the Jaccard distance of their sets."""
    left = sets.select("point", F.col("shingles").alias("point_set"))
    right = sets.select(F.col("point").alias("pivot"), F.col("shingles").alias("pivot_set"))
    return pairs.join(left, "point").join(right, "pivot").select("point", "pivot", "point_set", "pivot_set").mapInArrow(_measure, "point long, pivot long, distance double")


def not_far_apart(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of (point, pivot) without those whose sketches rule out a link.

    A bit of a sketch tells whether an odd number of the set's shingles fall on it,
    so two sets differ in at least as many shingles as their sketches do in bits.
    """
    side = lambda key: sets.select(F.col("point").alias(key), F.col("size").alias(f"{key}_size"), F.col("sketch").alias(f"{key}_sketch"))
    bits = lambda k: F.bit_count(F.col("point_sketch")[k].bitwiseXOR(F.col("pivot_sketch")[k]))
    differing = sum((bits(k) for k in range(1, SKETCH_LONGS)), bits(0))
    near = (100 + PERCENT) * differing <= (100 - PERCENT) * (F.col("point_size") + F.col("pivot_size"))
    return pairs.join(side("point"), "point").join(side("pivot"), "pivot").where(near).select("point", "pivot")


def components(links: DataFrame) -> DataFrame:
    """point and root (least point reachable) for every point with a link, from rows of (point, pivot).

    Alternates two steps until nothing changes: hand a point's larger neighbours,
    then its smaller ones, to the least of them. Trees flatten in a number of
    rounds that grows with the logarithm of the longest chain.
    """
    edges = saved(links.select(F.greatest("point", "pivot").alias("point"), F.least("point", "pivot").alias("root")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("root", "point"))
        least = both.groupBy("point").agg(F.least(F.min("root"), F.col("point")).alias("least"))
        large = both.join(least, "point").where("root > point").select(F.col("root").alias("point"), F.col("least").alias("root")).distinct()
        least = large.groupBy("point").agg(F.min("root").alias("least"))
        small = large.join(least, "point").select(F.explode(F.array(F.struct("point", F.col("least").alias("root")), F.struct(F.col("root").alias("point"), F.col("least").alias("root")))).alias("e"))
        edges = saved(small.select("e.*").where("point != root").distinct(), "links")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("point", "root").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.union(edges.select("root", "root").distinct())
        state = new


def join_alike(sets: DataFrame) -> DataFrame:
    """Links that join all alike texts of saved ``shingle_sets``: rows of (point, root), for points with any link."""
    members = region_members(sets)
    with bucketed(sets_of(sets, members), "point") as own:
        return _join_regions(members, own)


def sets_of(sets: DataFrame, members: DataFrame) -> DataFrame:
    """point, shingles, size and sketch, once for all points of ``members``.

    A filter of fixed size tells most other sets apart before any is shuffled.
    """
    place = F.pmod("point", F.lit(8 * FILTER_BYTES))
    chunk = 1 << 16
    places = members.select(F.floor(place / (8 * chunk)).alias("chunk"), (place % (8 * chunk)).alias("bit")).distinct()
    bits = np.zeros((-(-FILTER_BYTES // chunk), chunk), np.uint8)
    for part in places.groupBy("chunk").applyInPandas(lambda own: _bits(chunk, own), "chunk long, bits binary").toLocalIterator():
        bits[part.chunk] = np.frombuffer(part.bits, np.uint8)
    wanted = sets.sparkSession.sparkContext.broadcast(bits.ravel())
    own = sets.where("point is not null").select("point", "shingles").mapInArrow(partial(_wanted, wanted), "point long, shingles binary")
    own = own.groupBy("point").agg(F.first("shingles").alias("shingles")).join(members.select("point").distinct(), "point", "left_semi")
    return own.mapInArrow(_with_sketches, "point long, shingles binary, size long, sketch array<long>")


def _join_regions(members: DataFrame, sets: DataFrame) -> DataFrame:
    # A point is in many regions; at first it is measured against one pivot only, the least, which near copies have in common.
    pairs = members.where(F.col("point") != F.col("pivot")).where(may_link("size", "room", "pivot_size", "pivot_room"))
    found = saved(distances(pairs.groupBy("point").agg(F.min("pivot").alias("pivot")), sets), "distances")
    links = found.where(LINKED).select("point", "pivot")
    roots = components(links)
    # The distance to the region's first pivot stays with each point, if it was measured.
    distance = F.when(F.col("point") == F.col("pivot"), 0.0).otherwise(F.col("distance"))
    open_members = members.join(found, ["point", "pivot"], "left").select("region", "point", "size", "room", "pivot", distance.alias("distance"))
    labelled = _open_regions(open_members, roots)
    pairs = _pivot_pairs(labelled.where(F.col("apart") <= PIVOTS))
    crowds = labelled.where(F.col("apart") > PIVOTS).select(F.col("main").alias("crowd"), "point").distinct()
    linked = lambda some: saved(distances(not_far_apart(some, sets), sets).where(LINKED).select("point", "pivot"), "distances")
    if not crowds.isEmpty():
        differences = saved(_differences(crowds, sets), "differences")
        links = links.unionByName(_near_middle(differences))
        roots = components(links)
        rows = saved(_differing_rows(differences), "differing-rows")
        looked_at = rows.groupBy("crowd", "shingle").agg((F.count_if("far") * F.count_if("any")).alias("n")).agg(F.sum("n")).first()[0] or 0
        if looked_at > PAIRS_PER_POINT * differences.count():
            # Nearly all points that link to any link to one of these.
            links = links.unionByName(linked(_sharing_pairs(rows.where(F.col("turn") <= PROBES), rows, roots)))
            roots = components(links)
        pairs = pairs.unionByName(_sharing_pairs(rows, rows, roots)).distinct()
    more = linked(pairs)
    return roots if more.isEmpty() else components(links.unionByName(more))


def _open_regions(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of regions with several groups: with root, main (the root of the region's largest group), points and apart
    (the region's, and those outside that group) and number, their place in the region, where points apart come first."""
    labelled = members.join(roots, "point", "left").withColumn("root", F.coalesce("root", "point"))
    groups = labelled.groupBy("region", "root").agg(F.count("*").alias("n")).groupBy("region")
    regions = groups.agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("points"), (F.sum("n") - F.max("n")).alias("apart")).where("apart > 0")
    order = Window.partitionBy("region").orderBy(F.col("root") == F.col("main"), F.xxhash64("point", "region"), "point")
    return saved(labelled.join(regions, "region").withColumn("number", F.row_number().over(order)), "open-regions")


def _differences(crowds: DataFrame, sets: DataFrame) -> DataFrame:
    """For rows of (crowd, point), the shingles in which the point differs from the crowd's middle, and its excess.

    Two points link when they differ in at most a share of their sizes, (100 -
    ``PERCENT``) / (100 + ``PERCENT``). The excess is what a point's differences
    from the middle have beyond that share of its own size, times 100 + ``PERCENT``. So points link if
    their excesses add up to no more than twice that for each difference they share.
    """
    sets = sets.select("point", "shingles")
    some = crowds.groupBy("crowd", F.pmod(F.xxhash64("point"), F.lit(PIVOTS)).alias("k")).agg(F.min("point").alias("point"))
    middles = some.join(sets, "point").select("crowd", "shingles").groupBy("crowd").applyInPandas(_middle, "crowd long, middle binary")
    return crowds.join(sets, "point").join(middles, "crowd").select("crowd", "point", "shingles", "middle").mapInArrow(_from_middle, "crowd long, point long, excess long, differing array<long>")


def _near_middle(differences: DataFrame) -> DataFrame:
    """Links of each crowd's most central point that follow without measuring."""
    center = differences.groupBy("crowd").agg(F.min(F.struct("excess", "point")).alias("center"))
    near = differences.join(center, "crowd").where("excess + center.excess <= 0 and point != center.point")
    return near.select("point", F.col("center.point").alias("pivot"))


def _differing_rows(differences: DataFrame) -> DataFrame:
    """Rows for the differences in which a point can first meet one that it links to.

    crowd, shingle, point and excess; allows: the most that the excesses of two
    points may add up to if this is the first difference they share; far: whether the
    point isn't linked to the most central one, as one of two points not yet
    joined always is; any: whether a far point can meet it here; turn: its place among
    those, central ones first.
    """
    least = differences.groupBy("crowd").agg(F.min("excess").alias("least"))
    rows = differences.join(least, "crowd").withColumn("far", F.expr("excess + least > 0"))
    rows = rows.join(rows.where("far").groupBy("crowd").agg(F.min("excess").alias("least_far")), "crowd")
    rows = rows.select("crowd", "point", "excess", "far", "least", "least_far", F.size("differing").alias("n"), F.explode("differing").alias("shingle"))
    rows = rows.withColumn("sharing", F.count("*").over(Window.partitionBy("crowd", "shingle")))
    place = F.row_number().over(Window.partitionBy("crowd", "point").orderBy("sharing", "shingle"))
    rows = rows.withColumn("allows", 2 * (100 + PERCENT) * (F.col("n") - place + 1).cast("long")).where("sharing > 1")
    rows = rows.withColumn("any", F.expr("excess + least_far <= allows")).withColumn("far", F.expr("far and excess + least <= allows")).where("any or far")
    turn = F.row_number().over(Window.partitionBy("crowd", "shingle").orderBy(~F.col("any"), "excess", "point"))
    return rows.select("crowd", "shingle", "point", "excess", "allows", "far", "any", turn.alias("turn"))


def _sharing_pairs(rows: DataFrame, far_rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of a far point and another of its crowd, not joined yet, that share enough differences for a link by what is known of each."""
    with_root = lambda some: some.join(roots, "point", "left").withColumn("root", F.coalesce("root", "point"))
    far = with_root(far_rows.where("far")).select("crowd", "shingle", *(F.col(c).alias(f"far_{c}") for c in ("point", "root", "excess", "allows")))
    pairs = with_root(rows.where("any")).join(far, ["crowd", "shingle"]).where("root != far_root and excess + far_excess <= least(allows, far_allows)")
    return pairs.select(F.greatest("point", "far_point").alias("point"), F.least("point", "far_point").alias("pivot")).distinct()


def _pivot_pairs(labelled: DataFrame) -> DataFrame:
    """Pairs of each region's next pivots, its points apart, with all its points in other groups, without those that can't link."""
    following = labelled.where("root != main")
    following = following.select("region", *(F.col(c).alias(f"next_{c}") for c in ("number", "point", "root", "size", "room", "pivot", "distance")))
    apart = (F.col("pivot") == F.col("next_pivot")) & (F.abs(F.col("distance") - F.col("next_distance")) > 1 - PERCENT / 100 + 1e-9)
    # Pivots come first in their region, so each pair of two pivots is taken once.
    pairs = labelled.join(following, "region").where((F.col("root") != F.col("next_root")) & (F.col("next_number") < F.col("number")))
    pairs = pairs.where(~F.coalesce(apart, F.lit(False)) & may_link("size", "room", "next_size", "next_room"))
    return pairs.select(F.greatest("point", "next_point").alias("point"), F.least("point", "next_point").alias("pivot")).distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the least doc_id reachable by links, its own included.

    Texts of fewer than five words have one shingle, the whole text. Texts
    without words, NULL ones included, link with nothing, and neither do rows
    without a doc_id count for a component's id. Repeated documents each get a row.
    """
    table = saved(shingle_sets(documents.select("doc_id", "text")), "shingle-sets")
    roots = join_alike(table)
    points = table.where("point is not null").groupBy("point").agg(F.min("doc_id").alias("doc"))
    points = points.join(roots, "point", "left").withColumn("root", F.coalesce("root", "point"))
    least = points.groupBy("root").agg(F.min("doc").alias("component_id"))
    points = points.join(least, "root").select("point", "component_id")
    return table.join(points, "point", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """Documents with one row kept of each group, the first by doc_id (NULL last); documents without words all stay.

    Rows are told apart by their place in the files they are read from, so that
    repeated ids don't matter. Documents that don't come from files are saved first.
    """
    place = next(name for k in range(len(documents.columns) + 1) if (name := f"place_{k}") not in documents.columns)
    of_file = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias(place)
    try:
        rows = documents.select("*", of_file)
    except AnalysisException:
        rows = saved(documents, "documents").select("*", of_file)
    sets = saved(shingle_sets(rows.select(F.col(f"{place}.file").alias("file"), F.col(f"{place}.row").alias("row"), "doc_id", "text")), "shingle-sets")
    points = sets.where("point is not null").select("file", "row", "doc_id", "point")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "row")
    firsts = points.groupBy("point").agg(F.min(order).alias("first")).join(join_alike(sets), "point", "left")
    firsts = firsts.groupBy(F.coalesce("root", "point").alias("root")).agg(F.min("first").alias("first")).select("first.file", "first.row")
    copies = points.select("file", "row").join(firsts, ["file", "row"], "left_anti").select(F.struct("file", "row").alias(place))
    return rows.join(copies, place, "left_anti").select(*documents.columns)


def _chunk_sets(chunk) -> Iterator[np.ndarray]:
    words = split_words(chunk, WHITE_SPACE, lower=True)
    runs = windows(words.hashes, SHINGLE_WORDS)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        own = runs[a : b - SHINGLE_WORDS + 1] if b - a >= SHINGLE_WORDS else windows(words.hashes[a:b], b - a) if b > a else runs[:0]
        yield np.unique(own)


def _point(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True))[0].view(np.int64))


def _sets_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n_shingles, point and shingles of each text, after the other columns."""
    for batch in batches:
        others = [c for c in batch.schema.names if c != "text"]
        for chunk in text_chunks(batch.column("text")):
            sets = list(_chunk_sets(chunk))
            part = batch.slice(chunk.first, chunk.stop - chunk.first)
            points = pa.array([_point(s) if len(s) else None for s in sets], pa.int64())
            columns = [pa.array([len(s) for s in sets], pa.int64()), points, pa.array([_packed(s) for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays([*map(part.column, others), *columns], [*others, "n_shingles", "point", "shingles"])


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each hash, enough to tell the shingles of two texts apart."""
    return (shingles >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES].tobytes()


def _unpacked(packed: pa.Buffer) -> np.ndarray:
    shingles = np.zeros((packed.size // SHINGLE_BYTES, 8), np.uint8)
    shingles[:, :SHINGLE_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, SHINGLE_BYTES)
    return shingles.view(np.uint64).ravel()


def _distinct_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Each different set of a batch once, after its point."""
    first = {p: k for k, p in enumerate(batch.column("point").to_pylist())}
    shingles = batch.column("shingles")
    for point, k in first.items():
        yield point, _unpacked(shingles[k].as_buffer())


def _common_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells that a task uses more than others, and under -1 all uses of cells. Copies in other batches count again."""
    counts, total = np.zeros(CELLS, np.uint16), 0
    for batch in batches:
        for _, shingles in _distinct_sets(batch):
            cell = np.unique((shingles % np.uint64(CELLS)).astype(np.int64))
            counts[cell] += counts[cell] < 65535
            total += len(cell)
    used = np.flatnonzero(counts > 1 + total / CELLS)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(counts[used], total), pa.int64())], ["cell", "n"])


def _region_rows(common: Broadcast, part_texts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each region that a text's point is copied to; equal sets of a batch count once."""
    cells, uses, usual = common.value
    names = ["region", "point", "size", "room", "part"]
    for batch in batches:
        rows, waiting = [], 0
        for point, shingles in _distinct_sets(batch):
            cell = (shingles % np.uint64(CELLS)).astype(np.int64)
            at = np.minimum(np.searchsorted(cells, cell), max(0, len(cells) - 1))
            count = np.where(cells[at] == cell, uses[at], 0) if len(cells) else np.zeros(len(cell))
            missing = len(shingles) - -(-PERCENT * len(shingles) // 100)
            # Sets are sorted by hash, and so are shingles that are equally common.
            level = np.floor(np.log2(np.maximum(count / max(1.0, usual), 1)))
            first = np.argsort(level, kind="stable")[: missing + 1]
            split = (1 + np.maximum(count[first] - 2 * usual, 0) // part_texts).astype(np.int64)
            part = np.where(split > 1, 1 + np.uint64(point & (1 << 62) - 1) % split.astype(np.uint64), 0).astype(np.int32)
            size = np.full(len(first), len(shingles), np.int32)
            rows.append((shingles[first].view(np.int64), np.full(len(first), point), size, size - np.arange(len(first), dtype=np.int32), part))
            waiting += len(first)
            if waiting > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names)
                rows, waiting = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names)


def _bits(size: int, rows: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(8 * size, bool)
    bits[rows["bit"]] = True
    return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def _wanted(wanted: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets whose point passes the filter, each point once in a batch."""
    for batch in batches:
        points, first = np.unique(batch.column("point").to_numpy(), return_index=True)
        places = points.view(np.uint64) % np.uint64(8 * FILTER_BYTES)
        passes = wanted.value[(places >> np.uint64(3)).astype(np.int64)] >> (places & np.uint64(7)).astype(np.uint8) & 1
        yield batch.take(pa.array(np.sort(first[passes.astype(bool)])))


def _with_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each set's size and its sketch."""
    for batch in batches:
        sizes, sketches = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, SKETCH_LONGS), np.int64)
        for k, packed in enumerate(batch.column("shingles")):
            shingles = _unpacked(packed.as_buffer())
            places = (mix(shingles) % np.uint64(64 * SKETCH_LONGS)).astype(np.int64)
            sizes[k] = len(shingles)
            sketches[k] = np.packbits(np.bincount(places, minlength=64 * SKETCH_LONGS) % 2 == 1).view(np.int64)
        offsets = np.arange(0, sketches.size + 1, SKETCH_LONGS, dtype=np.int32)
        sketches = pa.ListArray.from_arrays(pa.array(offsets), pa.array(sketches.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), sketches], [*batch.schema.names, "size", "sketch"])


def _middle(rows: pd.DataFrame) -> pd.DataFrame:
    """The shingles that more than half of the given sets of a crowd have."""
    shingles, n = np.unique(np.concatenate([_unpacked(pa.py_buffer(s)) for s in rows["shingles"]]), return_counts=True)
    return pd.DataFrame({"crowd": rows["crowd"].iloc[:1], "middle": [_packed(shingles[2 * n > len(rows)] << np.uint64(24))]})


def _from_middle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The excess of each point and the shingles that only it or only the middle has."""
    for batch in batches:
        excess, differing = [], []
        for own, middle in zip(batch.column("shingles"), batch.column("middle"), strict=True):
            own = _unpacked(own.as_buffer())
            differing.append(np.setxor1d(own, _unpacked(middle.as_buffer()), assume_unique=True).view(np.int64))
            excess.append((100 + PERCENT) * len(differing[-1]) - (100 - PERCENT) * len(own))
        columns = [batch.column("crowd"), batch.column("point"), pa.array(excess, pa.int64()), pa.array(differing, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["crowd", "point", "excess", "differing"])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Jaccard distance of each pair, counted over the whole sets; equality with the limit counts as within it."""
    for batch in batches:
        out = np.zeros(batch.num_rows)
        for k, pair in enumerate(zip(batch.column("point_set"), batch.column("pivot_set"), strict=True)):
            both = np.concatenate([_unpacked(s.as_buffer()) for s in pair])
            # Two sorted runs, which a stable sort merges.
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            union = len(both) - shared
            out[k] = 1 - PERCENT / 100 if 100 * shared == PERCENT * union else 1 - shared / union
        yield pa.RecordBatch.from_arrays([batch.column("point"), batch.column("pivot"), pa.array(out)], ["point", "pivot", "distance"])
