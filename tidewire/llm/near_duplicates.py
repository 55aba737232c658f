"""Near-duplicate documents by consistent weighted sampling.

A document is the set of its five-word shingles, weighted by TF-IDF.  Improved
consistent weighted sampling (Ioffe) draws from it so that two documents agree
in a draw with the probability of their weighted Jaccard similarity.  Bands of
draws bring likely pairs together, the similarity of each such pair is then
computed from the texts, and linked documents form classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tidewire.llm.bytewords import byte_codes, mix, words
from tidewire.llm.common import keep, map_batches, ship_package, slices, utf8
from tidewire.llm.components import connected_components

SHINGLE = 5
SEPARATORS = "".join(chr(b) for b in range(128) if not chr(b).isalnum())
CENTRES = 2  # documents of a bucket that all others in it are compared with
SMALL = 1000  # a bucket is split further while more documents than this are outside its largest class
BLOCK = 128  # documents of a bucket that are compared with as many others at a time
SPLITS = 2  # times that a bucket is split, each time by keys of twice as many draws
SLICE = 8 << 20  # bytes of text whose shingles are counted together
FOUND_IN = StructField("found_in", ArrayType(IntegerType()))
BANDS = StructField("bands", ArrayType(LongType()))
_ID_BITS = 48


@dataclass
class ShingleWeights:
    """Inverse document frequencies of shingles by id; all others have ``other``."""

    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    idf: np.ndarray = field(default_factory=lambda: np.zeros(0))
    other: float = 1.0

    def of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.ids):
            return np.full(len(shingles), self.other)
        at = np.minimum(np.searchsorted(self.ids, shingles), len(self.ids) - 1)
        return np.where(self.ids[at] == shingles, self.idf[at], self.other)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, id and number of each distinct shingle of each text, in order of row and id.

    Words are runs of letters and digits in lower case.  A text of fewer than
    five words is one shingle; one without words has none.
    """
    row, _, _, word = words(*utf8(texts), byte_codes(lower=True, separators=SEPARATORS))
    if not len(row):
        return row, word, row
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    n = np.diff(np.append(first, len(row)))
    n_shingles = np.maximum(n - SHINGLE + 1, 1)
    at = np.repeat(first - (np.cumsum(n_shingles) - n_shingles), n_shingles) + np.arange(n_shingles.sum())
    last = np.repeat(first + n, n_shingles)
    ids = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        there = np.minimum(at + k, len(word) - 1)
        ids = ids * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < last, word[there], np.uint64(k + 1))
    keys = np.sort((np.repeat(row[first], n_shingles).astype(np.uint64) << np.uint64(_ID_BITS)) | (mix(ids) >> np.uint64(64 - _ID_BITS)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return (keys[new] >> np.uint64(_ID_BITS)).astype(np.int64), keys[new] & np.uint64((1 << _ID_BITS) - 1), np.diff(np.append(new, len(keys)))


def band_keys(row: np.ndarray, ids: np.ndarray, weights: np.ndarray, bands: int, draws: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have shingles, and ``bands`` keys for each; equal keys mean ``draws`` equal draws."""
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])) if len(row) else np.zeros(0, np.int64)
    keys = np.zeros((len(first), bands), np.uint64)
    if not len(first):
        return row, keys
    log_weight = np.log(weights).astype(np.float32)
    index = np.arange(len(row), dtype=np.uint64)
    low = np.uint64(0xFFFFFF)
    seeds = mix(np.arange(1, 2 * bands * draws + 1, dtype=np.uint64)) | np.uint64(1)

    def uniform_bits(seed: np.uint64) -> np.ndarray:
        x = ids * seed
        return (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)

    def gamma(x: np.ndarray) -> np.ndarray:
        """Gamma(2, 1) numbers from two uniform ones of 24 bits each."""
        both = ((x >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * (((x >> np.uint64(16)) & low).astype(np.float32) + np.float32(0.5))
        return np.float32(48 * math.log(2)) - np.log(both) + np.float32(1e-6)

    for k in range(bands * draws):
        a, b = uniform_bits(seeds[2 * k]), uniform_bits(seeds[2 * k + 1])
        r, shift = gamma(a), (a & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
        step = np.floor(log_weight / r + shift)
        cost = np.log(gamma(b)) - r * (step - shift + np.float32(1))
        # As bits, positive floats order like integers, so one minimum finds the smallest cost and where it is.
        best = np.minimum.reduceat(((cost + np.float32(256)).view(np.uint32).astype(np.uint64) << np.uint64(32)) | index, first) & np.uint64(0xFFFFFFFF)
        best = best.astype(np.int64)
        band = k // draws
        keys[:, band] = mix(keys[:, band] * np.uint64(31) + ids[best] + mix(step[best].astype(np.int64).astype(np.uint64) + np.uint64(band)))
    return row[first], keys


def shingle_weights(docs: DataFrame, use: Callable[[pa.Table, int], pa.Table] | None = None, schema: StructType | None = None) -> tuple[DataFrame, int]:
    """``docs`` with ``found_in``, and their number.

    ``found_in`` says of each distinct shingle of the text, in order of ids,
    how many of ``docs`` have it.  Documents are dealt into slices of some
    megabytes and shingles into as many ranges of ids.  Each slice tells each range
    which shingles it has how often, and gets the sums over all slices back in
    the same order, so that no id has to be sent twice.

    ``use`` makes other rows, of ``schema``, from those of a slice and the number
    of all documents.  It runs where the frequencies are, so that texts need not
    pass through a second Python worker.
    """
    n_docs, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_slices = math.ceil((size or 1) / SLICE)
    sliced = docs.withColumn("slice", F.expr(f"int(pmod(xxhash64(doc_id, node), {n_slices}))"))

    def tell(docs: pa.Table) -> pa.Table:
        ids, n = np.unique(_shingle_ids(docs)[0], return_counts=True)
        ends = np.searchsorted(ids * np.uint64(n_slices) >> np.uint64(_ID_BITS), np.arange(n_slices + 1))
        parts = [(r, slice(*ends[r : r + 2])) for r in range(n_slices) if ends[r] < ends[r + 1]]
        columns = [[r for r, _ in parts], [_packed(np.diff(ids[part], prepend=np.uint64(0))) for _, part in parts], [_packed(n[part]) for _, part in parts]]
        return pa.table([pa.array([docs["slice"][0].as_py()] * len(parts), pa.int32()), *map(pa.array, columns, (pa.int32(), pa.binary(), pa.binary()))], ["slice", "range", "ids", "n"])

    def add(told: pa.Table) -> pa.Table:
        ids = [np.cumsum(_unpacked(x)) for x in told["ids"].to_pylist()]
        _, at = np.unique(np.concatenate(ids), return_inverse=True)
        n = np.bincount(at, np.concatenate([_unpacked(x) for x in told["n"].to_pylist()]))[at]
        sums = [_packed(x) for x in np.split(n, np.cumsum([len(x) for x in ids])[:-1])]
        return told.select(["slice", "range"]).append_column("n", pa.array(sums, pa.binary()))

    def attach(docs: pa.Table, sums: pa.Table) -> pa.Table:
        ids, sizes = _shingle_ids(docs)
        n = np.concatenate([np.zeros(0, np.uint64), *(_unpacked(x) for x in sums.sort_by("range")["n"].to_pylist())])
        found = n[np.unique(ids, return_inverse=True)[1]].astype(np.int32)
        counted = docs.drop_columns("slice").append_column("found_in", pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(found)))
        return use(counted, n_docs) if use else counted

    ship_package(docs)
    told = sliced.groupBy("slice").applyInArrow(tell, "slice int, range int, ids binary, n binary")
    sums = told.groupBy("range").applyInArrow(add, "slice int, range int, n binary")
    schema = schema or StructType([*docs.schema, FOUND_IN])
    return sliced.groupBy("slice").cogroup(sums.groupBy("slice")).applyInArrow(attach, schema), n_docs


def _shingle_ids(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, text after text, and their number in each."""
    texts = docs["text"].cast(pa.large_string()).combine_chunks()
    ids, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in slices(texts, 1 << 20):
        row, found, _ = shingles(texts.slice(lo, hi - lo))
        ids.append(found)
        sizes.append(np.bincount(row, minlength=hi - lo))
    return np.concatenate(ids), np.concatenate(sizes)


def _packed(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on, six of each: the high ones of small numbers are zeros, which compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(6, -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :6] = planes.T
    return numbers.view("<u8").ravel()


def inverse_frequencies(found_in: pa.Array, n_docs: int) -> np.ndarray:
    """The weight of each shingle of a column ``found_in``, text after text."""
    return np.log2(1 + n_docs / found_in.flatten().to_numpy(zero_copy_only=False))


def weights_of(texts: pa.Array, found_in: pa.Array, n_docs: int) -> ShingleWeights:
    """The weights of all shingles of ``texts``."""
    ids, first = np.unique(shingles(texts)[1], return_index=True)
    return ShingleWeights(ids, inverse_frequencies(found_in, n_docs)[first])


def signatures(texts: pa.Array, found_in: pa.Array, n_docs: int, bands: int, draws: int) -> pa.Array:
    """The ``band_keys`` of each text as a list, which is empty for a text without shingles."""
    texts = texts.cast(pa.large_string())
    sizes, found = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for lo, hi in slices(texts, 1 << 20):
        row, ids, n = shingles(texts.slice(lo, hi - lo))
        rows, keys = band_keys(row, ids, n * inverse_frequencies(found_in.slice(lo, hi - lo), n_docs), bands, draws)
        size = np.zeros(hi - lo, np.int64)
        size[rows] = bands
        sizes.append(size)
        found.append(keys.ravel().view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(found)))


def similarities(left: pa.Array, right: pa.Array, weights: ShingleWeights) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    sides = [shingles(x) for x in (left, right)]
    row, ids, n = (np.concatenate(x) for x in zip(*sides, strict=True))
    weight = n * weights.of(ids)
    total = np.bincount(row, weight, minlength=len(left))
    keys = (row.astype(np.uint64) << np.uint64(_ID_BITS)) | ids
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    shared = np.bincount(row[order[same]], np.minimum(weight[order[same]], weight[order[same + 1]]), minlength=len(left))
    return np.divide(shared, total - shared, out=np.zeros(len(left)), where=total > 0)


def similarities_between(texts: pa.Array, left: np.ndarray, right: np.ndarray, weights: ShingleWeights) -> np.ndarray:
    """Weighted Jaccard similarity of each text at ``left`` with each other one at ``right``, as a matrix.

    Only shingles of several texts count, so a text's similarity to itself means nothing.
    """
    row, ids, n = shingles(texts)
    weight = weights.of(ids)
    total = np.bincount(row, n * weight, minlength=len(texts))
    # The k-th copy of a shingle in a text is an element of its own, so that shared copies count as often as in both texts.
    copy = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    row, weight = np.repeat(row, n), np.repeat(weight, n)
    _, first, column, found = np.unique(mix(np.repeat(ids, n) + (copy.astype(np.uint64) << np.uint64(_ID_BITS))), return_index=True, return_inverse=True, return_counts=True)
    common = found > 1
    weight, place = weight[first[common]], np.cumsum(common) - 1
    row, column = row[common[column]], place[column[common[column]]]
    shared = np.zeros((len(left), len(right)))
    for lo in range(0, len(weight), 4096):
        part = (column >= lo) & (column < lo + 4096)
        has = np.zeros((len(texts), min(4096, len(weight) - lo)))
        has[row[part], column[part] - lo] = 1
        shared += (has[left] * weight[lo : lo + 4096]) @ has[right].T
    either = total[left][:, None] + total[right] - shared
    return np.divide(shared, either, out=np.zeros_like(shared), where=either > 0)


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, bands: int = 9, draws: int = 3) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``class_id`` and ``links``.

    Documents of a class are connected by pairs of at least ``similarity``, or
    have the same text.  ``class_id`` is the smallest ``doc_id`` of the class,
    and ``links`` the number of verified pairs of different texts that this
    document's text is in.  Null texts count as empty; texts without words are
    similar only to equal texts.  A null ``doc_id`` keeps its row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("node", F.unhex(F.md5("text")))

    def sign(docs: DataFrame, bands: int, draws: int) -> DataFrame:
        """``node`` and the keys of its text as ``bands``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([batch.column("node"), signatures(batch.column("text"), batch.column("found_in"), n_docs, bands, draws)], ["node", "bands"])

        return map_batches(docs, run, StructType([docs.schema["node"], BANDS]))

    def in_buckets(nodes: DataFrame) -> DataFrame:
        """``bucket``, its ``size`` and ``node`` for all buckets of at least two nodes."""
        members = nodes.select("node", F.explode("bands").alias("bucket"))
        return keep(members.join(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket"), "buckets")

    def sign_slice(counted: pa.Table, n_docs: int) -> pa.Table:
        text, found_in = (counted[c].combine_chunks() for c in ("text", "found_in"))
        return counted.drop_columns("text").append_column("bands", signatures(text, found_in, n_docs, *first_keys))

    first_keys = bands, draws
    signed, n_docs = shingle_weights(texts, sign_slice, StructType([*texts.drop("text").schema, FOUND_IN, BANDS]))
    signed = keep(signed, "signatures")
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    members = in_buckets(nodes)
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", F.col("doc_id").alias("_first"))
    known = signed.join(wanted, (signed["node"] == wanted["node"]) & signed["doc_id"].eqNullSafe(wanted["_first"]), "left_semi")
    known = known.groupBy(F.col("node").alias("_node")).agg(F.first("doc_id").alias("_first"), F.first("found_in").alias("found_in"))
    likely = keep(texts.join(known, (F.col("node") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_first"))).select("node", "text", "found_in"), "texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).cast(pa.large_string()) for c in ("text", "other_text"))
            for lo, hi in slices(left, 1 << 20, 2000):
                pair = left.slice(lo, hi - lo), right.slice(lo, hi - lo)
                found_in = (batch.column(c).slice(lo, hi - lo) for c in ("found_in", "other_found_in"))
                near = similarities(*pair, weights_of(pa.concat_arrays(pair), pa.concat_arrays(found_in), n_docs)) >= similarity
                yield batch.slice(lo, hi - lo).select(["node", "other"]).filter(pa.array(near))

    def near_centres(members: DataFrame) -> DataFrame:
        """The pairs of ``members`` with the centres of their buckets that are similar enough.

        The text of a document that others were made from shares most buckets, so it is a centre.
        """
        degree = members.groupBy("node").agg(F.sum("size").alias("degree"))
        place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("degree"), "node"))
        centres = members.select("bucket", "node").join(degree, "node").withColumn("place", place).where(F.col("place") <= CENTRES).select("bucket", F.col("node").alias("other"))
        pairs = members.join(centres, "bucket").where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
        with_text = pairs.join(likely, "node").join(likely.select(F.col("node").alias("other"), F.col("text").alias("other_text"), F.col("found_in").alias("other_found_in")), "other")
        return keep(map_batches(with_text, verify, "node binary, other binary"), "links")

    def unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
        """The members of buckets that hold several classes: ``inside`` are in the largest of these, ``outside`` are not."""
        labelled = members.where(F.col("size") > CENTRES + 1).join(classes, "node", "left").withColumn("label", F.coalesce("label", "node"))
        largest = labelled.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.max("n").alias("inside"), F.sum("n").alias("size"))
        largest = largest.where("inside < size").withColumn("outside", F.col("size") - F.col("inside"))
        return keep(labelled.drop("size").join(largest, "bucket"), "unsettled")

    def compare(cell: pa.Table) -> pa.Table:
        place, low, high = (cell.column(c).to_numpy() for c in ("place", "low", "high"))
        left, right = np.flatnonzero(place == low), np.flatnonzero(place == high)
        texts = cell.column("text").cast(pa.large_string()).combine_chunks()
        near = similarities_between(texts, left, right, weights_of(texts, cell.column("found_in").combine_chunks(), n_docs)) >= similarity
        label = np.unique(np.array(cell.column("label").to_pylist(), object), return_inverse=True)[1]
        near &= label[left][:, None] != label[right]
        one, other = (cell.column("node").take(pa.array(side[at])).to_pylist() for side, at in zip((left, right), np.nonzero(near), strict=True))
        pairs = {(max(x), min(x)) for x in zip(one, other, strict=True)}
        return pa.table({"node": pa.array([x for x, _ in pairs], pa.binary()), "other": pa.array([x for _, x in pairs], pa.binary())})

    def near_others(members: DataFrame) -> DataFrame:
        """All pairs of ``members`` of the same bucket and different classes that are similar enough.

        Each bucket is dealt into blocks, and every two blocks meet in one cell; blocks of its largest class do not meet each other.
        """
        ship_package(members)
        dealt = members.withColumn("blocks", F.expr(f"ceil(outside / {BLOCK})")).withColumn("all_blocks", F.expr(f"blocks + ceil(inside / {BLOCK})"))
        dealt = dealt.withColumn("place", F.expr("if(label = largest, blocks + pmod(xxhash64(node), all_blocks - blocks), pmod(xxhash64(node), blocks))"))
        dealt = dealt.withColumn("meets", F.explode(F.expr("sequence(0, if(label = largest, blocks, all_blocks) - 1)")))
        cells = dealt.select("bucket", F.least("place", "meets").alias("low"), F.greatest("place", "meets").alias("high"), "place", "node", "label")
        return keep(cells.join(likely, "node").groupBy("bucket", "low", "high").applyInArrow(compare, "node binary, other binary"), "links")

    links = near_centres(members)
    classes = keep(connected_components(links), "components")
    left = unsettled(members, classes)

    # Buckets of documents that share much but are not similar enough are split by more selective keys, with as many
    # keys as it takes to miss no more pairs than the first ones.  Where that saves no comparisons, they stay whole.
    missed = (1 - similarity**draws) ** bands
    for _ in range(SPLITS):
        large = left.where(F.col("outside") > SMALL)
        if large.isEmpty():
            break
        draws *= 2
        finer = in_buckets(sign(likely.join(large.select("node").distinct(), "node", "left_semi"), math.ceil(math.log(missed) / math.log(1 - similarity**draws)), draws))
        links = links.unionByName(near_centres(finer))
        classes = keep(connected_components(links), "components")
        parts = unsettled(finer, classes)
        work = [x.agg(F.coalesce(F.sum("outside"), F.lit(0))).first()[0] for x in (parts, large)]
        if work[0] >= work[1]:
            break
        links = links.unionByName(near_others(left.where(F.col("outside") <= SMALL)))
        left = parts
    if not left.isEmpty():
        links = links.unionByName(near_others(left))
        classes = keep(connected_components(links), "components")

    links = links.distinct()
    ends = links.select("node").unionByName(links.select(F.col("other").alias("node"))).groupBy("node").agg(F.count("*").alias("links"))
    of_node = nodes.select("node", "doc_id").join(classes, "node", "left").join(ends, "node", "left").select("node", "doc_id", F.coalesce("label", "node").alias("label"), F.coalesce("links", F.lit(0)).alias("links"))
    first = of_node.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return signed.select("doc_id", "node").join(of_node.drop("doc_id").join(first, "label"), "node").select("doc_id", "class_id", "links")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep of each class the row with the smallest ``doc_id``, with all columns of ``docs``.

    Rows without a ``doc_id`` stay, and rows that share one stay or go together.
    """
    classes = near_duplicate_classes(docs, similarity).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_anti").select(docs.columns)
