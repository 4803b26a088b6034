"""Remove long passages that occur more than once, exactly and across all documents.

A byte goes if a string of 400 bytes that covers it also starts anywhere else. No suffixes are
sorted: strings are compared by hashes, from anchors chosen by content. In every 400 bytes, the stretch of 200 with
the least hash is the anchor, so equal strings have their anchors at equal distances.

1. Sample. All places that share an anchor form a segment, named by its anchor and its content. Segments with the
   same name are repeats.
2. Rest. A segment whose anchor, but not content, occurs elsewhere may still repeat in part: where a copy begins,
   ends or was edited. Only there is every place's own string of 400 bytes named and compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.batches import kept, lists, may_contain, texts_of

#: Places of a text that are handled at a time, so that memory hardly grows with its length.
STEP = 1 << 17
#: Contents of one anchor that are compared in one group.
GROUP = 10_000


@lru_cache(maxsize=2)
def _powers(base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers for the byte values, powers of an odd base, and of its inverse, all modulo 2**64."""
    values = np.random.default_rng(base).integers(1, 2**64, 256, np.uint64)
    powers = np.repeat(np.array([[base], [pow(base, -1, 2**64)]], np.uint64), 2 * STEP, axis=1)
    powers[:, 0] = 1
    return values, *np.cumprod(powers, axis=1)


def hashes(data: np.ndarray, length: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    values, up, down = _powers(base)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    found = (sums[length:] - sums[:-length]) * down[: len(data) - length + 1]
    found ^= found >> np.uint64(32)
    return found * np.uint64(0xD6E8FEB86659FD93)


def least(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the least value, the first of equal ones, among the ``width`` values from each place on."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    block = np.full(rows * width, np.uint64(2**64 - 1))
    block[: len(values)] = values
    block = block.reshape(rows, width)
    at = np.arange(rows * width).reshape(rows, width)
    # From a block's beginning to each place, and from each place to the block's end.
    head = np.minimum.accumulate(block, axis=1)
    new = np.ones(block.shape, bool)
    new[:, 1:] = head[:, 1:] < head[:, :-1]
    head_at = np.maximum.accumulate(np.where(new, at, 0), axis=1)
    tail = np.minimum.accumulate(block[:, ::-1], axis=1)[:, ::-1]
    tail_at = np.minimum.accumulate(np.where(block == tail, at, rows * width)[:, ::-1], axis=1)[:, ::-1]
    # The least value so far only falls towards the left, so a place with it is the first one.
    tail, tail_at, head, head_at = (x.reshape(-1) for x in (tail, tail_at, head, head_at))
    end = slice(width - 1, width - 1 + n)
    return np.where(tail[:n] <= head[end], tail_at[:n], head_at[end])


def segments(data: bytes, length: int = 400) -> list[tuple[int, int, int, int]]:
    """(anchor, content, first place, last place) of each run of places with one anchor."""
    found, view = [], memoryview(data)
    for start in range(0, len(data) - length + 1, STEP):
        part = np.frombuffer(view[start : start + STEP + length - 1], np.uint8)
        anchors = hashes(part, length // 2)
        of = least(anchors, length - length // 2 + 1)
        first = np.flatnonzero(np.diff(of, prepend=-1))
        last = np.append(first[1:], len(of)) - 1
        names = anchors[of[first]].view(np.int64).tolist()
        for name, lo, hi in zip(names, (first + start).tolist(), (last + start).tolist()):
            content = xxhash.xxh3_64_intdigest(view[lo : hi + length])
            found.append((name, content - 2**63, lo, hi))
    return found


def _sampled(texts: DataFrame, length: int) -> DataFrame:
    """The segments of each text, in one row of arrays."""

    def run(batches):
        for batch in batches:
            found = [segments(text.as_py().encode(), length) for text in batch.column("text")]
            sizes = [len(x) for x in found]
            columns = list(zip(*(segment for of_text in found for segment in of_text))) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *[lists(c, sizes, kind) for c, kind in zip(columns, kinds)]],
                ["doc", "anchor", "content", "lo", "hi"],
            )

    return texts.mapInArrow(run, "doc bigint, anchor array<bigint>, content array<bigint>, lo array<int>, hi array<int>")


def _places(parts: DataFrame, length: int) -> DataFrame:
    """For the wanted ``parts`` of each ``text``, the names of the strings at all of a part's places.

    An anchor with very many contents is split by name, so that equal names still meet and no group is large.
    """

    def run(batches):
        for batch in batches:
            for doc, text, wanted in zip(*(batch.column(c) for c in ("doc", "text", "parts"))):
                data, rows = np.frombuffer(text.as_py().encode(), np.uint8), []
                for part in wanted.as_py():
                    names = hashes(data[part["lo"] : part["hi"] + length], length, 0xC2B2AE3D27D4EB4F).view(np.int64)
                    splits = part["contents"] // GROUP + 1
                    for split in range(splits):
                        some = np.flatnonzero(names % splits == split)
                        if len(some):
                            places = some + part["lo"] if splits > 1 else some[:0]  # all of them, from lo on
                            rows.append((doc.as_py(), part["anchor"], split, part["alone"], part["lo"], places, names[some]))
                docs, anchors, split, alone, los, places, names = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs), pa.array(anchors), pa.array(split, pa.int32()), pa.array(alone), pa.array(los, pa.int32())]
                    + [lists(np.concatenate(x), [len(y) for y in x], kind) for x, kind in ((places, pa.int32()), (names, pa.int64()))],
                    ["doc", "anchor", "split", "alone", "lo", "places", "names"],
                )

    return parts.mapInArrow(
        run, "doc bigint, anchor bigint, split int, alone boolean, lo int, places array<int>, names array<bigint>"
    )


def _shared_places(places: DataFrame) -> DataFrame:
    """``doc``, ``lo`` and ``hi``: the first and last place in a part whose string is found elsewhere too.

    All strings of a part overlap, so what they cover has no gap.
    """

    def extents(rows: pa.Table) -> pa.RecordBatch:
        column = lambda name: rows[name].combine_chunks()
        names, sizes = column("names"), np.diff(column("names").offsets.to_numpy())
        row = np.repeat(np.arange(len(sizes)), sizes)
        anchors, names = rows["anchor"].to_numpy()[row], names.flatten().to_numpy()
        order = np.lexsort((names, anchors))
        same = (np.diff(names[order]) == 0) & (np.diff(anchors[order]) == 0)
        twice = np.zeros(len(names), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        at = np.flatnonzero(twice & column("alone").to_numpy(zero_copy_only=False)[row])
        places = rows["lo"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places[np.diff(column("places").offsets.to_numpy())[row] > 0] = column("places").flatten().to_numpy()
        places = places[at]
        first = np.flatnonzero(np.diff(row[at], prepend=-1))
        last = np.append(first[1:], len(at))[: len(first)] - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["doc"].to_numpy()[row[at[first]]]), pa.array(places[first], pa.int32()), pa.array(places[last], pa.int32())], ["doc", "lo", "hi"]
        )

    def run(batches):
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(x.num_rows for x in waiting) < GROUP:
                continue
            rows = pa.Table.from_batches(waiting)
            keys = rows["anchor"].to_numpy(), rows["split"].to_numpy()
            whole = int(np.flatnonzero((keys[0] != keys[0][-1]) | (keys[1] != keys[1][-1])).max(initial=-1)) + 1
            waiting = rows.slice(whole).to_batches()  # the last group may go on
            if whole:
                yield extents(rows.slice(0, whole))
        if waiting:
            yield extents(pa.Table.from_batches(waiting))

    near = places.repartition("anchor", "split").sortWithinPartitions("anchor", "split")
    return near.mapInArrow(run, "doc bigint, lo int, hi int")


def cut(data: bytes, covered: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left without the covered stretches, and those stretches joined where they meet."""
    runs: list[tuple[int, int]] = []
    for lo, hi in sorted(covered):
        if runs and lo <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(hi, runs[-1][1]))
        else:
            runs.append((lo, hi))
    edges = [0, *(x for run in runs for x in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), runs


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``left`` (the bytes that stay) and ``removed`` (array of start and end, in bytes).

    Strings of ``length`` bytes (up to 100,000) are compared. A null, empty or shorter text stays as it is. All copies of a passage go, the first one too.
    Repeated rows count as copies. Removal may cut a character in two.
    """
    texts = texts_of(docs, id_col, text_col).withColumn("doc", F.xxhash64("text"))
    long = texts.where(F.octet_length("text") >= length).select("doc", "text")
    packed = kept(_sampled(long, length))
    sample = packed.select("doc", F.inline(F.arrays_zip("anchor", "content", "lo", "hi")))
    names = sample.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc", "lo", "hi")).alias("at"))
    shared = names.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("n").alias("times")).where("times > 1")
    names = kept(names.join(shared, "anchor").select("anchor", "content", "n", "at.*", "contents"))

    repeated = names.where("n > 1").select("anchor", "content")
    in_repeated = may_contain(repeated, "content")
    whole = sample.where(in_repeated("content")).join(repeated, ["anchor", "content"], "left_semi").select("doc", "lo", "hi")

    partly = names.where("contents > 1").select("doc", "lo", "hi", "anchor", "contents", (F.col("n") == 1).alias("alone"))
    parts = partly.groupBy("doc").agg(F.collect_list(F.struct("lo", "hi", "anchor", "contents", "alone")).alias("parts"))
    parts = kept(parts)
    once = long.where(may_contain(parts, "doc")("doc")).join(parts, "doc").dropDuplicates(["doc"])
    single = _shared_places(_places(once.select("doc", "text", "parts"), length))

    covered = kept(whole.union(single).distinct().groupBy("doc").agg(F.collect_list(F.struct("lo", "hi")).alias("covered")))
    has_covered = may_contain(covered, "doc")("doc")
    none = F.lit(None).cast(covered.schema["covered"].dataType).alias("covered")
    marked = texts.where(has_covered).join(covered, "doc", "left").select("doc_id", "text", "covered")
    marked = marked.union(texts.where(~has_covered).select("doc_id", "text", none))

    def run(batches):
        for batch in batches:
            left, removed, sizes = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("covered")):
                data = text.as_py().encode()
                rest, runs = cut(data, [(x["lo"], x["hi"] + length) for x in spans.as_py() or ()])
                left.append(rest)
                removed.append([{"start": a, "end": b} for a, b in runs])
                sizes.append(len(data))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(left, pa.binary()), pa.array(removed, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "left", "removed"])

    key = texts.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(
        run, f"doc_id {key}, n_bytes bigint, left binary, removed array<struct<start: bigint, end: bigint>>"
    )


def as_text(data: Column) -> Column:
    """Bytes as text, without characters of which only a part is there."""
    return F.replace(F.make_valid_utf8(data.cast("string")), F.lit("\ufffd"), F.lit(""))


def digests(docs: DataFrame) -> DataFrame:
    """Per document how many bytes go, in how many stretches, and the rest: its SHA-256, and as text.

    A character that a cut goes through is left out of the text.
    """
    rest = without_repeats(docs)
    return rest.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("left")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("left", 256).alias("kept_sha256"),
        as_text(F.col("left")).alias("kept_text"),
    )
