"""Groups of near-duplicate documents by SuperMinHash signatures.

A signature has a value for each of its slots. Every shingle of a document visits the slots in an order of its
own and offers, at its j-th visit, a random number between j and j + 1; a slot keeps the least offer. Since a
shingle's visits are spread over all slots, signatures vary less than independent minima do, and since later
visits offer more, a document is done once no slot holds more than the next visit would offer.

Documents that share a band of slots may be near duplicates. Such documents form families, and within a family
every link is confirmed on the full sets of shingles; union-find leaves out pairs that are already connected.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.batches import WordCache, kept, lists, texts_of
from lapse.llm.components import connected

SLOTS = 128
ROWS = 4  # slots in a band: documents at 0.8 share one of the 32 bands but for five in a hundred million
#: Pairs whose signatures agree on a smaller share of slots than the threshold less this are not compared in full.
MARGIN = 0.16
#: Documents of a family that one task compares with as many others.
BLOCK = 1500

_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORDS = WordCache(xxhash.xxh3_64_intdigest, 100_000)


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers, scrambled one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of each ``size`` words in a row, or of all words if there are fewer.

    A-Z are lower-cased; words are parted by ASCII white space. A text without words has none.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    if not len(words):
        return hashes
    size = min(size, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        found = mixed(found * _MIX + hashes[k : len(words) - size + 1 + k])
    return np.unique(found)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each set, computed for all sets together, visit by visit. Empty sets get infinite values."""
    out = np.full((len(sets), SLOTS), np.inf)
    flat, row = out.reshape(-1), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    # A shingle's order of visits: a first slot, and an odd step from each slot to the next.
    order = mixed(items + np.uint64(1))
    first, step = (order % np.uint64(SLOTS)).astype(np.int64), (order >> np.uint64(20) | np.uint64(1)).astype(np.int64) % SLOTS
    for visit in range(SLOTS):
        offer = visit + (mixed(items + np.uint64((visit + 2) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)) / 2.0**53
        np.minimum.at(flat, row * SLOTS + (first + visit * step) % SLOTS, offer)
        left = (out.max(axis=1) > visit + 1)[row]
        if not left.any():
            break
        row, items, first, step = row[left], items[left], first[left], step[left]
    return out


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per document the size and a digest of its set of shingles, and a hash of each band of its signature."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingles(text.as_py(), size) for text in part.column("text")]
                parts = signatures(sets).view(np.uint64).reshape(len(sets), -1, ROWS)
                bands = np.zeros(parts.shape[:2], np.uint64) + np.arange(parts.shape[1], dtype=np.uint64)
                for k in range(ROWS):
                    bands = mixed(bands * _MIX + parts[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                        lists(bands.view(np.int64).reshape(-1), [bands.shape[1]] * len(sets), pa.int64()),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return docs.mapInArrow(
        run,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, digest binary, bands array<bigint>",
    )


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` with the set of shingles of ``text`` in its place, and its signature in short numbers."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingles(text.as_py(), size) for text in part.column("text")]
                short = (mixed(signatures(sets).view(np.uint64)) >> np.uint64(48)).astype(np.uint16)
                part = part.drop_columns(["text"]).append_column("set", pa.array([s.tobytes() for s in sets], pa.binary()))
                yield part.append_column("signature", pa.array([s.tobytes() for s in short], pa.binary()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, f"{fields}, set binary, signature binary")


def linked(rows: pd.DataFrame, threshold: float) -> list[tuple]:
    """Links that connect all near duplicates among rows with ``node``, ``side``, ``set`` and ``signature``.

    Of rows of two sides, only pairs across sides are compared.
    """
    node, side = rows["node"].to_numpy(), rows["side"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in rows["set"]]
    sign = np.stack([np.frombuffer(s, np.uint16) for s in rows["signature"]])
    two = len(set(side)) > 1
    left = np.flatnonzero(side == 0) if two else np.arange(len(rows))
    right = np.flatnonzero(side == 1) if two else left
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    agree = np.zeros((len(left), len(right)), np.uint8)
    for k in range(SLOTS):
        agree += sign[left, k][:, None] == sign[right, k][None, :]
    a, b = np.nonzero(agree >= (threshold - MARGIN) * SLOTS)
    alike = agree[a, b]
    a, b = left[a], right[b]
    if not two:
        a, b, alike = a[a < b], b[a < b], alike[a < b]
    out, least = [], round(threshold * 1000)
    for k in np.argsort(-alike.astype(np.int16), kind="stable"):
        i, j = int(a[k]), int(b[k])
        if (x := find(i)) == (y := find(j)):
            continue
        n, m = len(sets[i]), len(sets[j])
        if 1000 * min(n, m) < least * max(n, m):
            continue
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 1000 * common >= least * (n + m - common):
            root[x] = y
            out.append((node[i], node[j]))
    return out


def grouped(
    docs: DataFrame, size: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (the smallest id that it is linked with over any number of links,
    its own included) and ``kept`` (whether that is its own id).

    Documents are linked if the sets of their shingles of ``size`` words share at least ``threshold`` of their
    union. Documents without words are linked with nothing. Ids must be integers; rows that repeat an id each get
    a row, and rows without an id form no group.
    """
    texts = texts_of(docs, id_col, text_col)
    profiles = kept(_profiles(texts, size))
    # Equal sets count once from here on, under their smallest id.
    alike = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest")
    nodes = kept(alike.agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")))
    bands = nodes.select("node", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    # A document joins the smallest first one of its bands, and so do the others: many documents share those links.
    firsts = bands.join(first, "band").groupBy("node").agg(F.collect_set("first").alias("firsts"))
    stars = firsts.select(F.array_min("firsts").alias("low"), F.explode(F.array_union("firsts", F.array("node"))).alias("node"))
    families = connected(stars.distinct(), "node", "low")

    # A family is dealt into blocks, and every two blocks of it meet in one task.
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = families.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    wanted = texts.join(members, texts["doc_id"] == members["node"]).dropDuplicates(["node"])
    sets = _sets(wanted.select("node", "component", "blocks", "block", "text"), size)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(
            F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), (F.col("block") > other).cast("int").alias("side")
        ),
    )
    met = sets.withColumn("pair", F.explode(pairs)).select("component", "pair.*", "node", "set", "signature")
    kind = met.schema["node"].dataType.simpleString()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(linked(rows, threshold), columns=["a", "b"])

    links = met.groupBy("component", "low", "high").applyInPandas(compare, f"a {kind}, b {kind}")
    groups = connected(kept(links))
    labels = nodes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return profiles.join(labels, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
