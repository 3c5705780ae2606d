"""Near-duplicate groups by SimHash fingerprints within a few differing bits.

Links are found by the generalised pigeonhole principle. The 64 bits are
divided into parts, bits that go together in the same part. If thresholds of
the parts add up to (distance - parts + 1), two fingerprints within the
distance are within the threshold in at least one part. How many parts there
are and how the thresholds are dealt out follows from estimated numbers of
keys and candidates, by dynamic programming. Fingerprints are then looked up by
their part's bits and its variants within the threshold, and every candidate is
verified on all bits.

Equal fingerprints are one node from the start, so copies never meet in pairs,
and a bucket of alike fingerprints yields a spanning set of links, not all of
them.

Defined results: a null text counts as empty; a text without words has
fingerprint zero and links like any other; repeated ids are separate rows; a
row without an id gets a group but gives none its name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from logcursor.llm.components import smallest_reachable
from logcursor.llm.tables import text_udf
from logcursor.workspace import cut_lineage

BITS = 64
SEED = 42
#: Fingerprints that one bucket may hold in one task; larger buckets are searched by exact variants.
BUCKET_ROWS = 100_000


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(joined, SEED)]
    else:
        hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[shingle - 1 :], strict=False)]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = np.array(hashes[at : at + (1 << 14)], ">u8").view(np.uint8)
        ones += np.unpackbits(part.reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of the text's word shingles (ASCII letters lower-cased), as a long."""
    return text_udf(lambda: lambda texts: [fingerprint_of(t, shingle) for t in texts], "long", pa.int64())(text)


def joint_counts(prints: DataFrame) -> np.ndarray:
    """For every two bits, in how many fingerprints both are set."""

    def counts(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            value = batch.column(0).to_numpy().astype(">i8")
            for at in range(0, len(value), 1 << 16):
                bits = np.unpackbits(value[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
                total += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"pair": np.arange(BITS * BITS), "n": total.ravel()})

    both = prints.select("print").mapInArrow(counts, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BITS * BITS)
    out[both["pair"]] = both["n"]
    return out.reshape(BITS, BITS)


@dataclass
class Part:
    """Bits that are looked up together, within a number of differing ones."""

    bits: list[int]  # counted from the most significant
    threshold: int

    @property
    def mask(self) -> int:
        return signed(sum(1 << (BITS - 1 - b) for b in self.bits))

    def variants(self) -> list[int]:
        """What to flip for each key within the threshold, the key itself left out."""
        flips = [c for t in range(1, self.threshold + 1) for c in combinations(self.bits, t)]
        return [signed(sum(1 << (BITS - 1 - b) for b in c)) for c in flips]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def related_order(both: np.ndarray, n: int) -> list[int]:
    """The bits in a chain, each followed by the one most correlated with it that is left."""
    p = np.diag(both) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / n - np.outer(p, p)) / np.outer(spread, spread)
    chain, left = [0], set(range(1, BITS))
    while left:
        chain.append(max(sorted(left), key=lambda b: related[chain[-1], b]))
        left.remove(chain[-1])
    return chain


def chance_within(both: np.ndarray, n: int, bits: list[int], most: int) -> list[float]:
    """Chances that two fingerprints differ in at most 0, 1, ... ``most`` of these bits.

    Whether they agree in a bit is taken to depend on the bit before it only.
    """
    p = np.diag(both) / n
    one = p[bits[0]]
    state = np.zeros((most + 2, 2))  # how many differ so far (the last row: too many), and whether the last bit does
    state[0, 0], state[1, 1] = one**2 + (1 - one) ** 2, 2 * one * (1 - one)
    for a, b in zip(bits, bits[1:], strict=False):
        p11 = both[a, b] / n
        p10, p01 = p[a] - p11, p[b] - p11
        p00 = 1 - p11 - p10 - p01
        joint = np.array([[p11**2 + p10**2 + p01**2 + p00**2, 2 * (p11 * p10 + p01 * p00)], [2 * (p11 * p01 + p10 * p00), 2 * (p11 * p00 + p10 * p01)]])
        step = joint / np.maximum(joint.sum(1, keepdims=True), 1e-12)
        new = np.zeros_like(state)
        new[:, 0] = state @ step[:, 0]
        moved = state @ step[:, 1]
        new[1:, 1] = moved[:-1]
        new[-1, 1] += moved[-1]
        state = new
    return list(np.cumsum(state.sum(1))[: most + 1])


def plan_parts(both: np.ndarray, n: int, distance: int) -> list[Part]:
    """Parts and thresholds with the fewest keys and candidates in total, as estimated."""
    chain = related_order(both, max(n, 1))
    best, least = [Part(chain, distance)], np.inf
    for count in range(1, distance + 2):
        cuts = np.array_split(np.array(chain), count)
        # plans[s]: the lowest cost and the thresholds so far that add up to s
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cut in cuts:
            chance = chance_within(both, max(n, 1), cut.tolist(), distance)
            longer: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in plans.items():
                for t in range(-1, distance + 1):
                    keys = sum(comb(len(cut), d) for d in range(t + 1))
                    total = cost + n * keys + (n * n / 2 * chance[t] if t >= 0 else 0)
                    if total < longer.get(used + t, (np.inf,))[0]:
                        longer[used + t] = (total, [*chosen, t])
            plans = longer
        cost, thresholds = plans.get(distance - count + 1, (np.inf, []))
        if cost < least:
            least, best = cost, [Part(c.tolist(), t) for c, t in zip(cuts, thresholds, strict=True) if t >= 0]
    return best


def spanning_links(value: np.ndarray, node: np.ndarray, distance: int) -> list[dict]:
    """Links from each fingerprint to the smallest node that it reaches within this bucket."""
    order = np.argsort(node, kind="stable")
    value, node = value[order].view(np.uint64), node[order]
    links = []
    while len(value) > 1:
        head, edge = node[0], value[:1]
        value, node = value[1:], node[1:]
        while len(edge) and len(value):
            near = (np.bitwise_count(edge[:64, None] ^ value) <= distance).any(0)
            links.extend({"a": int(a), "b": int(head)} for a in node[near] if a != head)
            edge = np.concatenate([edge[64:], value[near]])
            value, node = value[~near], node[~near]
    return links


def links_within(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ``nodes (print, node)`` within ``distance`` bits."""
    size = nodes.count()
    if size < 2:
        return nodes.sparkSession.createDataFrame([], "a long, b long")
    parts = plan_parts(joint_counts(nodes), size, distance)
    keys = []
    for i, part in enumerate(parts):
        own = F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(part.mask).alias("key"))
        flips = [F.struct(F.lit(i).alias("part"), F.col("print").bitwiseXOR(v).bitwiseAND(part.mask).alias("key")) for v in part.variants()]
        keys += [own, *flips]
    placed = nodes.select("print", "node", F.explode(F.array(*keys)).alias("at")).select("print", "node", "at.*")
    counted = placed.withColumn("n", F.count("*").over(Window.partitionBy("part", "key"))).filter("n > 1")

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for i in range(len(batch)):
                rows = batch[i].values
                found.append(spanning_links(rows.field("print").to_numpy(), rows.field("node").to_numpy(), distance))
            yield pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    look = F.arrow_udf(search, "array<struct<a:long,b:long>>")
    small = counted.filter(F.col("n") <= BUCKET_ROWS).groupBy("part", "key").agg(F.collect_list(F.struct("print", "node")).alias("rows"))
    links = small.select(F.explode(look("rows")).alias("link")).select("link.*")
    # A bucket too large for one task: look up every fingerprint within the distance of each of its own.
    flips = [0, *Part(list(range(BITS)), distance).variants()]
    large = counted.filter(F.col("n") > BUCKET_ROWS).select("print", F.col("node").alias("a")).distinct()
    large = large.select("a", F.explode(F.transform(F.lit(flips), lambda v: F.col("print").bitwiseXOR(v))).alias("print"))
    return links.unionByName(large.join(nodes, "print").select("a", F.col("node").alias("b")).filter("a <> b"))


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``print`` (long) and ``component_id`` for every row of ``documents (doc_id, text)``.

    Documents belong together when a chain of fingerprints leads from one to
    the other in which neighbours differ in at most ``distance`` bits. The
    component's id is its smallest document id. Rows that share an id are
    documents of their own, and so are rows without one. Ids may be of any type
    that has an order.
    """
    prints = cut_lineage(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")))
    nodes = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    groups = smallest_reachable(links_within(nodes.select("print", F.col("print").alias("node")), distance))
    named = nodes.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(ids, "component").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def hexadecimal(value: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")
