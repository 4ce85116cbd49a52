"""Near-duplicate documents by order MinHash over five-word shingles.

Equal shingles of a text are told apart by their occurrence number.  Each sketch keeps the two shingles that are
smallest under its own hash, in the order in which they stand in the text, so it depends on the order of the text
as an edit distance does.  Texts that share a sketch are candidates; an alignment of their words then decides.

Exact copies are put together first, so a group of copies counts as one text.  Within a bucket of equal sketches
texts are first held against the one with the smallest id or the most central one, which shares its sketches with most
texts.  What is still apart then meets the texts of other classes whose words are most alike: first one, then ever more,
until all pairs of a bucket that are in different classes have met.  So no link between texts that share a sketch is lost.  Most of these pairs need no alignment, as a few bits per text show that too many words differ.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.words import Words, blocks, mix, words
from tarmac.operators.graph import connected_components
from tarmac.operators.relational import checkpointed, compacted, sized_broadcast

#: Words of a shingle, sketches of a text, and the similarity from which texts are near duplicates.
SHINGLE = 5
SKETCHES = 12
SIMILARITY = 0.8
#: A text meets so many times more texts of other classes in each further round.
MORE_PARTNERS = 64
#: Words of 64 bits that sum up the words of a text, and texts of a bucket that are held against each other at once.
PARITIES = 32
BLOCK = 2048

_ROUND = np.uint64(0x9E3779B97F4A7C15)


def _numbered(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """``hashes``, of which equal ones of one owner are told apart by their occurrence number."""
    keys = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    place = np.arange(len(keys))
    number = place - np.maximum.accumulate(np.where(new, place, 0))
    out, repeated = hashes.copy(), order[number > 0]
    out[repeated] = mix(hashes[repeated] + number[number > 0].astype(np.uint64))
    return out


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Occurrence-labelled hash of every shingle, where those of text ``i`` begin, and the words.

    A text of fewer words than a shingle has one, of all its words; a text without words has one of its letters.
    """
    found = words(texts)
    h, bounds = found.hashes, found.bounds
    n = np.diff(bounds)
    count = np.maximum(n - SHINGLE + 1, 1)
    starts = np.concatenate([[0], np.cumsum(count)])
    at = np.repeat(bounds[:-1] - starts[:-1], count) + np.arange(starts[-1])
    padded = np.concatenate([h, np.zeros(SHINGLE, np.uint64)])
    total = np.zeros(starts[-1], np.uint64)
    for i in range(SHINGLE):
        total = (total + padded[at + i]) * _ROUND
    for i in np.flatnonzero(n < SHINGLE):
        word = h[bounds[i] : bounds[i + 1]].tolist() or [b + 1 for b in (texts[int(i)].as_py() or "").encode()]
        value = 0
        for w in word:
            value = (value * 0x100000001B3 + w + 1) & 0xFFFFFFFFFFFFFFFF
        total[starts[i]] = value
    total = mix(total)
    total = _numbered(total, np.repeat(np.arange(len(n)), count))
    return total, starts, found


def _sketch(texts: pa.Array) -> pa.Array:
    """Per text: a hash of the whole text's words, and its sketches."""
    whole, sketches = [np.zeros(0, np.uint64)], [np.zeros((0, SKETCHES), np.uint64)]
    for _, block in blocks(texts):
        h, starts, _ = _shingles(block)
        place = np.arange(len(h))
        size = np.diff(starts)
        weights = mix((place - np.repeat(starts[:-1], size)).astype(np.uint64))
        whole.append(mix(np.add.reduceat(h * (weights | np.uint64(1)), starts[:-1]) + size.astype(np.uint64)))
        own = np.zeros((len(block), SKETCHES), np.uint64)
        low = np.uint64((1 << max(24, len(h).bit_length())) - 1)
        for i in range(SKETCHES):
            # the low bits hold the place, so that a minimum also says where it stands
            ranked = (mix(h ^ mix(np.uint64([i + 1]))) & ~low) | place.astype(np.uint64)
            pairs = []
            for _ in range(2):
                at = np.minimum((np.minimum.reduceat(ranked, starts[:-1]) & low).astype(np.int64), starts[1:] - 1)
                pairs.append(at)
                ranked[at] = np.uint64(0xFFFFFFFFFFFFFFFF)
            single = size < 2
            first, second = np.minimum(*pairs), np.where(single, pairs[0], np.maximum(*pairs))
            own[:, i] = mix(h[first] * _ROUND + h[second] + np.uint64(i))
        sketches.append(own)
    values = np.concatenate(sketches).view(np.int64)
    flat = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), SKETCHES).cast(pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(whole).view(np.int64)), flat], names=["whole", "sketches"])


def _longest_rise(values: np.ndarray) -> np.ndarray:
    """Places of a longest rising chain in ``values``."""
    if np.all(values[1:] > values[:-1]):
        return np.arange(len(values))
    tails: list[int] = []
    ends: list[int] = []
    before = np.full(len(values), -1)
    for i, x in enumerate(values.tolist()):
        n = bisect_left(tails, x)
        before[i] = ends[n - 1] if n else -1
        tails[n : n + 1], ends[n : n + 1] = [x], [i]
    chain = [ends[-1]]
    while before[chain[-1]] >= 0:
        chain.append(int(before[chain[-1]]))
    return np.array(chain[::-1])


class Text(NamedTuple):
    """Words of a text and its occurrence-labelled shingles, of which number ``i`` begins at word ``i``."""

    words: np.ndarray
    shingles: np.ndarray


def alignment_similarity(a: Text, b: Text, least: float = SIMILARITY) -> float:
    """Words that an alignment of two texts keeps in place, over the words that both have together.

    The alignment follows the longest chain of common shingles that rises in both texts, inside the band that ``least``
    leaves open.  Words between two of them are compared at the offset of either.  The result is 0.0 below ``least``.
    """
    n, m = len(a.words), len(b.words)
    need = least / (1 + least) * (n + m)
    if min(n, m) < max(need, 1):
        return 0.0
    _, left, right = np.intersect1d(a.shingles, b.shingles, assume_unique=True, return_indices=True)
    inside = np.abs(left - right) <= n + m - 2 * need
    order = np.argsort(left[inside])
    left, right = left[inside][order], right[inside][order]
    if not len(left):
        return 0.0
    chain = _longest_rise(right)
    left, shift = left[chain], (right - left)[chain]
    place = np.arange(n)
    last = np.searchsorted(left, place, side="right") - 1
    partner = np.full(n, -1)
    for offset in (shift[np.minimum(last + 1, len(shift) - 1)], shift[np.maximum(last, 0)]):
        at = place + offset
        same = (at >= 0) & (at < m) & (b.words[np.clip(at, 0, m - 1)] == a.words)
        partner[same] = at[same]
    kept = len(np.unique(partner[partner >= 0]))
    similarity = kept / (n + m - kept)
    return similarity if similarity >= least else 0.0


def _read(texts: pa.Array) -> list[Text]:
    out = []
    for _, block in blocks(texts):
        shingles, starts, found = _shingles(block)
        out += [Text(found.hashes[a:b], shingles[c:d]) for a, b, c, d in zip(found.bounds, found.bounds[1:], starts, starts[1:], strict=False)]
    return out


def _compare(one: pa.Array, other: pa.Array) -> pa.Array:
    out = []
    for begin in range(0, len(one), 512):
        left, right = (texts.slice(begin, 512).dictionary_encode() for texts in (one, other))  # texts recur in several pairs
        a, b = _read(left.dictionary), _read(right.dictionary)
        out += [alignment_similarity(a[i], b[j]) for i, j in zip(left.indices.to_pylist(), right.indices.to_pylist(), strict=True)]
    return pa.array(out, pa.float64())


def _summary(texts: pa.Array) -> pa.Array:
    """Per text: its number of words, and for each of some bins whether an odd number of its words falls into it.

    Two texts differ in at least as many words as they have different bits.  Each occurrence of a word has a bin of its
    own, as frequent words would otherwise hide how often they occur.
    """
    sizes, parities = [np.zeros(0, np.int64)], [np.zeros((0, PARITIES), np.uint64)]
    for _, block in blocks(texts):
        found = words(block)
        size = np.diff(found.bounds)
        owner = np.repeat(np.arange(len(size)), size)
        bins = owner * (64 * PARITIES) + (mix(_numbered(found.hashes, owner)) % np.uint64(64 * PARITIES)).astype(np.int64)
        odd = np.bincount(bins, minlength=len(size) * 64 * PARITIES) & 1
        sizes.append(size)
        parities.append(np.packbits(odd.astype(np.uint8)).view(np.uint64).reshape(len(size), PARITIES))
    bits = [row.tobytes() for row in np.concatenate(parities)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes), pa.int64()), pa.array(bits, pa.binary())], names=["n_words", "bits"])


def _shared_buckets(buckets: DataFrame) -> DataFrame:
    """``key, node, size, rank`` for keys of several nodes; central nodes, which share large buckets, have high ranks."""
    sizes = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = checkpointed(buckets.join(sizes, "key"))
    # whole numbers, so that the sum does not depend on the order of rows
    central = shared.groupBy("node").agg(F.sum(F.round(F.log2("size") * 1000).cast("long")).alias("weight"))
    return checkpointed(shared.join(central, "node").select("key", "node", "size", (F.shiftleft("weight", 20) + F.pmod(F.xxhash64("key", "node"), F.lit(1 << 20))).alias("rank")))


def _first_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``first < node`` to compare first: nodes with the smallest and the most central one of their buckets.

    In buckets of up to three nodes these are all pairs.  In larger ones each node only meets the two of those that share
    most buckets with it.
    """
    central = F.when(F.first("size") > 3, F.max_by("node", "rank")).otherwise(F.max("node"))  # of three nodes, two different ones meet the rest
    heads = shared.groupBy("key").agg(F.min("node").alias("smallest"), central.alias("central"))
    met = shared.join(heads.select("key", F.explode(F.array_distinct(F.array("smallest", "central"))).alias("head")), "key").where("node != head")
    met = met.groupBy("node", "head").agg(F.count(F.lit(1)).alias("buckets"), F.min("size").alias("size"))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("buckets"), "head"))
    pairs = met.withColumn("place", place).where("size <= 3 or place <= 2")
    return pairs.select(F.least("head", "node").alias("first"), F.greatest("head", "node").alias("node")).distinct()


def _apart(open_buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """``key, node, class_id, size`` of the buckets whose nodes are in several classes."""
    classed = open_buckets.select("key", "node").join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("class_id"))
    mixed = classed.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("class_id").alias("least"), F.max("class_id").alias("most"))
    return compacted(classed.join(mixed.where("least != most").select("key", "size"), "key"))


def _pairs_apart(apart: DataFrame, summaries: DataFrame, partners: int) -> DataFrame:
    """Pairs ``first < node`` of a bucket that are in different classes and may be similar, and whether there are ``more``.

    Each node outside the largest class of its bucket gets its ``partners`` most similar ones.  Large buckets are dealt into
    blocks, of which every two meet on their own.
    """

    def search(table: pa.Table) -> pa.Table:
        node, group, size = (table[c].to_numpy() for c in ("node", "class_id", "n_words"))
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(-1, PARITIES)
        names, which, members = np.unique(group, return_inverse=True, return_counts=True)
        outside = np.flatnonzero(which != np.argmax(members))
        found = [np.zeros((3, 0), np.int64)]
        for begin in range(0, len(outside), 256):
            one = outside[begin : begin + 256]
            differing = np.zeros((len(one), len(node)), np.int64)
            for i in range(PARITIES):
                differing += np.bitwise_count(bits[one, i][:, None] ^ bits[None, :, i])
            both = size[one][:, None] + size[None, :]
            need = SIMILARITY / (1 + SIMILARITY) * both
            fits = (group[one][:, None] != group[None, :]) & (np.minimum(size[one][:, None], size[None, :]) >= need - 1e-6) & (differing <= both - 2 * need + 1e-6)
            ratio = np.where(fits, differing / np.maximum(both, 1), np.inf)
            best = np.argpartition(ratio, partners, axis=1)[:, :partners] if partners < len(node) else np.broadcast_to(np.arange(len(node)), ratio.shape)
            left, place = np.nonzero(np.take_along_axis(fits, best, axis=1))
            found.append(np.stack([node[one[left]], node[best[left, place]], fits.sum(axis=1)[left] > partners]))
        pairs = np.concatenate(found, axis=1)
        return pa.table({"first": pairs[:2].min(axis=0), "node": pairs[:2].max(axis=0), "more": pairs[2] > 0})

    blocks_of = F.ceil(F.col("size") / BLOCK)
    dealt = apart.withColumn("blocks", blocks_of).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("blocks = 1 or block != other")
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = dealt.join(summaries, "node").select("key", "low", "high", "node", "class_id", "n_words", "bits").groupBy("key", "low", "high")
    return found.applyInArrow(search, "first long, node long, more boolean").groupBy("first", "node").agg(F.max("more").alias("more"))


def _grouped(links: DataFrame) -> DataFrame:
    """``node, component`` of all linked nodes."""
    # a text linked to several others ties these to the smallest; in a large group most such ties are the same
    smallest = links.groupBy("dst").agg(F.min("src").alias("least"))
    tied = links.join(smallest, "dst").select(F.col("least").alias("src"), F.explode(F.array("src", "dst")).alias("dst"))
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
    return connected_components(links.sparkSession, ends, tied.where("src != dst").distinct()).select("node", "component")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct id with the class of its document: ``doc_id, class_id, class_size``.

    Two texts are linked if their similarity (see :func:`alignment_similarity`) is at least 0.8, or if they have
    the same words in the same order (case and punctuation don't matter); classes are the groups connected by
    links, named by their smallest id.  Null texts count as empty, and empty texts are copies of each other; texts under five words are only linked to their copies.
    Of several rows with one id the smallest text counts; rows with a null id are left out.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = texts.select("doc_id", F.arrow_udf(_sketch, "struct<whole: long, sketches: array<long>>")("text").alias("s"))
    sketches = checkpointed(found.groupBy("doc_id").agg(F.min("s").alias("s")).select("doc_id", "s.*"))
    copies = checkpointed(sketches.groupBy("whole", "sketches").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n")))

    after = [F.element_at("sketches", (i + 1) % SKETCHES + 1) for i in range(SKETCHES)]
    own = [F.element_at("sketches", i + 1) for i in range(SKETCHES)]
    keys = F.array(*own, *(F.xxhash64(a, b) for a, b in zip(own, after, strict=True)))
    buckets = copies.select("node", F.explode(keys).alias("key"))
    shared = _shared_buckets(buckets)

    ids = sized_broadcast(shared.select(F.col("node").alias("doc_id")).distinct())
    candidates = checkpointed(texts.join(ids, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")))

    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.join(candidates.select(F.col("doc_id").alias("node"), "text"), "node").join(
            candidates.select(F.col("doc_id").alias("first"), F.col("text").alias("first_text")), "first"
        )
        similarity = F.arrow_udf(_compare, "double")("first_text", "text")
        linked = both.select(F.col("first").alias("src"), F.col("node").alias("dst"), similarity.alias("similarity")).where("similarity > 0")
        return compacted(linked.select("src", "dst"))

    tried = compacted(_first_pairs(shared))
    links = compared(tried)
    groups = compacted(_grouped(links))
    # in buckets of up to three nodes all pairs have met
    apart = _apart(shared.where("size > 3"), groups)
    open_nodes = apart.select(F.col("node").alias("doc_id")).distinct()
    summary = F.arrow_udf(_summary, "struct<n_words: long, bits: binary>")("text")
    summaries = checkpointed(candidates.join(open_nodes, "doc_id").select(F.col("doc_id").alias("node"), summary.alias("s")).select("node", "s.*"))
    partners, more = 1, True
    while more:
        pairs = compacted(_pairs_apart(apart, summaries, partners))
        more = pairs.agg(F.max("more")).first()[0]
        untried = compacted(pairs.select("first", "node").join(tried, ["first", "node"], "left_anti"))
        latest = compared(untried)
        if not latest.isEmpty():
            links = links.unionByName(latest)
            groups = compacted(_grouped(links))
            apart = _apart(apart, groups)
        tried = tried.unionByName(untried)
        partners *= MORE_PARTNERS
    named = checkpointed(copies.join(groups, "node", "left").select("whole", "sketches", "n", F.coalesce("component", "node").alias("class_id")))
    sizes = named.groupBy("class_id").agg(F.sum("n").alias("class_size"))
    return sketches.join(named.join(sizes, "class_id"), ["whole", "sketches"]).select("doc_id", "class_id", "class_size")
