"""How the wording of each source differs from that of other sources, and which terms it uses more than its language.

Texts are factored into chunks, the runs between white space.  Each task counts the chunks of its documents; the counts
of every different chunk then meet, so that it is taken apart into terms once for the whole corpus, and the terms take
over its counts.

A term only counts if it stands in at least three documents.  For that, a set of documents is described by its size up
to three, its first and its last document, which stays exact however often sets are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.words import blocks
from tarmac.operators.relational import checkpointed, sized_broadcast

#: Documents of a language that a term must stand in.
LEAST_DOCUMENTS = 3
#: Terms reported for each source.
TOP_TERMS = 200

_GROUP = ["lang", "source"]
_SET = ["n", "documents", "first", "last"]
_SET_DDL = "n long, documents long, first long, last long"
#: Characters that no term has; terms are runs of letters A-Z and of characters beyond ASCII.
_OUTSIDE = "".join(chr(i) for i in range(128) if not chr(i).isalpha())
_BLOCK_BYTES = 1 << 20
_HELD_ROWS = 1 << 19
_PAIRS = 1 << 21


def _codes(columns: list[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """A number for each row, equal for rows with equal values in all ``columns``."""
    code = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        encoded = column.dictionary_encode()
        code = code * max(1, len(encoded.dictionary)) + encoded.indices.to_numpy()
    return code


def _merged(parts: list[pa.Table], keys: list[str]) -> pa.Table:
    """All ``parts`` with one row for equal ``keys``: occurrences summed up, sets of documents united."""
    table = pa.concat_tables([p.select([*keys, *_SET]) for p in parts])
    if not len(table):
        return table
    code = _codes([table[k] for k in keys])
    order = np.argsort(code, kind="stable")
    starts = np.flatnonzero(np.diff(code[order], prepend=code[order[0]] - 1))
    n, size, first, last = (table[c].to_numpy()[order] for c in _SET)
    low, high = np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)
    lengths = np.diff(np.append(starts, len(order)))
    least, most = np.repeat(low, lengths), np.repeat(high, lengths)
    between = ((first > least) & (first < most)) | ((last > least) & (last < most))
    many = np.maximum.reduceat(np.where(between, 3, size), starts)
    values = [np.add.reduceat(n, starts), np.where(many > 2, 3, 1 + (low != high)), low, high]
    kept = table.select(keys).take(pa.array(order[starts]))
    return pa.table([*kept.columns, *map(pa.array, values)], names=[*keys, *_SET])


def _in_bounded_parts(parts: Iterator[pa.Table], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """All ``parts`` merged as far as a bounded number of rows allows."""
    held: list[pa.Table] = []
    for part in parts:
        held.append(part)
        if sum(map(len, held)) > _HELD_ROWS:
            held = [_merged(held, keys)]
            if len(held[0]) > _HELD_ROWS // 2:
                yield from held.pop().to_batches(10_000)
    if held:
        yield from _merged(held, keys).to_batches(10_000)


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of the documents of each group, in small letters and without outer characters that no term has."""

    def parts() -> Iterator[pa.Table]:
        for batch in batches:
            for at, texts in blocks(batch.column("text"), _BLOCK_BYTES):
                lists = pc.ascii_split_whitespace(texts)
                every = pc.list_flatten(lists).dictionary_encode()
                small = pc.ascii_trim(pc.ascii_lower(every.dictionary), _OUTSIDE)
                row = pc.list_parent_indices(lists)
                own = batch.slice(at, len(texts))
                document, one = own.column("document").take(row), pa.array(np.ones(len(row), np.int64))
                found = pa.table([*(own.column(c).take(row) for c in _GROUP), small.take(every.indices), one, one, document, document], names=[*_GROUP, "chunk", *_SET])
                yield _merged([found.filter(pc.field("chunk") != "")], [*_GROUP, "chunk"])

    return _in_bounded_parts(parts(), [*_GROUP, "chunk"])


def _take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms with the counts of their chunks; rows come sorted by chunk."""

    def parts() -> Iterator[pa.Table]:
        last = pa.array([], pa.string()), pa.array([], pa.list_(pa.string()))
        for batch in batches:
            chunks = batch.column("chunk").dictionary_encode()
            fresh = chunks.dictionary.slice(int(len(last[0]) > 0 and last[0][0] == chunks.dictionary[0]))
            known = pa.concat_arrays([last[1].slice(0, len(chunks.dictionary) - len(fresh)), pc.split_pattern_regex(fresh, r"[\x00-\x40\x5B-\x60\x7B-\x7F]+")])
            last = chunks.dictionary.slice(len(chunks.dictionary) - 1), known.slice(len(known) - 1)
            terms = known.take(chunks.indices)
            rows = batch.select([*_GROUP, *_SET]).take(pc.list_parent_indices(terms))
            yield pa.table([pc.list_flatten(terms), *rows.columns], names=["term", *_GROUP, *_SET])

    return _in_bounded_parts(parts(), [*_GROUP, "term"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each term of a language that enough documents have, with its occurrences by source; rows come sorted by both."""

    def finished(rows: pa.Table) -> pa.RecordBatch:
        rows = _merged([rows], ["lang", "term", "source"])
        whole = _merged([rows], ["lang", "term"])
        code = _codes([rows["lang"], rows["term"]])
        order = np.argsort(code, kind="stable")
        sizes = np.diff(np.append(np.flatnonzero(np.diff(code[order], prepend=-1)), len(order)))
        inside = rows.take(pa.array(order))
        users = pa.StructArray.from_arrays([inside[c].combine_chunks() for c in ("source", "n")], names=["source", "n"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), users)
        found = pa.table([whole["lang"], whole["term"], whole["n"], lists], names=["lang", "term", "in_lang", "users"])
        return found.filter(pc.greater_equal(whole["documents"], LEAST_DOCUMENTS)).combine_chunks()

    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.table(batch).select(["lang", "term", "source", *_SET]))
        if sum(map(len, held)) > _HELD_ROWS // 8:
            rows = pa.concat_tables(held)
            open_term = pc.and_(pc.equal(rows["term"], rows["term"][-1]), pc.equal(rows["lang"], rows["lang"][-1]))
            held = [_merged([rows.filter(open_term)], ["lang", "term", "source"])]
            if len(closed := rows.filter(pc.invert(open_term))):
                yield from finished(closed).to_batches(10_000)
    if held:
        yield from finished(pa.concat_tables(held)).to_batches(10_000)


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, term, in_lang, users`` of every term that enough documents of a language have.

    ``docs`` has ``lang, source, text`` without nulls.  ``in_lang`` are all occurrences in the language, ``users`` those
    in each source that has the term.
    """
    rows = docs.select(*_GROUP, "text", F.monotonically_increasing_id().alias("document"))
    chunks = rows.mapInArrow(_count_chunks, f"lang string, source string, chunk string, {_SET_DDL}")
    terms = chunks.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_take_apart, f"lang string, source string, term string, {_SET_DDL}")
    return terms.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(_gather, "lang string, term string, in_lang long, users array<struct<source: string, n: long>>")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, from 1 on, by whole numbers of any size."""
    wide = lambda c: c.cast("decimal(19,0)")
    scaled = (F.lit(1_000_000_000).cast("decimal(10,0)") * wide(n + 1)).cast("decimal(38,0)")
    return F.call_function("div", scaled, F.nullif(wide(total + terms), F.lit(0).cast("decimal(19,0)"))) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share add to the distances in which both are taken not to have them."""
    names = ["lang", "source", "item", "value"]
    held: list[pa.Table] = []

    def merged(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by(names[:3], use_threads=False).aggregate([("value", "sum")]).select([*names[:3], "value_sum"]).rename_columns(names)

    for batch in batches:
        users = batch.column("users")
        flat, size = users.flatten(), np.diff(users.offsets.to_numpy())
        groups = pa.StructArray.from_arrays([batch.column("lang").take(pc.list_parent_indices(users)), flat.field("source")], names=_GROUP)
        label = pc.binary_join_element_wise(groups.field("lang"), groups.field("source"), "\x00").dictionary_encode()
        code, number = label.indices.to_numpy().astype(np.int64), len(label.dictionary)
        first = groups.take(pa.array(np.unique(code, return_index=True)[1]))
        p, zero = (flat.field(c).to_numpy() for c in ("p", "zero"))
        # every use of a term is paired with all uses of the term, a bounded number of pairs at a time
        begins, partners = np.repeat(np.cumsum(size) - size, size), np.repeat(size, size)
        ends = np.cumsum(partners)
        at = 0
        while at < len(p):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _PAIRS, side="right")))
            n = partners[at:to]
            a = np.repeat(np.arange(at, to), n)
            b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begins[at:to], n)
            a, b = a[a != b], b[a != b]
            far = lambda x, y: (x - y) ** 2 // y
            value = far(p[a], p[b]) - far(p[a], zero[b]) - far(zero[a], p[b]) + far(zero[a], zero[b])
            key = code[a] * number + code[b]
            order = np.argsort(key, kind="stable")
            starts = np.flatnonzero(np.diff(key[order], prepend=-1))
            if len(starts):
                pair = key[order][starts]
                one, other = (first.take(pa.array(x)) for x in (pair // number, pair % number))
                held.append(pa.table([one.field("lang"), one.field("source"), other.field("source"), pa.array(np.add.reduceat(value[order], starts))], names=names))
            at = to
        if sum(map(len, held)) > _HELD_ROWS:
            held = [merged(held)]
            if len(held[0]) > _HELD_ROWS // 2:
                yield from held.pop().to_batches()
    if held:
        yield from merged(held).to_batches()


def _pair_distances(groups: DataFrame, uses: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language.

    Terms that neither or only one of the two has are summed up by their share, so only shared terms are compared one
    by one.
    """
    one = groups.select("lang", "source", "zero", "terms")
    other = sized_broadcast(groups.select(F.col("lang").alias("_lang"), F.col("source").alias("item"), F.col("zero").alias("item_zero")))
    beside = (F.col("lang") == F.col("_lang")) & (F.col("source") != F.col("item"))
    base = _distance(F.col("zero"), F.col("item_zero"))
    pairs = one.join(other, beside).select("lang", "source", "item", F.coalesce(base * F.col("terms"), F.lit(0)).cast("long").alias("value"))

    by_share = uses.groupBy("lang", "source", "zero", "p").agg(F.count(F.lit(1)).alias("uses")).join(other, beside)
    back = _distance(F.col("item_zero"), F.col("zero"))
    alone = by_share.select("lang", F.inline(F.array(
        F.struct(F.col("source"), F.col("item"), (F.col("uses") * (_distance(F.col("p"), F.col("item_zero")) - base)).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), (F.col("uses") * (_distance(F.col("item_zero"), F.col("p")) - back)).alias("value")),
    )))
    users = uses.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "zero")).alias("users"))  # at most one for each source
    common = users.where(F.size("users") > 1).select("lang", "users").mapInArrow(_common_terms, "lang string, source string, item string, value long")
    return pairs.unionByName(alone).unionByName(common).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    ``docs`` has ``text, lang, source``; nulls count as empty text.  Returns ``lang, source, part, item, value, rank``.
    With the part ``pair``, the item is another source of the language and the value its chi-squared distance over all
    terms that stand in at least three documents of the language.  With the part ``term``, the item is a term that the
    source has more often than its language, and the value what it adds to the distance from the language; only the
    first ``top_terms`` are listed.  Ranks go by falling value, then by item.  Every row of ``docs`` is a document of
    its own; a source without terms still has its distances; an empty table gives no rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = stored(term_counts(texts))

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = kept.select("lang", F.inline("users")).groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = texts.select(*_GROUP).distinct().join(totals, _GROUP, "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    groups = checkpointed(groups.withColumn("zero", _share(F.lit(0), F.col("total"), F.col("terms"))))

    shares = kept.select("lang", "term", "in_lang", F.inline("users")).join(sized_broadcast(groups), _GROUP)
    uses = shares.select(*_GROUP, "term", "zero", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"))

    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")))
    pairs = ranked(_pair_distances(groups, uses)).withColumn("part", F.lit("pair"))
    terms = uses.where("p > q").select(*_GROUP, F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    terms = ranked(terms).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select(*_GROUP, "part", "item", "value", "rank")
