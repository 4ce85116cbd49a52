"""Language of whole texts, by interpolated Kneser-Ney character models.

Each language has a model that predicts a letter from the four before it.  A text belongs to the language whose model
needs fewest bits per character for it.  Case doesn't matter, and any run of other characters counts as one space.

The models are learnt from a bounded, fixed pseudo-random part of the labelled texts.  All languages share sorted arrays
of sequence hashes, in which a sequence is looked up once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import blocks, utf8
from tarmac.operators.relational import sized_broadcast

#: Characters that are learnt from at most, shared out equally between the languages.
SAMPLE_CHARACTERS = 8_000_000
#: Longer texts are not learnt from, so that none of them takes up a language's part.
LONGEST_EXAMPLE = 100_000
#: Part of the sample that confidence and rejection are calibrated on.
CALIBRATION = 0.1
#: Texts are rejected if they need more bits than usual by over so many standard deviations.
DEVIATIONS = 3.0
#: Language of texts without letters.
UNKNOWN = "und"

_ORDER = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLOCK_BYTES = 1 << 20
#: Values of frequent sequences that are worked out in advance.
_READY_VALUES = 1 << 23
_HASHES = [f"h{k}" for k in range(1, _ORDER + 1)]
_FOUND = "struct<lang: string, score: double, bits: double, accepted: boolean>"


@cache
def _small_letters() -> np.ndarray:
    """Small letter of every character that is a letter, and 0 for all others."""
    letters = ((chr(i).isalpha(), chr(i).lower()) for i in range(0x110000))
    return np.array([ord(small[0]) if alpha else 0 for alpha, small in letters], np.uint32)


def _sequences(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the one to five characters that end at each character of a block, and how many characters each text has."""
    data, bounds = utf8(texts)
    letters = _small_letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    ends = np.append(0, np.cumsum((data & 0xC0) != 0x80))[bounds]  # bytes that begin a character
    before = np.append(np.uint32(0), letters[:-1]) if len(letters) else letters
    starts = ends[:-1][ends[:-1] < len(letters)]
    before[starts] = 0
    kept = np.flatnonzero((letters != 0) | (before != 0))
    sizes = np.diff(np.searchsorted(kept, ends))
    # every text begins after four spaces
    place = np.arange(len(kept)) + (_ORDER - 1) * (np.repeat(np.arange(len(sizes)), sizes) + 1)
    symbols = np.ones(len(kept) + (_ORDER - 1) * len(sizes) + 1, np.uint64)
    symbols[place] = letters[kept].astype(np.uint64) + np.uint64(1)
    hashes, now = [symbols[place]], symbols
    for _ in range(_ORDER - 1):
        now = symbols + _BASE * np.append(np.uint64(0), now[:-1])
        hashes.append(now[place])
    return hashes, sizes


def _context(hashes: list[np.ndarray], k: int) -> np.ndarray:
    """Hash of the characters before the last one of each sequence of ``k``."""
    return (hashes[k - 1] - hashes[0]) * _INVERSE if k > 1 else np.zeros(len(hashes[0]), np.uint64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in blocks(batch.column("text"), _BLOCK_BYTES):
            hashes, sizes = _sequences(texts)
            lang = batch.column("lang").slice(at, len(texts)).dictionary_encode()
            owner = np.repeat(lang.indices.to_numpy(), sizes)
            order = np.lexsort((hashes[-1], owner))
            key, own = hashes[-1][order], owner[order]
            first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1]))[: len(key)])
            columns = [pa.array(h[order[first]].view(np.int64)) for h in hashes]
            number = np.diff(np.append(first, len(key)))
            yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(own[first])), *columns, pa.array(number)], names=["lang", *_HASHES, "n"])


class _Counts:
    """Counts by sequence and language; only those over zero take room."""

    def __init__(self, keys: np.ndarray, lang: np.ndarray, values: np.ndarray, languages: int):
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts = np.unique(keys[order], return_index=True)
        self.starts = np.append(self.starts, len(keys))
        self.lang, self.values, self.languages = lang[order], values[order].astype(np.float32), languages

    def of(self, keys: np.ndarray) -> np.ndarray:
        """A row for each key, a column for each language."""
        out = np.zeros((len(keys), self.languages), np.float32)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = np.flatnonzero(self.keys[at] == keys)
        begin, n = self.starts[at[known]], self.starts[at[known] + 1] - self.starts[at[known]]
        entries = np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)
        out[np.repeat(known, n), self.lang[entries]] = self.values[entries]
        return out


class CharacterModels:
    """Kneser-Ney models of all languages, from the distinct five-character sequences of each and their numbers."""

    def __init__(self, lang: np.ndarray, hashes: list[np.ndarray], n: np.ndarray, languages: list[str]):
        self.languages = languages
        self.levels = []
        letters = len(np.unique(hashes[0])) + 1
        self.uniform = 1.0 / letters
        every, frequency, counts = hashes, n, n
        for k in range(_ORDER, 0, -1):
            # the longest sequences count as often as they occur, shorter ones by what may stand before them
            context = _context(hashes, k)
            ones, twos = (np.bincount(lang[counts == c], minlength=len(languages)) for c in (1, 2))
            discount = np.clip(ones / np.maximum(ones + 2 * twos, 1), 0.1, 0.9).astype(np.float32)
            pair = np.lexsort((context, lang))
            first = np.flatnonzero(np.append(True, (np.diff(context[pair]) != 0) | (np.diff(lang[pair]) != 0))[: len(pair)])
            total, kinds = np.add.reduceat(counts[pair], first), np.diff(np.append(first, len(pair)))
            place = pair[first]
            self.levels.append((discount, _Counts(hashes[k - 1], lang, counts, len(languages)), *(_Counts(context[place], lang[place], v, len(languages)) for v in (total, kinds))))
            if k > 1:
                shorter = np.lexsort((hashes[k - 2], lang))
                key, own = hashes[k - 2][shorter], lang[shorter]
                first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1])))
                counts = np.diff(np.append(first, len(key)))
                hashes, lang = [h[shorter[first]] for h in hashes[: k - 1]], own[first]
        self.levels.reverse()
        frequent = np.argsort(-frequency, kind="stable")[: _READY_VALUES // len(languages)]
        self.ready, at = np.unique(every[-1][frequent], return_index=True)
        self.ready_bits = self._bits([h[frequent[at]] for h in every])

    def _bits(self, hashes: list[np.ndarray]) -> np.ndarray:
        p = np.full((len(hashes[0]), len(self.languages)), self.uniform, np.float32)
        for k, (discount, counts, totals, kinds) in enumerate(self.levels, 1):
            context = _context(hashes, k)
            total = totals.of(context)
            mixed = (np.maximum(counts.of(hashes[k - 1]) - discount, 0) + discount * kinds.of(context) * p) / np.maximum(total, 1)
            p = np.where(total > 0, mixed, p)
        return -np.log2(p)

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text of a block in each language, and its number of characters."""
        hashes, sizes = _sequences(texts)
        if not len(hashes[0]):
            return np.zeros((len(sizes), len(self.languages))), sizes
        keys, example, place = np.unique(hashes[-1], return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.ready, keys), len(self.ready) - 1)
        values = self.ready_bits[at]
        fresh = np.flatnonzero(self.ready[at] != keys)
        values[fresh] = self._bits([h[example[fresh]] for h in hashes])
        starts = np.cumsum(sizes) - sizes
        out = np.zeros((len(sizes), len(self.languages)))
        full = np.flatnonzero(sizes)
        for i in range(len(self.languages)):
            out[full, i] = np.add.reduceat(values[:, i].astype(float)[place], starts[full]) / sizes[full]
        return out, sizes


class Identifier(NamedTuple):
    """Models with the sharpness of their confidence and the most bits per character that each language may need.

    Short texts vary more, see :func:`_usual_bits`.
    """

    models: CharacterModels | None
    sharpness: float
    limits: np.ndarray


def _chances(bits: np.ndarray, sharpness: float) -> np.ndarray:
    weights = np.exp(-sharpness * (bits - bits.min(axis=1, keepdims=True)))
    return weights / weights.sum(axis=1, keepdims=True)


def _usual_bits(bits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``bits`` less two standard deviations of the mean of ``sizes`` characters, which vary by about two bits each."""
    return bits - 4 / np.sqrt(np.maximum(sizes, 1))


def _calibrated(models: CharacterModels, labelled: DataFrame) -> Identifier:
    """Fit the confidence to texts that the models have not learnt from."""

    def measure(texts: pa.Array) -> pa.Array:
        parts = [np.column_stack(models.bits(block)) for _, block in blocks(texts, _BLOCK_BYTES)]
        return pa.array([row.tolist() for part in parts for row in part], pa.list_(pa.float64()))

    found = labelled.select("lang", F.arrow_udf(measure, "array<double>")("text").alias("bits")).toArrow()  # part of the sample
    limits = np.full(len(models.languages), np.inf)
    if not len(found):
        return Identifier(models, 1.0, limits)
    measured = np.array(found["bits"].to_pylist())
    bits, sizes = measured[:, :-1], measured[:, -1]
    real = np.array([models.languages.index(x) for x in found["lang"].to_pylist()])
    loss = lambda s: -np.log(np.maximum(_chances(bits, s)[np.arange(len(real)), real], 1e-9)).mean()
    usual = _usual_bits(bits[np.arange(len(real)), real], sizes)
    mean = np.array([usual[real == i].mean() if np.any(real == i) else np.inf for i in range(len(limits))])
    limits = mean + DEVIATIONS * np.std(usual - mean[real])
    return Identifier(models, min(np.geomspace(0.25, 64, 33), key=loss), limits)


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_characters: int = SAMPLE_CHARACTERS) -> Identifier:
    """Models of all languages in ``lang_col``; rows without text or language are left out.

    About ``sample_characters`` are learnt from at most, chosen by a hash of the document's id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    texts = texts.where(F.col("lang").isNotNull() & F.length("text").between(1, LONGEST_EXAMPLE))
    sizes = texts.groupBy("lang").agg(F.sum(F.length("text")).alias("characters"))
    languages = sorted(r["lang"] for r in sizes.select("lang").collect())  # a row per language
    share = sample_characters / max(1, len(languages)) / F.col("characters")
    draw = lambda purpose: F.pmod(F.xxhash64("id", F.lit(purpose)), F.lit(1_000_000)) / 1_000_000
    sample = texts.join(sized_broadcast(sizes), "lang").where(draw("sample") < share)
    counted = sample.where(draw("calibration") >= CALIBRATION).select("lang", "text").mapInArrow(_count, "lang string, " + ", ".join(f"{h} long" for h in _HASHES) + ", n long")
    rows = counted.groupBy("lang", *_HASHES).agg(F.sum("n").alias("n")).toArrow()  # at most a row per character of the sample
    known = sorted(set(rows["lang"].unique().to_pylist()))
    if not known:
        return Identifier(None, 1.0, np.zeros(0))
    lang = pc.index_in(rows["lang"], pa.array(known, pa.string())).to_numpy().astype(np.int64)
    models = CharacterModels(lang, [rows[h].to_numpy().view(np.uint64) for h in _HASHES], rows["n"].to_numpy(), known)
    return _calibrated(models, sample.where((draw("calibration") < CALIBRATION) & F.col("lang").isin(known)))


def identify(docs: DataFrame, identifier: Identifier, text: str | Column = "text") -> Column:
    """Language of each text of ``docs`` as a struct ``lang, score, bits, accepted``.

    ``score`` is the confidence from 0 to 1, ``bits`` the cross-entropy per character, and ``accepted`` is false for texts
    that the language's model finds stranger than nearly all of its own, such as other languages.  Texts that are null
    or have no letters are ``und`` with a score of 0, and so is everything if no language was learnt.  Ties go to the
    language that comes first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(identifier)

    def find(texts: pa.Array) -> pa.Array:
        models, sharpness, limits = shared.value
        parts = []
        for _, block in blocks(texts, _BLOCK_BYTES):
            if models is None:
                best, bits, sizes = np.zeros(len(block), int), np.zeros((len(block), 1)), np.zeros(len(block), int)
            else:
                bits, sizes = models.bits(block)
                best = bits.argmin(axis=1)
            some = sizes > 0
            least = bits[np.arange(len(best)), best]
            chance = np.where(some, _chances(bits, sharpness).max(axis=1), 0.0)
            names = pa.array([*(models.languages if models else []), UNKNOWN])
            lang = names.take(pa.array(np.where(some, best, len(names) - 1)))
            accepted = some & (_usual_bits(least, sizes) <= limits[best]) if models else some
            parts.append(pa.StructArray.from_arrays([lang, pa.array(chance), pa.array(least), pa.array(accepted)], names=["lang", "score", "bits", "accepted"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64()), ("bits", pa.float64()), ("accepted", pa.bool_())]))

    return F.arrow_udf(find, _FOUND)(F.col(text).cast("string") if isinstance(text, str) else text)
