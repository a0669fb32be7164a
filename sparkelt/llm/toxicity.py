"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts: one of toxic and one of ordinary text. A
window of text that compresses better with the toxic dictionary than with the ordinary one is
evidence of toxicity; how many bytes it must save is calibrated on the labelled texts.

Texts are compressed whole, as one 8-byte code for every five letters of a word, so a dictionary match is
never an accidental run of letters, and inflected forms of a word share the code of their stem.
Punctuation parts words, and so does every character of a script without spaces, which is read with the
next one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.common import stored
from sparkelt.llm.words import WordBatch, hash_words, mix, slices

_TRAIL = mix(np.arange(7, 9, dtype=np.uint64)).tobytes()
_THRESHOLDS = range(1, 16)
_UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
_PAIRS = re.compile(f"({_UNSPACED})(?=({_UNSPACED}))")
_MARKS = re.compile("[!-/:-@\\[-`{-~\u00a1-\u00bf\u2010-\u205e\u3000-\u303f\uff01-\uff0f]+")


def _codes(texts: list[str | None], letters: int) -> WordBatch:
    """The codes of every text's words, in parts of so many bytes."""
    plain = [_PAIRS.sub(r"\1\2 ", _MARKS.sub(" ", text or "")) if text and not text.isascii() else _MARKS.sub(" ", text or "")
             for text in texts]
    return hash_words(plain, cut=letters)


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, the text that starts every window, and the calibrated threshold."""

    toxic: bytes
    ordinary: bytes
    lead: bytes
    threshold: int = 3
    window: int = 16
    letters: int = 5

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            12, source_size=8 * self.window + 80, dict_size=len(content), write_content_size=False,
            write_checksum=False, write_dict_id=False)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def savings(self, batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """For each text, the most bytes that the toxic dictionary saves in one window, and the
        number of windows where it saves at least the threshold."""
        toxic, ordinary = self._compressor(self.toxic), self._compressor(self.ordinary)
        step = 8 * self.window
        for texts in batches:
            values, most, windows = texts.tolist(), [], []
            for start, end in slices(values):
                words = _codes(values[start:end], self.letters)
                codes, bounds = words.hashes.tobytes(), (words.bounds * 8).tolist()
                for first, last in zip(bounds[:-1], bounds[1:]):
                    best = hits = 0
                    for at in range(first, last, step):
                        window = self.lead + codes[at:min(at + step, last)] + _TRAIL
                        saved = len(ordinary.compress(window)) - len(toxic.compress(window))
                        best, hits = max(best, saved), hits + (saved >= self.threshold)
                    most.append(best)
                    windows.append(hits)
            yield pd.DataFrame({"saved": most, "windows": windows})

    def evidence(self, text: Column) -> Column:
        return F.pandas_udf(self.savings, "saved int, windows int")(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for each text, at least 0.5 where some window passes the threshold, and
    rising with the bytes saved and the number of such windows. Null and empty texts score lowest."""
    found = model.evidence(text)
    weight = found["saved"] - F.lit(model.threshold - 0.5) + F.log1p(found["windows"])
    return 1 / (1 + F.exp(-weight))


def _contexts(letters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, toxic = batch["text"].tolist(), batch["toxic"].to_numpy()
            for start, end in slices(texts):
                words = _codes(texts[start:end], letters)
                before = np.append(np.uint64(0), words.hashes)[:-1]
                before[words.bounds[:-1][words.counts > 0]] = 0
                pairs = pd.DataFrame({"code": words.hashes.view(np.int64), "before": before.view(np.int64),
                                      "toxic": np.repeat(toxic[start:end], words.counts)})
                yield pairs.drop_duplicates()
    return run


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 8000, least: int = 6,
                   ratio: float = 10.0, ordinary_words: int = 4096) -> ToxicityModel:
    """Fit the dictionaries on three quarters of at most ``per_class`` labelled texts of each class, and the
    threshold on the last quarter.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). A word belongs to the toxic dictionary if it
    stands after at least ``least`` different words in toxic texts and ``ratio`` times as often
    there as in ordinary text. Counting different words before it instead of occurrences keeps copies of
    one text, and the ends of long words, from passing for evidence. Without toxic labels nothing scores 0.5 or more.
    """
    spark = docs.sparkSession
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    shuffled = F.xxhash64("doc_id", F.lit("sample"))
    sample = known.where("toxic = 1").orderBy(shuffled, "doc_id").limit(per_class).unionByName(
        known.where("toxic = 0").orderBy(shuffled, "doc_id").limit(per_class))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) == 0).alias("last"))
    pairs = stored(rows.where("not last").select("text", "toxic").mapInPandas(
        _contexts(ToxicityModel.letters), "code long, before long, toxic int").distinct(), "toxicity")
    counts = pairs.groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    totals = pairs.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    all_toxic, all_ordinary = (totals[0] or 0) + 1, (totals[1] or 0) + 1
    share = (F.col("toxic") / all_toxic) / ((F.col("ordinary") + 1) / all_ordinary)
    telling = counts.where((F.col("toxic") >= least) & (share >= ratio)).orderBy(F.desc("toxic"), "code")
    toxic = [row["code"] for row in telling.limit(ordinary_words // 4).collect()]
    common = [row["code"] for row in counts.orderBy(F.desc("ordinary"), "code").limit(ordinary_words).collect()]

    usual = np.array([code for code in common if code not in set(toxic)], dtype=np.int64)
    lead, body, rest = usual[:8].tobytes(), usual[8:ordinary_words // 2][::-1].tobytes(), usual[ordinary_words // 2:]
    marks = np.array(toxic, dtype=np.int64)
    filler = mix(np.arange(len(marks), dtype=np.uint64) + np.uint64(99)).view(np.int64)
    filler[:len(rest)] = rest[:len(filler)]
    model = ToxicityModel(marks.tobytes() + body + lead, filler.tobytes() + body + lead, lead)
    if not len(marks):
        return ToxicityModel(model.ordinary, model.ordinary, lead, 1 << 20)

    seen = (rows.where("last").select("toxic", model.evidence(F.col("text"))["saved"].alias("saved"))
            .groupBy("saved").agg(F.avg("toxic").alias("share"), F.count("*").alias("n")).collect())
    best = max(_THRESHOLDS, key=lambda least_saved: (
        sum(r["n"] * (r["share"] if r["saved"] >= least_saved else 1 - r["share"]) for r in seen),
        -abs(least_saved - 3)))
    return ToxicityModel(model.toxic, model.ordinary, lead, best)
