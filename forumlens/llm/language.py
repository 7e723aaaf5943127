"""Language identification by compressed size.

Each language is a raw-content dictionary: words of that language as its
documents write them.  A text is encoded with every dictionary and belongs to
the language whose dictionary makes it smallest.  Where no dictionary wins
clearly, the text is rejected.

Only letters count: digits, punctuation, markup and case say little about the
language.  A long text is encoded in short pieces, so that the dictionary, not
the text's own beginning, explains each of them.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 1024          # passages in a dictionary: the bound on what the driver collects,
SAMPLE_LETTERS = 400    # with this many characters each, per language
PIECE_BYTES = 1500      # encoded at a time
SHORT_BYTES = 300       # texts up to here are encoded with the most thorough search
NARROW_MARGIN = 0.001   # a smaller relative saving over the runner-up decides nothing
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")


class LanguageModel(NamedTuple):
    """Languages, most frequent first, and the dictionary of each."""

    languages: list[str]
    dictionaries: list[bytes]


def letters_of(text: str) -> bytes:
    return " ".join(_WORD.findall(text.lower())).encode("utf-8", "replace")


def _draw_limit(count: int) -> int:
    """The 64-bit hash below which about 4 x ``SAMPLES`` of ``count`` rows fall."""
    return min(2**63 - 1, -2**63 + 2**64 * 4 * SAMPLES // max(count, 1))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from ``labelled`` (doc_id, text, lang).

    Per language it takes ``SAMPLES`` passages, each from a different document
    chosen by the hash of its id, at a place that the hash chooses too.  Rows
    without a text or language teach nothing.
    """
    known = labelled.where("text is not null and lang is not null")
    frequency = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not frequency:
        return LanguageModel([], [])
    draw = F.xxhash64(F.col("doc_id"), F.lit("sample"))
    start = F.pmod(draw, F.greatest(F.length("text") - SAMPLE_LETTERS, F.lit(1))) + 1
    # The lowest draws are wanted, so only those below a mark that four times
    # as many should pass are ranked, however many texts a language has.
    highest = F.create_map(*[F.lit(x) for lang, count in frequency.items()
                             for x in (lang, _draw_limit(count))])
    drawn = known.where(draw <= highest[F.col("lang")]).select(
        "lang", draw.alias("draw"),
        F.substr("text", start.cast("int"), F.lit(SAMPLE_LETTERS)).alias("passage"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))
    samples = drawn.withColumn("n", first).where(F.col("n") <= SAMPLES).toPandas()
    passages = {lang: letters_of(" ".join(part.sort_values("n")["passage"]))
                for lang, part in samples.groupby("lang")}
    languages = sorted((lang for lang, words in passages.items() if words),
                       key=lambda lang: (-frequency[lang], lang))
    return LanguageModel(languages, [passages[lang] for lang in languages])


class _Encoder:
    """One dictionary, prepared for ordinary and for short texts."""

    def __init__(self, words: bytes) -> None:
        self._long = self._prepare(words, 5, source_size=PIECE_BYTES)
        self._short = self._prepare(words, 19, source_size=SHORT_BYTES, min_match=3)

    @staticmethod
    def _prepare(words: bytes, level: int, **settings: int) -> zstandard.ZstdCompressor:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            level, write_content_size=0, write_checksum=0, write_dict_id=0,
            dict_size=len(words), **settings)
        content = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)

    def size(self, text: bytes) -> int:
        if len(text) <= SHORT_BYTES:
            return len(self._short.compress(text))
        return sum(len(self._long.compress(text[i:i + PIECE_BYTES]))
                   for i in range(0, len(text), PIECE_BYTES))


class LanguageClassifier:
    def __init__(self, model: LanguageModel) -> None:
        self._languages = model.languages
        self._encoders = [_Encoder(words) for words in model.dictionaries]

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """(language, relative saving over the runner-up, rejected)."""
        letters = letters_of(text) if text else b""
        if not self._encoders or not letters or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        sizes = [encoder.size(letters) for encoder in self._encoders]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        if len(sizes) == 1:
            return self._languages[0], 1.0, False
        second = min(size for at, size in enumerate(sizes) if at != best)
        margin = 1 - sizes[best] / second
        return self._languages[best], margin, margin < NARROW_MARGIN


def language_of(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """The struct (lang string, score double, rejected boolean) of a text column.

    A null text, or one without a letter, is ``und``, scores 0 and is rejected.
    Ties go to the more frequent language and are rejected too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        classifier = LanguageClassifier(shared.value)
        return pd.DataFrame([classifier.classify(t) for t in texts],
                            columns=["lang", "score", "rejected"])

    return classify(docs[text])
