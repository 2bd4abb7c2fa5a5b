"""Language identification by word, with spans for mixed-language texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import send_few_texts

UNDETERMINED = "und"

# Letter trigrams are counted in this many hashed buckets, which bounds the model.
BUCKETS = 1 << 15
# Code points scored at once.
CHUNK = 1 << 19
# Cost of changing language between two words, in nats.
SWITCH_PENALTY = 12.0
# A language is a candidate for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.001
EXCLUDED = np.float32(-1000)

# First code point of each script range; ranges end where the next one starts.
SCRIPT_STARTS = (
    ("latin", 0x0000),
    ("greek", 0x0370),
    ("cyrillic", 0x0400),
    ("armenian", 0x0530),
    ("hebrew", 0x0590),
    ("arabic", 0x0600),
    ("indic", 0x0900),
    ("thai and lao", 0x0E00),
    ("tibetan and burmese", 0x0F00),
    ("georgian", 0x10A0),
    ("hangul", 0x1100),
    ("ethiopic", 0x1200),
    ("other", 0x13A0),
    ("latin", 0x1E00),
    ("greek", 0x1F00),
    ("other", 0x2000),
    ("kana", 0x3040),
    ("other", 0x3100),
    ("han", 0x3400),
    ("other", 0xA000),
    ("hangul", 0xAC00),
    ("han", 0xF900),
    ("other", 0xFB00),
    ("han", 0x20000),
)
SCRIPTS = tuple(dict.fromkeys(name for name, _ in SCRIPT_STARTS))


@cache
def letter_scripts() -> np.ndarray:
    """For every code point: 0 if it is no letter, else 1 + the number of its script."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    place = np.searchsorted([start for _, start in SCRIPT_STARTS], np.arange(0x110000), "right") - 1
    number = np.array([SCRIPTS.index(name) for name, _ in SCRIPT_STARTS])
    return np.where(letters, 1 + number[place], 0).astype(np.uint8)


@dataclass
class Words:
    """Letter runs of several texts, with hashed trigrams for each letter."""

    text: np.ndarray  # number of the text that each word is in
    start: np.ndarray  # code point offset in that text
    length: np.ndarray
    script: np.ndarray
    first: np.ndarray  # index of the word's first letter in ``trigrams``
    trigrams: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        joined = "\n".join(texts) + "\n"
        lower = joined.lower()
        if len(lower) != len(joined):  # a few capitals have longer lower-case forms
            lower = "".join(low if len(low := c.lower()) == 1 else c for c in joined)
        points = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
        scripts = letter_scripts()[points]
        is_letter = scripts > 0
        at = np.flatnonzero(is_letter)
        code = np.where(is_letter, points, 0).astype(np.uint64)
        before, after = np.r_[np.uint64(0), code[:-1]], np.r_[code[1:], np.uint64(0)]
        mixed = (before[at] << np.uint64(42)) ^ (code[at] << np.uint64(21)) ^ after[at]
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)
        first = np.flatnonzero(before[at] == 0)
        start = at[first]
        length = np.diff(np.r_[first, at.size])
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        text = np.searchsorted(offsets, start, "right") - 1
        return cls(text, start - offsets[text], length, scripts[start] - 1, first, mixed.astype(np.int64))


def chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """(index of the first text, texts) with about CHUNK code points each."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK:
            yield begin, texts[begin : i + 1]
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, texts[begin:]


@dataclass
class LanguageModel:
    """Log-probability of each trigram bucket by language, and each script's candidates."""

    languages: list[str]
    trigrams: np.ndarray  # BUCKETS x languages
    scripts: np.ndarray  # SCRIPTS x languages: 0, or EXCLUDED

    def word_scores(self, words: Words) -> np.ndarray:
        if not words.first.size:
            return np.zeros((0, len(self.languages)), np.float32)
        return np.add.reduceat(self.trigrams[words.trigrams], words.first) + self.scripts[words.script]


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over every row of ``labelled`` (columns lang and text).

    Buckets from BUCKETS on count the letters of each script.  Each task adds up its own
    rows, so what is shuffled depends on the number of tasks and not on the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = np.array(batch["lang"].to_pylist(), object), batch["text"].to_pylist()
            for begin, part in chunks(texts):
                words = Words.of(part)
                if not words.first.size:
                    continue
                lang = langs[begin : begin + len(part)][words.text]
                for name in set(lang):
                    chosen = lang == name
                    total = totals.setdefault(name, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                    grams = words.trigrams[np.repeat(chosen, words.length)]
                    total[:BUCKETS] += np.bincount(grams, minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(
                        words.script[chosen], words.length[chosen], len(SCRIPTS)
                    ).astype(np.int64)
        for name, total in totals.items():
            bucket = np.flatnonzero(total)
            yield pa.record_batch(
                {"lang": pa.array([name] * bucket.size, pa.string()), "bucket": bucket.astype(np.int32), "n": total[bucket]}
            )

    counted = labelled.select("lang", "text").dropna().mapInArrow(count, "lang string, bucket int, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` that have both a lang and a text.

    The driver receives one count for each language and bucket: its size depends on the
    number of languages alone.  Without usable rows the model knows no language.
    """
    send_few_texts(labelled.sparkSession)
    counts = trigram_counts(labelled).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[counts["bucket"], counts["lang"].map({name: i for i, name in enumerate(languages)})] = counts["n"]
    grams, letters = table[:BUCKETS] + 0.5, table[BUCKETS:]
    candidate = letters >= SCRIPT_SHARE * np.maximum(letters.sum(axis=0), 1)
    candidate |= ~candidate.any(axis=1, keepdims=True)  # a script never seen excludes none
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=0)).astype(np.float32),
        np.where(candidate, np.float32(0), EXCLUDED),
    )


def best_paths(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi: the language of each word that gives its text the highest total score.

    ``scores`` holds words x languages, ``text`` the ascending text number of each word.
    Every change of language costs ``penalty``.  All texts advance by one word at a time,
    the longest first, so each step is a few operations over arrays.
    """
    label = np.zeros(len(scores), np.int64)
    if not len(scores):
        return label
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    sizes = np.diff(np.r_[starts, len(scores)])
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # texts with more than t words
    came_from = np.empty(scores.shape, np.uint16)
    own = np.arange(scores.shape[1], dtype=np.uint16)
    total = scores[starts].astype(np.float64)
    last = np.empty(len(starts), np.int64)
    for t in range(1, sizes[0]):
        n = active[t]
        if n < len(total):
            last[n : len(total)] = total[n:].argmax(axis=1)
            total = total[:n]
        best = total.argmax(axis=1)
        switched = total[np.arange(n), best][:, None] - penalty
        stay = total >= switched
        came_from[starts[:n] + t] = np.where(stay, own, best[:, None])
        total = np.where(stay, total, switched) + scores[starts[:n] + t]
    last[: len(total)] = total.argmax(axis=1)
    for t in range(sizes[0] - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        label[at] = last[:n]
        if t:
            last[:n] = came_from[at, last[:n]]
    return label


SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
IDENTIFIED = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(SPAN))])


def identify_texts(texts: list[str], model: LanguageModel, penalty: float = SWITCH_PENALTY) -> pa.Array:
    """One IDENTIFIED struct for each text."""
    languages, n = len(model.languages), len(texts)
    parts = []
    for begin, part in chunks(texts) if languages else ():
        words = Words.of(part)  # its trigrams are many times the size of the scores
        parts.append((begin + words.text, words.start, words.length, model.word_scores(words)))
    if not any(part[0].size for part in parts):
        return pa.array([{"lang": UNDETERMINED, "score": 0.0, "spans": []}] * n, IDENTIFIED)
    text, start, length, scores = (np.concatenate(column) for column in zip(*parts))
    del parts
    label = best_paths(scores, text, penalty)
    letters = np.bincount(text * languages + label, length, n * languages).reshape(n, languages)
    total = letters.sum(axis=1)
    main = letters.argmax(axis=1)
    score = letters[np.arange(n), main] / np.maximum(total, 1)
    names = np.array([*model.languages, UNDETERMINED], object)
    opens = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (label[1:] != label[:-1])])
    closes = np.r_[opens[1:], len(text)] - 1
    spans = pa.StructArray.from_arrays(
        [
            pa.array(start[opens], pa.int32()),
            pa.array(start[closes] + length[closes], pa.int32()),
            pa.array(names[label[opens]], pa.string()),
        ],
        fields=list(SPAN),
    )
    offsets = np.searchsorted(text[opens], np.arange(n + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            pa.array(names[np.where(total > 0, main, languages)], pa.string()),
            pa.array(score),
            pa.ListArray.from_arrays(offsets, spans),
        ],
        fields=list(IDENTIFIED),
    )


def identify(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """struct(lang, score, spans) for a text column.

    The script of a word's first letter narrows the languages; then the best path over
    the words' scores labels spans ``[start, end)`` in code points, from the first letter
    of the first word to the last of the last.  ``lang`` labels the most letters and
    ``score`` is its share of them.  Texts that are null or hold no letter get ``und``, 0
    and no span.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        return identify_texts([t or "" for t in texts.to_pylist()], model, penalty)

    returned = "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
    return F.arrow_udf(of_batch, returned)(text)
