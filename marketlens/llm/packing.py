"""Packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.common import materialise

WINDOW = 4096
END_OF_DOCUMENT = 2
# Words whose token ids a worker remembers; it starts anew beyond that.
REMEMBERED_WORDS = 150_000
TRAILING_MARKS = ",.!?;:*#$%&|"
WORD_END = "</w>"
# Special tokens may touch other words, only Python splits at these four controls, and it
# alone lower-cases a final sigma: the tokenizer sees texts with such marks whole.
SEEN_WHOLE = ("<|", "\x1c", "\x1d", "\x1e", "\x1f", "Σ")
# Pieces of one length are numbered in groups of about this many at most, so that a very
# common length doesn't end up in one task: 160 MB of ids for full windows.
PIECES_PER_GROUP = 10_000


def whole_word_encoding(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    """The merges of a vocabulary whose last tokens of a word end in ``</w>``.

    Ids are in merge order there, so the same merges can be read as ranks.  A zero byte
    stands for the end of a word.  Encodes single words of letters, several times faster
    than the tokenizer that the vocabulary comes from.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(c): b for c, b in zip([*printable, *range(256, 256 + len(others))], [*printable, *others])}
    ranks = {}
    for token, number in vocabulary.items():
        letters = token.removesuffix(WORD_END) or token
        if all(c in byte for c in letters):
            ranks[bytes(byte[c] for c in letters) + bytes(letters != token)] = number
    return tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})


class WordTokens(dict):
    """Little-endian 32-bit token ids of words, remembered from text to text.

    If the tokenizer ignores case and splits at white space and between letters and marks,
    which the constructor finds out, words are looked up one by one; their lower-case letters
    and trailing marks then have entries of their own.  Any other tokenizer reads whole texts.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = all(
            self._ids(text) == b"".join(map(self._ids, parts))
            for text, parts in (("One two\n\tl'été... x", ["one", "two", "l'été...", "x"]), ("Abc,.", ["abc", ",."]))
        )
        if self.by_word and f"a{WORD_END}" in (vocabulary := self.tokenizer.get_vocab(with_added_tokens=False)):
            words = whole_word_encoding(vocabulary)
            self._word = lambda word: array("I", words.encode_ordinary(word + "\0")).tobytes()
        else:
            self._word = self._ids

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(TRAILING_MARKS)
        # Below U+0250 letters are composed and lower-cased alike everywhere.
        if not letters.isalpha() or not (letters.isascii() or max(letters) < "ɐ"):
            ids = self._ids(word)
        elif (lower := letters.lower()) != word:
            ids = self[lower] + (self[word[len(letters) :]] if len(letters) < len(word) else b"")
        else:
            ids = self._word(word)
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if not self.by_word or any(mark in text for mark in SEEN_WHOLE):
            return self._ids(text)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))


_tokens: dict[str, WordTokens] = {}


PIECES = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary())]))


def tokenized_pieces(text: Column, tokenizer_path: str, window: int = WINDOW) -> Column:
    """array(struct(start, length, ids)): a document's token ids, cut at each full window.

    ``ids`` holds unsigned 32-bit little-endian ids.  Every document ends with the id
    END_OF_DOCUMENT, so that a null or empty text is one piece of length one.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def of_batch(texts: pa.Array) -> pa.Array:
        tokens = _tokens.get(tokenizer_path) or _tokens.setdefault(tokenizer_path, WordTokens(tokenizer_path))
        rows = []
        for text in texts:
            ids = tokens.of(text.as_py() or "") + end
            cuts = range(0, len(ids), 4 * window)
            rows.append([(at // 4, len(part := ids[at : at + 4 * window]) // 4, part) for at in cuts])
        return pa.array(rows, PIECES)

    return F.arrow_udf(of_batch, "array<struct<start: bigint, length: int, ids: binary>>")(text)


def fullest_window(counts: np.ndarray, window: int) -> dict[int, int]:
    """{length: times} taken from ``counts`` that fills the window as far as possible.

    The longest length left is always taken.  Bit s of ``reached`` tells that some choice
    sums to s; a length available n times is added in runs of 1, 2, 4, ... copies.  The
    states before each step are kept to read the choice back from the best sum.
    """
    longest = int(np.flatnonzero(counts)[-1])
    room = window - longest
    within = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left = min(int(counts[length]) - (length == longest), room // length)
        run = 1
        while left > 0 and not reached >> room & 1:
            times = min(run, left)
            steps.append((reached, length, times))
            reached |= reached << (length * times) & within
            left -= times
            run *= 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    chosen = {longest: 1}
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


def window_patterns(counts: np.ndarray, window: int) -> Iterator[tuple[int, dict[int, int]]]:
    """(repeats, {length: times}) until no piece is left; ``counts`` is used up.

    A pattern is repeated as long as its pieces last, so the work depends on the number of
    different lengths and not on the number of pieces.
    """
    while counts.any():
        pattern = fullest_window(counts, window)
        repeats = min(int(counts[length]) // times for length, times in pattern.items())
        for length, times in pattern.items():
            counts[length] -= repeats * times
        yield repeats, pattern


def pack(pieces: DataFrame, keys: list[str], window: int = WINDOW) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of ``window``.

    ``pieces`` has a column ``length`` from 1 to ``window`` and is read twice, so it should
    be a stored table; ``keys`` name its rows.  Sequences are numbered from 0 without gaps,
    and the pieces in one follow each other from offset 0.

    Only the number of pieces of each length goes to the driver, which plans the windows by
    minimum bin slack; pieces of one length are interchangeable, so each finds its place
    from its rank among them.  The longest lengths are planned first, and what is left at
    the end may leave the last windows partly empty.
    """
    spark = pieces.sparkSession
    groups = pieces.count() // PIECES_PER_GROUP + 1
    group = F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int")
    sizes = pieces.groupBy("length", group.alias("__group")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("__group")) - F.col("n")
    sizes = materialise(sizes.select("length", "__group", "n", before.alias("__before")), "piece-lengths")
    counts = np.zeros(window + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n

    places, sequence, taken = [], 0, np.zeros(window + 1, np.int64)
    for repeats, pattern in window_patterns(counts, window):
        offset = 0
        for length, times in sorted(pattern.items(), reverse=True):
            end = int(taken[length]) + repeats * times
            places.append((length, int(taken[length]), end, sequence, times, offset))
            taken[length] = end
            offset += length * times
        sequence += repeats
    # A few rows for each length at most.
    layout = spark.createDataFrame(
        places, "__length int, __from long, __to long, __sequence long, __times int, __offset int"
    )

    rank = F.row_number().over(Window.partitionBy("length", "__group").orderBy(*keys)) - 1
    ranked = pieces.withColumn("__group", group).withColumn("__rank", rank)
    ranked = ranked.join(sizes.select("length", "__group", "__before"), ["length", "__group"])
    ranked = ranked.withColumn("__rank", F.col("__rank") + F.col("__before"))
    placed = ranked.join(
        F.broadcast(layout),
        (F.col("length") == F.col("__length")) & (F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to")),
    )
    nth = F.col("__rank") - F.col("__from")
    return placed.select(
        *pieces.columns,
        (F.col("__sequence") + F.floor(nth / F.col("__times"))).alias("sequence_id"),
        (F.col("__offset") + nth % F.col("__times") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, window: int = WINDOW, with_ids: bool = True
) -> DataFrame:
    """Tokenize every document and pack the ids into sequences of at most ``window``.

    Returns one row for each piece: doc_id, start (ids of its document before it), length,
    ids_crc32, doc_tokens, sequence_id, offset and, unless switched off, the ids
    themselves.  Every id is in exactly one piece.  A null or empty text is one piece that
    holds the end-of-document id; repeated rows are packed once each.
    """
    # Every document has a piece; a plain explode would tokenize twice, to filter empty arrays.
    cut = documents.select("doc_id", tokenized_pieces(F.col("text"), tokenizer_path, window).alias("pieces"))
    tokens = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["length"])
    pieces = cut.select("doc_id", tokens.alias("doc_tokens"), F.explode_outer("pieces").alias("piece")).select(
        "doc_id",
        "piece.start",
        "piece.length",
        F.crc32("piece.ids").alias("ids_crc32"),
        "doc_tokens",
        *["piece.ids"] * with_ids,
    )
    packed = pack(materialise(pieces, "pieces"), ["doc_id", "start", "ids_crc32"], window)
    first = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return packed.select(*first, *["ids"] * with_ids).withColumn("length", F.col("length").cast("long"))
