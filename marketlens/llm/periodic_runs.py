"""Stretches of a text that repeat with a period, found through their Lyndon roots."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import send_few_texts

SHORTEST = 12

_STEP = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(values: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place, by grouping suffixes.

    Suffixes are first grouped by their first value.  Groups are taken from the highest down.
    The nearest suffix to the left that no group taken so far holds has its word extended by the
    group's word, once for each member it is nearest to, and moves up to just above the group it
    was in.  When a group is taken, its word is the longest Lyndon prefix of its members.
    """
    places: defaultdict[int, list[int]] = defaultdict(list)
    for place, value in enumerate(values):
        places[value].append(place)
    members = [places[value] for value in sorted(places)]
    length = [1] * len(members)
    lower = list(range(-1, len(members) - 1))
    upper = [*range(1, len(members)), -1]
    group = [0] * len(values)
    for number, held in enumerate(members):
        for place in held:
            group[place] = number

    left = list(range(-1, len(values)))  # at place + 1: itself while no taken group holds it
    found = [0] * len(values)
    left[0] = 0
    for place in range(len(values)):
        left[place + 1] = place + 1

    def nearest(at: int) -> int:
        while left[at] != at:
            left[at] = at = left[left[at]]
        return at

    taken = len(members) - 1
    while taken >= 0:
        held = [place for place in members[taken] if group[place] == taken]
        word = length[taken]
        for place in held:
            found[place] = word
            left[place + 1] = place
        moved: defaultdict[tuple[int, int], list[int]] = defaultdict(list)
        for at, times in Counter(map(nearest, held)).items():
            if at:
                moved[times, group[at - 1]].append(at - 1)
        # Suffixes that more copies of the word follow are higher, so those move first.
        for times, old in sorted(moved, reverse=True):
            new = len(members)
            members.append(moved[times, old])
            length.append(length[old] + times * word)
            lower.append(old)
            upper.append(upper[old])
            lower[upper[old]] = new
            upper[old] = new
            for place in members[new]:
                group[place] = new
        taken = lower[taken]
    return found


def common_length(values: np.ndarray, i: int, j: int) -> int:
    """How many values from i on equal those from j on, where i < j."""
    length, step = 0, 16
    while j + length < values.size:
        ahead = values[j + length : j + length + step]
        differ = ahead != values[i + length : i + length + ahead.size]
        if differ.any():
            return length + int(differ.argmax())
        length += ahead.size
        step *= 2
    return length


def runs_in(values: np.ndarray) -> set[tuple[int, int, int]]:
    """(start, length, period) of all runs: stretches of twice their smallest period or more."""
    # The root of every run is a longest Lyndon word under the order of values or its reverse.
    roots = set()
    for ordered in (values, -values):
        start = np.arange(values.size)
        end = start + np.array(lyndon_lengths(ordered.tolist()))
        same = np.zeros(values.size, bool)
        inner = end < values.size
        same[inner] = values[start[inner]] == values[end[inner]]
        same[1:] |= values[start[1:] - 1] == values[end[1:] - 1]
        roots.update(zip((end - start)[same].tolist(), start[same].tolist()))
    runs, backwards = set(), values[::-1]
    period = end = 0
    for length, start in sorted(roots):
        if length == period and start + length <= end:
            continue  # inside the run found last
        right = common_length(values, start, start + length)
        before = common_length(backwards, values.size - start - length, values.size - start)
        if before + right >= length:
            period, end = length, start + length + right
            runs.add((start - before, end - start + before, length))
    return runs


def repeating_stretches(values: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Parts (start, end) that hold all runs of ``shortest`` values or more, each run whole.

    Such a run is covered by windows of half that many values that come again within the run.
    """
    size = shortest // 2
    count = values.size - size + 1
    if values.size < shortest:
        return
    windows = np.zeros(count, np.uint64)
    for i in range(size):
        windows = windows * _STEP + values[i : i + count].astype(np.uint64)
    at = np.arange(count)
    while at.size:
        first = np.flatnonzero(np.diff(at, prepend=-size - 1) > size)
        start, end = at[first], at[np.r_[first[1:], at.size] - 1] + size
        part = np.repeat(np.arange(first.size), np.diff(np.r_[first, at.size]))
        keys = (windows[at] ^ (windows[at] >> np.uint64(31))) * _STEP + part.astype(np.uint64)
        _, key, times = np.unique(keys, return_inverse=True, return_counts=True)
        kept = (times[key] > 1) & (end - start >= shortest)[part]
        if kept.all():
            yield from zip(start.tolist(), end.tolist())
            return
        at = at[kept]


def runs_of_words(words: Sequence[bytes], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Sorted (start, length, period), in words, of all runs of at least ``shortest`` words."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    values = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    return sorted(
        (start + at, length, period)
        for start, end in repeating_stretches(values, shortest)
        for at, length, period in runs_in(values[start:end])
        if length >= shortest
    )


def without_repeats(words: list[bytes], runs: Sequence[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of every run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return words if kept.all() else [words[i] for i in np.flatnonzero(kept).tolist()]


def collapse_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``documents``.

    Needs columns ``doc_id`` and ``text``.  Words end at ASCII white space and compare exactly.
    ``runs`` lists every stretch of at least ``shortest`` words and twice its smallest period
    that can't be extended: start and length in words, and the period, in this order.
    ``collapsed`` is the text with only the first period of each run, its words joined by
    single spaces.  Null, empty and blank texts have no runs and collapse to an empty text.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or b"").split()
                found = runs_of_words(words, shortest)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(b" ".join(without_repeats(words, found)).decode())
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.record_batch([batch["doc_id"], pa.array(runs, kind), pa.array(texts)], ["doc_id", "runs", "collapsed"])

    send_few_texts(documents.sparkSession)
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(collapse, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_RUNS}")
