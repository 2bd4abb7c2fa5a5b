"""Search for credentials: known forms, and tokens too random for ordinary text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlens.llm.common import materialise

# Kind, pattern, and the fewest characters that the group holding the value may have.
KNOWN_FORMS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
# Texts without these skip the slower search for assignments.
ASSIGNED = r"(?i)passw|secret|token|api_?key"
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = [*(form[0] for form in KNOWN_FORMS), RANDOM]

# Share of false findings accepted among the random tokens of one length class.
FALSE_DISCOVERY_RATE = 0.01
# Ordinary words and names, by what the tests measure.  Letters: the chance that two letters
# are equal.  Runs: the chance that the kind of character changes from one to the next, once
# the capitals and marks that tell words apart are taken out.
# Order: the correlation of neighbours above which a token counts as a sequence.
EQUAL_LETTERS = 0.065
EQUAL_HEX_LETTERS = 0.26
CLASS_CHANGES = 0.08
NEIGHBOUR_CORRELATION = 0.8
# A capital that begins a word; a word of two letters counts if another one follows.
CAPITALISED = "[A-Z]([a-z]{2,}|[a-z](?=[A-Z][a-z]|[0-9]*$))"
MAX_SCORE = 700
# A token may be random only if it is no sequence, at about the 5 % level.
LEAST_ORDER_SCORE = 2.0
# Matches whose places are summed up together; appending to a longer array copies too much.
MATCHES_PER_BLOCK = 256


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, however often that mentions the value."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """array(struct(start, end, value)) of all matches, leftmost first, in code points."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    zipped = F.arrays_zip(gaps.alias("gap"), F.transform(hits, F.length).alias("size"), values.alias("value"))
    kind = "array<struct<start: int, end: int, value: string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

    def extend(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + match["size"]
        found = F.struct(begin.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["found"], found).cast(kind).alias("found"))

    # Places are counted from the start of a block of matches first, then from the text's.
    def in_blocks(matches: Column) -> Column:
        size = F.size(matches) - 1  # the last gap is followed by no match
        number = F.greatest(F.ceil(size / MATCHES_PER_BLOCK).cast("int"), F.lit(1))

        def block(i: Column) -> Column:
            first = i * MATCHES_PER_BLOCK
            return F.aggregate(F.slice(matches, first + 1, F.least(size - first, F.lit(MATCHES_PER_BLOCK))), start, extend)

        return F.transform(F.sequence(F.lit(0), number - 1), block)

    def shift(done: Column, block: Column) -> Column:
        return F.struct((done["at"] + block["at"]).alias("at"), F.array_append(done["starts"], done["at"]).cast("array<int>").alias("starts"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(
            block["found"],
            lambda m: F.struct((m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["value"].alias("value")),
        )

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def joined(blocks: Column) -> Column:
        return F.flatten(F.zip_with(blocks, F.aggregate(blocks, none, shift, lambda done: done["starts"]), moved))

    return computed_once(computed_once(zipped, in_blocks), joined)


def kind_spans(kind: str, found: Column) -> Column:
    """Spans in the form that sorts by start and then by kind."""
    number = F.lit(KINDS.index(kind))
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), number.alias("kind"), m["end"].alias("end")))


def tail(z: Column) -> Column:
    """-ln of an upper bound of the chance that a normal value exceeds ``z``."""
    return F.when(z > 0, z * z / 2 + F.log(F.lit(2.0))).otherwise(F.lit(0.0))


def letter_score(token: Column) -> Column:
    """Chi-squared test of the alphabet: how much more even than words the characters are."""
    n = F.length(token).cast("double")
    squares = F.aggregate(
        F.array_distinct(F.split(token, "")),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)),
    )
    hexadecimal = token.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    size = F.when(hexadecimal, 16.0).when(token.rlike("^[A-Z2-7]+=*$"), 32.0).otherwise(64.0)
    equal = F.when(hexadecimal, EQUAL_HEX_LETTERS).otherwise(EQUAL_LETTERS)
    chi_squared = size / n * squares - n
    expected = n * (size * equal - 1) + size * (1 - equal)
    # For word letters the sum of cubed chances is about 1.29 times the squared sum of squares.
    deviation = size * equal * F.sqrt(4 * 0.29 * n + 2)
    return tail((expected - chi_squared) / deviation)


def run_score(token: Column) -> Column:
    """Runs test: how much more often than in names the kind of character changes.

    Names change it too, but by rule: at a capital that begins a word, or at a mark between
    words.  Those are taken out first; keys lose little by it.  The score is -ln of Chernoff's
    bound, which holds for short tokens as well.
    """
    words = F.regexp_replace(F.translate(token, "+/_=-", ""), CAPITALISED, "a$1")
    kinds = F.translate(
        words, "bcdefghijklmnopqrstuvwxyzBCDEFGHIJKLMNOPQRSTUVWXYZ123456789", "a" * 25 + "A" * 25 + "0" * 9
    )
    changes = F.length(F.regexp_replace(kinds, r"(.)\1*", "$1")) - 1
    chances = F.greatest(F.length(words) - 1, F.lit(1)).cast("double")
    share = changes / chances
    same = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - CLASS_CHANGES))).otherwise(F.lit(0.0))
    return F.when(share > CLASS_CHANGES, chances * (share * F.log(share / CLASS_CHANGES) + same)).otherwise(F.lit(0.0))


def order_score(token: Column) -> Column:
    """Serial correlation test: how far the token is from a sequence such as abcdef."""
    names = ("last", "total", "squares", "products")

    def add(sums: Column, character: Column) -> Column:
        code = F.ascii(character).cast("double")
        values = (code, sums["total"] + code, sums["squares"] + code * code, sums["products"] + code * sums["last"])
        return F.struct(*(value.alias(name) for value, name in zip(values, names)))

    def score(sums: Column) -> Column:
        # The first character is compared with the last, which changes little.
        n = F.length(token).cast("double")
        square_of_mean = sums["total"] * sums["total"] / n
        correlation = (sums["products"] - square_of_mean) / F.nullif(sums["squares"] - square_of_mean, F.lit(0.0))
        distance = F.atanh(F.lit(NEIGHBOUR_CORRELATION)) - F.atanh(F.least(F.abs(correlation), F.lit(0.999)))
        return F.coalesce(tail(distance * F.sqrt(n - 3)), F.lit(0.0))

    start = (F.ascii(F.right(token, F.lit(1))).cast("double"), F.lit(0.0), F.lit(0.0), F.lit(0.0))
    zero = F.struct(*(value.alias(name) for value, name in zip(start, names)))
    return F.aggregate(F.split(token, ""), zero, add, score)


def combined(first: Column, second: Column) -> Column:
    """-ln of the chance that two independent tests do as well together, by Fisher's method."""
    return first + second - F.log1p(first + second)


def scored_tokens(text: Column) -> Column:
    """array(struct(start, end, size_class, score)): tokens long enough to be tested.

    ``score`` is -ln of a bound on the chance that an ordinary token does as well in the tests
    of letters and runs together, rounded down to a tenth.  A short key shows too little in
    one test alone.  It is 0 for a sequence such as abcdef, which only the test of order sees.
    """
    tests = F.transform(
        located(text, TOKEN),
        lambda t: F.struct(
            t["start"].alias("start"),
            t["end"].alias("end"),
            F.floor(F.log2(t["end"] - t["start"])).cast("int").alias("size_class"),
            F.when(order_score(t["value"]) < LEAST_ORDER_SCORE, 0.0)
            .otherwise(F.least(combined(letter_score(t["value"]), run_score(t["value"])), F.lit(float(MAX_SCORE))))
            .alias("score"),
        ),
    )
    return F.transform(tests, lambda t: t.withField("score", F.floor(t["score"] * 10) / 10))


def least_scores(tokens: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, float]:
    """{size class: score from which tokens are findings}, by Benjamini and Hochberg.

    ``tokens`` has columns size_class and score.  Classes of length are judged apart, so
    that the many short words don't hide what the few long tokens can show.  Scores are
    rounded, so only their counts are ordered; a row for each class reaches the driver.
    """
    counts = tokens.groupBy("size_class", "score").agg(F.count("*").alias("n"))
    of_class = Window.partitionBy("size_class")
    as_high = F.sum("n").over(of_class.orderBy(F.desc("score")))
    ranked = counts.select("size_class", "score", as_high.alias("rank"), F.sum("n").over(of_class).alias("all"))
    passed = ranked.where(F.exp(-F.col("score")) <= rate * F.col("rank") / F.col("all"))
    return dict(passed.groupBy("size_class").agg(F.min("score")).collect())


def find_secrets(documents: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """(doc_id, spans) for every row; spans is array(struct(start, kind, end)), in order.

    ``kind`` is a place in KINDS: assignments to names such as ``password``, access key ids,
    long hexadecimal numbers, and tokens of 20 characters or more whose letters, runs and
    order are too random for words, names or sequences.  A random token inside or across a
    span of a known form adds nothing and is left out.  Offsets are code points of the whole
    text, the end exclusive.  Null and empty texts have no span; repeated rows are repeated.
    """
    text = F.coalesce("text", F.lit(""))
    known = []
    for kind, pattern, group, least in KNOWN_FORMS:
        if group:
            found = F.filter(located(text, pattern, group), lambda m: F.length(m["value"]) >= least)
            found = F.when(text.rlike(ASSIGNED), found).otherwise(F.array().cast("array<struct<start: int, end: int, value: string>>"))
        else:
            # Without a failing match to skip, the length can be part of the pattern.
            found = located(text, pattern.removesuffix("+") + "{%d,}" % (least - len("AKIA") * (kind == "access")))
        known.append(kind_spans(kind, found))
    scanned = documents.select(
        "doc_id", F.concat(*known).alias("known"), scored_tokens(text).alias("tokens")
    )
    scanned = materialise(scanned, "secrets")
    least = least_scores(scanned.select(F.explode("tokens").alias("t")).select("t.size_class", "t.score"), rate)
    needed = F.create_map(*(F.lit(x) for pair in (least or {-1: 0.0}).items() for x in pair))
    random = F.filter(
        "tokens",
        lambda t: F.coalesce(t["score"] >= F.try_element_at(needed, t["size_class"]), F.lit(False))
        & ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])),
    )
    return scanned.select("doc_id", F.array_sort(F.concat("known", kind_spans(RANDOM, random))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def copy(done: Column, s: Column) -> Column:
        between = F.when(s["start"] >= done["at"], F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], F.coalesce(between, F.lit(""))).alias("out"))

    return F.aggregate(spans, start, copy, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
