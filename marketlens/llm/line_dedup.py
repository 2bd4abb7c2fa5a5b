"""Removal of boilerplate lines by their share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import materialise

# A page is a near copy of others unless this share of the pieces in its own lines is on no other page.
OWN_PIECES = 0.7
# A page says which lines are boilerplate only if its own lines hold this share of its characters.
# Pages with less are versions of one text, or little more than boilerplate.
OWN_SHARE = 0.1
# A line is boilerplate only if pages with a text of their own are this share of those that have it.
# Among near copies with many changes, some look like pages of their own.
TELLING_SHARE = 0.25
# Lines are cut at punctuation and after words that end in e, so that a changed word changes one
# piece only.  Shorter pieces are on many pages by chance.
PIECE_ENDS = r"[.,;:!?。、！？؟।]+|e\s+"
PIECE_CHARS = 12
# A line that several unrelated pages repeat word for word was written for none of them, also
# if only a site's rarer languages or sections show it.  On large sites short lines such as
# headings meet by chance, so there it must be on one page in a thousand.
BOILERPLATE_RATIO = 0.001


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def measured_line(line: Column) -> Column:
    """(chars, pieces) of a line: its length and hashes of its longer pieces."""
    pieces = F.filter(F.split(line, PIECE_ENDS), lambda piece: F.length(piece) >= PIECE_CHARS)
    return F.struct(F.length(line).alias("chars"), F.transform(pieces, line_hash).alias("pieces"))


def site_key(site: str) -> Column:
    return F.xxhash64(site)


def page_weights(pages: DataFrame, repeated: DataFrame) -> DataFrame:
    """(site, page, weight): one divided by the number of pages that are copies or near copies of a page.

    Only the lines count that aren't ``repeated`` as they are: a page's own text, or the lines in
    which it differs from its near copies.  Pieces of the latter are on the other copies too, so
    the weights of a group of near copies add up to about one page.  A page where such lines hold
    less than ``OWN_SHARE`` has no weight.
    """
    pieces = F.explode(F.array_distinct(F.flatten("lines.text.pieces"))).alias("piece")
    shared = pages.select("site", pieces).groupBy("site", "piece").agg(F.count("*").alias("n")).where("n > 1")
    total = F.aggregate("lines.text.chars", F.lit(0), lambda total, n: total + n).alias("total")
    lines = pages.select("site", "page", total, F.inline("lines")).join(repeated, ["site", "line"], "left_anti")
    # A line's length goes with its first piece; one without longer pieces is a piece of its own.
    own = lines.select("site", "page", "total", "text.chars", F.posexplode_outer("text.pieces").alias("at", "piece"))
    counted = own.join(shared, ["site", "piece"], "left")
    copies = F.expr(f"percentile_disc({OWN_PIECES}) within group (order by coalesce(n, 1))")
    chars = F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("chars")))
    found = counted.groupBy("site", "page").agg((1 / copies).alias("weight"), chars.alias("own"), F.max("total").alias("total"))
    return found.where(F.col("own") >= OWN_SHARE * F.col("total")).select("site", "page", "weight")


def common_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """(site, common): the lines on more than ``max_ratio`` of a site's pages.

    ``pages`` is a stored table with columns site, a ``site_key``; page, a number of its own for
    each row; text_hash; and lines, an array of (line, text) with a hash of each line and its
    ``measured_line``.  Equal texts and near copies
    of one site count as one page together, so that a page served under many addresses or in
    many versions doesn't turn its own text into boilerplate.  A line must also be on
    ``min_pages`` pages, and a ``TELLING_SHARE`` of the different texts it is in must count.  A site's array holds fewer lines than its mean page has, divided
    by ``max_ratio``.
    """
    on_page = pages.select("site", "page", "text_hash", F.explode(F.array_distinct("lines.line")).alias("line"))
    repeated = on_page.groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    repeated = materialise(repeated.select("site", "line"), "repeated-lines")
    # Only pages with such lines have to be compared; each of the others counts as one.
    sharing = on_page.join(repeated, ["site", "line"]).select("page").distinct()
    some = materialise(pages.drop("text_hash").join(sharing, "page", "left_semi"), "sharing-pages")
    weights = materialise(page_weights(some, repeated), "page-weights")
    others = pages.select("site", F.lit(1.0).alias("weight")).union(some.select("site", F.lit(-1.0)))
    totals = others.union(weights.select("site", "weight")).groupBy("site").agg(F.round(F.sum("weight"), 3).alias("pages"))
    # Sums of fractions are rounded, so that five pages are five.
    pages_in = F.round(F.sum("weight"), 3)
    seen = on_page.join(repeated, ["site", "line"]).join(weights, ["site", "page"], "left")
    seen = seen.groupBy("site", "line", "text_hash").agg(F.sum("weight").alias("weight"))
    seen = seen.groupBy("site", "line").agg(pages_in.alias("n"), F.count("*").alias("found_on"))
    seen = seen.where((F.col("n") >= min_pages) & (F.col("n") >= TELLING_SHARE * F.col("found_on")))
    often = seen.join(totals, "site")
    often = often.where(F.col("n") > max_ratio * F.col("pages"))
    return often.groupBy("site").agg(F.collect_list("line").alias("common"))


def drop_boilerplate_lines(
    documents: DataFrame, site: str = "source", max_ratio: float = BOILERPLATE_RATIO, min_pages: int = 5
) -> DataFrame:
    """``documents`` with boilerplate lines taken out of ``text``.

    A line goes if it is on more than ``max_ratio`` of the site's different pages, and on
    ``min_pages`` at least; near copies count as one page.  Lines end at a line feed and compare without spaces at either
    end; blank lines stay.  Rows without a site form a site of their own.  Null texts stay
    null, and a text that was all boilerplate becomes empty.  All other columns, repeated
    rows included, are returned as they are.

    Lines are compared as 64-bit hashes within a site.  A chance match matters only with
    one of a site's few boilerplate lines.
    """
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.struct(line_hash(line).alias("line"), measured_line(line).alias("text"))
    )
    pages = documents.dropna(subset=["text"]).select(
        site_key(site).alias("site"),
        F.monotonically_increasing_id().alias("page"),
        F.xxhash64("text").alias("text_hash"),
        F.filter(lines, lambda line: line["line"] != line_hash(F.lit(""))).alias("lines"),
    )
    pages = materialise(pages, "page-lines")
    common = materialise(common_lines(pages, max_ratio, min_pages), "boilerplate")
    common = common.toDF("__site", "__lines")
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("__lines", line_hash(line)))
    text = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    marked = documents.join(common, site_key(site) == F.col("__site"), "left")
    return marked.withColumn("text", text).drop("__site", "__lines")
