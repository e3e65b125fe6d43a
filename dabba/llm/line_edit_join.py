"""Line de-duplication by an edit-distance join on segments, in SQL functions only.

A line is dropped when an earlier line of the corpus is equal to it or, unless it
is short, at most ``edits`` insertions, deletions and replacements away.  A line is cut into
``edits + 1`` segments; a line that close to it must hold at least one of them
unchanged, near the same place.  Lines therefore meet through an index of
segments by line length, and only at the few places where a segment can lie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.membership import attach, mark_likely
from dabba.llm.scratch import settle

#: Lines with fewer characters only go when an earlier line is equal: few edits can change what a short line means.
LEAST_LENGTH = 30
#: Letters whose counts are compared before two lines are.
LETTERS = "aentiosrhldu"


def _segment(size: Column, segments: int, number: int, shift: int) -> Column:
    """Hash of a segment's text in ``line``, cut as in lines of ``size`` characters.

    The last segments take what an even split leaves over.
    """
    base = F.floor(size / segments).cast("int")
    extra = size - base * segments - (segments - number)
    start = base * number + F.greatest(F.lit(0), extra) + 1 + shift
    return F.xxhash64(F.substring("line", start, base + F.when(extra >= 0, 1).otherwise(0)), size, F.lit(number))


def line_traits() -> Column:
    """Counts of some letters in ``line``, modulo 32 in five bits each."""
    counts = (F.octet_length("line") - F.octet_length(F.replace("line", F.lit(letter), F.lit(""))) for letter in LETTERS)
    return reduce(lambda traits, count: traits * 32 + count % 32, counts, F.lit(0).cast("long"))


def _within(edits: int) -> Column:
    """Whether lines ``x`` and ``y`` are at most ``edits`` edits apart; an edit changes at most two letter counts by one."""
    count = lambda side, i: F.shiftright(F.col(f"{side}.traits"), 5 * i).bitwiseAND(31)
    gaps = (F.abs(count("x", i) - count("y", i)) for i in range(len(LETTERS)))
    apart = reduce(lambda a, b: a + b, (F.least(gap, 32 - gap) for gap in gaps))
    return (apart <= 2 * edits) & (F.levenshtein("x.line", "y.line", edits) >= 0)


def near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Ids of distinct lines that have an earlier line within ``edits`` edits.

    ``lines`` holds ``id``, ``line`` and ``first`` (where the line first occurs).

    First, only hashes of segments meet, to find the lines that share one with
    another line.  The texts of those lines then meet on the shared segments,
    in semi joins: a line is done at its first earlier neighbour, so a large
    group of similar lines never becomes a table of pairs.  The index holds
    several rows a line and grows with the corpus, so it is always merged with
    the probes and never broadcast, whatever the planner takes its size for.
    """
    segments = edits + 1
    size = F.char_length("line")
    own = [(0, i, 0) for i in range(segments)]
    places = [(less, i, shift) for less in range(edits + 1) for i in range(segments)
              for shift in range(max(-i, less - (edits - i)), min(i, less + (edits - i)) + 1)]

    def keyed(chosen: list[tuple[int, int, int]]) -> DataFrame:
        keys = F.array(*(_segment(size - less, segments, i, shift) for less, i, shift in chosen))
        return lines.select("id", F.explode(keys).alias("key"))

    index = keyed(own)
    other = (F.col("x.key") == F.col("y.key")) & (F.col("x.id") != F.col("y.id"))
    probes = settle(keyed(places).alias("x").join(index.hint("merge").alias("y"), other, "left_semi"), "shared-probes")
    likely = mark_likely(index, "key", probes.select("key")).where("_likely").select("id", "key")
    index = settle(likely.join(probes.select("key").distinct(), "key", "left_semi"), "shared-index")
    ends = settle(index.select("id").union(probes.select("id")).distinct().withColumn("found", F.lit(True)), "line-ends")
    texts = settle(attach(lines.select("id", "line", "first"), "id", ends).where("found")
                   .select("id", "line", "first", line_traits().alias("traits")), "line-texts")

    def later(rows: DataFrame, others: DataFrame) -> DataFrame:
        """Ids of ``rows`` with an earlier near line among ``others``."""
        return (rows.join(texts, "id").alias("x").join(
            others.join(texts, "id").alias("y"), other & (F.col("y.first") < F.col("x.first")) & _within(edits), "left_semi")
            .select("id"))

    return later(probes, index).union(later(index, probes)).distinct()


def drop_repeated_lines(documents: DataFrame, edits: int = 2, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Documents without lines that an earlier line repeats, exactly or nearly.

    Returns all columns with the remaining lines as ``text``, and ``n_lines``
    and ``n_removed``.  Order is by ``doc_id``, then by place in the text.
    Lines end with a line feed.  Those under ``least_length`` characters only go
    when an earlier line is equal, and blank lines stay.
    A null text stays null with no lines.  Repeated rows of one document are
    treated alike.  A document that loses all its lines gets an empty text.
    """
    pieces = F.split("text", "\n")

    def lines_of(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", F.posexplode(pieces).alias("pos", "line")).where(F.col("line").rlike(r"\S"))

    def by_document(places: DataFrame) -> DataFrame:
        return settle(places.groupBy("at.doc_id").agg(F.collect_set("at.pos").alias("_gone")), "repeated-places")

    texts = documents.select("doc_id", "text")
    places = settle(lines_of(texts).select(F.xxhash64("line").alias("id"), F.struct("doc_id", "pos").alias("at")), "line-places")
    firsts = settle(places.groupBy("id").agg(F.min("at").alias("first"), F.count("*").alias("n")), "first-places")
    known = firsts.where("n > 1").select("id", F.col("first").alias("known"))
    every = lines_of(texts).where(F.char_length("line") >= least_length).select(F.xxhash64("line").alias("id"), "line", F.struct("doc_id", "pos").alias("first"))
    distinct = settle(attach(every, "id", known).where("known is null or known = first")
                      .select("id", "line", "first"), "distinct-lines")
    near = settle(near_lines(distinct, edits), "near-lines")
    removed = by_document(places.join(firsts, "id").where("at != first").select("at")
                          .union(places.join(near, "id", "left_semi").select("at")))
    gone = F.coalesce("_gone", F.expr("cast(array() as array<int>)"))
    kept = F.filter(pieces, lambda line, place: ~F.array_contains(gone, place))
    return attach(documents, "doc_id", removed).select(
        *(F.when(F.size(gone) > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text")
          if name == "text" else F.col(f"`{name}`") for name in documents.columns),
        F.coalesce(F.size(pieces), F.lit(0)).alias("n_lines"), F.size(gone).alias("n_removed"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated lines."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
