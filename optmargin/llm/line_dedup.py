"""Removing passages that repeat across documents, by content-defined chunks of lines.

Each document is cut into chunks of lines. Where to cut follows from the lines
alone: of every :data:`WINDOW` places in a row, after the one where a rolling
hash over a line and the line before it is least, and on both sides of a long
line. So a passage is cut in the same way wherever it stands, and lines added
before it shift nothing.

Chunks that stand in several documents are found by hash and then compared
byte by byte. A passage seldom begins and ends where a chunk does, so from each
shared chunk on it is followed line by line, up and down, as long as an earlier
document goes on in the same way. The document with the smallest ``doc_id``
keeps a passage, the others lose it if it has at least :data:`RUN_WORDS` words.
Shorter repeats, such as headings and license lines, stay.

A passage is found if it has a line of :data:`LONG_LINE_CHARS` characters or
seven lines. Fifty words in fewer and shorter lines would need words of two or
three letters throughout.

Defined results: a null text stays null; a text that was repeated whole becomes
empty; repeats within one document, and rows with the same ``doc_id``, count as
one document and keep their lines; a null ``doc_id`` keeps all lines; an empty
table gives an empty one. All columns of the input are kept, but for columns
named ``removed_lines`` or ``removed_words``, which the new ones replace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optmargin.llm.mixing import word_count
from optmargin.llm.tables import stored

RUN_WORDS = 50
LONG_LINE_CHARS = 30  # a line that is a chunk of its own
WINDOW = 3  # places between lines of which at least one is a cut, so the most lines of a chunk
REACH = WINDOW + 1  # lines that a passage can have beyond its first and last whole chunk


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def line_chunks(text: Column) -> Column:
    """Chunks of a text in order, as an array of structs.

    Each has its ``first`` and ``last`` line number and its text, ``chunk``. The
    arrays ``above`` and ``below`` have a hash of the next line outside, of the
    next two, and so on, up to :data:`REACH` lines or the next long line.
    """

    def with_lines(lines: Column) -> Column:
        size = F.size(lines)
        numbers = F.sequence(F.lit(0), size - 1)

        def long(number: Column) -> Column:
            return F.length(F.get(lines, number)) >= LONG_LINE_CHARS

        def rolling(number: Column) -> Column:
            return F.when(~long(number), F.xxhash64(F.get(lines, number - 1), F.get(lines, number)))

        def last_lines(places: Column) -> Column:
            least = F.transform(
                F.sequence(F.lit(0), F.greatest(size - WINDOW, F.lit(0))),
                lambda start: F.array_min(F.slice(places, start + 1, WINDOW))["number"],
            )
            fixed = F.filter(numbers, lambda n: (n == size - 1) | long(n) | F.coalesce(long(n + 1), F.lit(False)))
            return F.sort_array(F.array_distinct(F.concat(least, fixed)))

        def outside(next_line: Column, lines_left: Column, first_of: Callable[[Column], Column]) -> Column:
            """Hashes of 1, 2, ... short lines from a chunk's edge on; ``first_of`` gives the first of so many."""
            counts = F.sequence(F.lit(1), F.least(lines_left, F.lit(REACH)))
            short = F.filter(
                counts,
                lambda n: ~F.exists(F.slice(lines, first_of(n) + 1, n), lambda x: F.length(x) >= LONG_LINE_CHARS),
            )
            hashes = F.transform(short, lambda n: F.xxhash64(F.slice(lines, first_of(n) + 1, n)))
            return F.when((lines_left > 0) & ~long(next_line), hashes)

        def chunk(first: Column, last: Column) -> Column:
            return F.struct(
                first.alias("first"),
                last.alias("last"),
                F.array_join(F.slice(lines, first + 1, last - first + 1), "\n").alias("chunk"),
                outside(first - 1, first, lambda n: first - n).alias("above"),
                outside(last + 1, size - 1 - last, lambda n: last + 1).alias("below"),
            )

        def between(last: Column) -> Column:
            return F.transform(last, lambda end, k: chunk(F.coalesce(F.get(last, k - 1) + 1, F.lit(0)), end))

        places = F.transform(numbers, lambda n: F.struct(rolling(n).alias("hash"), n.alias("number")))
        return _with(_with(places, last_lines), between)

    return _with(F.split(text, "\n", -1), with_lines)


def _lines_beyond(shared: DataFrame) -> DataFrame:
    """Lines next to shared chunks that an earlier document has there too: ``doc_id, text_hash, first, last``.

    Only occurrences of one chunk are compared with each other, so 64 bits tell their next lines apart.
    """

    def keyed(hashes: str, side: int, line: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.coalesce(hashes, F.array().cast("array<bigint>")),
            lambda x, k: F.struct(line(k).alias("line"), F.xxhash64("hash", F.lit(side), x).alias("key")),
        )

    above = keyed("above", 0, lambda k: F.col("first") - 1 - k)
    below = keyed("below", 1, lambda k: F.col("last") + 1 + k)
    lines = shared.select("doc_id", "text_hash", F.explode(F.concat(above, below)).alias("x")).select(
        "doc_id", "text_hash", "x.*"
    )
    earliest = lines.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"))
    return (
        lines.join(earliest.where("owner < latest"), "key")
        .where("doc_id > owner")
        .select("doc_id", "text_hash", F.col("line").alias("first"), F.col("line").alias("last"))
    )


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Lines that each document shares with earlier ones: ``doc_id, text_hash, runs``, a run being a first and last line number."""
    chunks = (
        documents.where("doc_id is not null and text is not null")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(line_chunks(F.col("text"))).alias("c"))
        .select("doc_id", "text_hash", "c.*", F.xxhash64("c.chunk").alias("hash"))
    )
    several = (
        chunks.groupBy("hash")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"))
        .where("owner < latest")
        .select("hash", "owner")
    )
    # Equal bytes: the least and the greatest text with a hash are the same.
    same = (
        chunks.select("hash", "chunk")
        .join(several, "hash")
        .groupBy("hash", "owner")
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
        .where("least = greatest")
        .select("hash", "owner")
    )
    shared = stored(chunks.drop("chunk").join(same, "hash"), "shared_chunks")
    document = Window.partitionBy("doc_id", "text_hash")
    return (
        shared.where("doc_id > owner")
        .select("doc_id", "text_hash", "first", "last")
        .unionByName(_lines_beyond(shared))
        .withColumn("before", F.max("last").over(document.orderBy("first").rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("starts", F.when(F.col("first") > F.coalesce("before", F.lit(-2)) + 1, F.col("first")))
        .withColumn("run", F.max("starts").over(document.orderBy("first")))
        .groupBy("doc_id", "text_hash", "run")
        .agg(F.max("last").alias("last"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("run").alias("first"), "last"))).alias("runs"))
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents without repeated passages, plus ``removed_lines`` and ``removed_words``."""
    runs = repeated_passages(documents).select(
        F.col("doc_id").alias("run_doc"), F.col("text_hash").alias("run_hash"), "runs"
    )
    # The text moves once, within its row.
    rows = documents.select(F.struct(*documents.columns).alias("document"), "doc_id", F.xxhash64("text").alias("hash"))
    same = (F.col("doc_id") == F.col("run_doc")) & (F.col("hash") == F.col("run_hash"))

    def lines_of(first: Column, after: Column) -> Column:
        return F.slice(F.col("lines"), first + 1, after - first)

    def removed(run: Column) -> Column:
        return F.array_join(lines_of(run["first"], run["last"] + 1), "\n")

    bounds = F.concat(
        F.array(F.lit(0)), F.flatten(F.transform("runs", lambda run: F.array(run["first"], run["last"] + 1)))
    )
    kept = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size("runs")),
            lambda k: lines_of(
                F.get(F.col("bounds"), 2 * k), F.coalesce(F.get(F.col("bounds"), 2 * k + 1), F.size("lines"))
            ),
        )
    )
    empty = F.array().cast("array<struct<first:int,last:int>>")
    found = (
        rows.join(runs, same, "left")
        .withColumn("lines", F.split("document.text", "\n", -1))
        .withColumn(
            "runs",
            F.filter(F.coalesce("runs", empty), lambda run: word_count(removed(run)) >= RUN_WORDS),
        )
        .withColumn("bounds", bounds)
    )
    new = ("text", "removed_lines", "removed_words")
    columns = [F.col("document")[name].alias(name) for name in documents.columns if name not in new]
    return found.select(
        *columns,
        F.when(F.size("runs") > 0, F.array_join(kept, "\n")).otherwise(F.col("document.text")).alias("text"),
        F.aggregate("runs", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1).alias("removed_lines"),
        F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + word_count(removed(run))).alias("removed_words"),
    )
