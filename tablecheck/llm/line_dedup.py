"""Removes lines that repeat, exactly or nearly, anywhere in the corpus.

Built from Spark's own expressions and joins.  A line is lower-cased and stripped of
punctuation.  Lines that are then equal repeat, however short they are.  Two longer lines may
also be nearly equal.  Those are found in three steps:

* PICKS min-hashes each pick one run of three words, long ones more often.  Each pick is a
  block, and lines meet if they share one.
* As many min-hashes each pick a single word.  One byte of each makes a line's sketch, and lines
  that met are compared only if their sketches have SAME_PICKS bytes in common.
* Edit distance decides.

Minima stay the same when a line occurs again, so blocks and sketches are gathered by the hash
of a line, and no text is shuffled for them.  Of each connected group of lines one occurrence stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.components import connected_components
from tablecheck.session import run_folder

#: Shorter lines repeat only if they are equal.
LEAST_WORDS = 5
#: Least edit similarity of two lines, in percent of the longer one's characters.
PERCENT = 80
#: Up to this number of rows of one or two hashes are broadcast; more go by a shuffle.
BROADCAST_LINES = 4_000_000
#: Min-hashes of word runs, and of words: eight bytes fill a long.
PICKS = 8
SAME_PICKS = 3
#: Lines of larger blocks meet only where they also share a byte of their sketches.
SMALL_BLOCK = 16
#: A SimHash has three bits for each of these sums; each bit's count takes WIDTH bits.
SUMS = 16
WIDTH = 21
#: ASCII controls and punctuation, and the Unicode blocks of general and CJK punctuation.
SEPARATORS = r"\t\x0B\f\r!\"#$%\&'()*+,\-./:;<=>?@\[\\\]\^_`{|}~\u00A0\u00AB\u00B7\u00BB\u2000-\u206F\u3000-\u303F"
#: Two letters in a row of scripts that put no spaces between words, from Thai to Chinese.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF\uF900-\uFAFF])(?=([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF\uF900-\uFAFF]))"


def simhash(hashes: Column) -> Column:
    """Aggregate: each of 3 * SUMS bits as most of a group's hashes have it.

    The bits are those from 0, from WIDTH and from 2 * WIDTH on.  One sum counts three of them
    side by side, so a group may have 2**(WIDTH - 1) - 1 hashes at most.
    """
    ones = F.lit(sum(1 << k for k in range(0, 63, WIDTH)))
    # Adding this to a count sets its highest bit if it is more than half of all.
    lift = ones * ((1 << (WIDTH - 1)) - 1 - F.shiftright(F.count("*"), 1))

    def majority(k: int) -> Column:
        counts = F.sum(F.shiftrightunsigned(hashes, k).bitwiseAND(ones))
        return F.shiftleft(F.shiftrightunsigned(counts + lift, WIDTH - 1).bitwiseAND(ones), k)

    return reduce(Column.bitwiseOR, [majority(k) for k in range(SUMS)])


def words_of(plain: Column) -> Column:
    """The words of a line; where a script puts no spaces between them, all pairs of letters."""
    return F.split(F.regexp_replace(plain, UNSPACED, "$1$2 "), " ")


def lines_of(documents: DataFrame) -> DataFrame:
    """(row, doc_id, place, plain, line) of every line that has a word.

    ``plain`` is the line in lower-case words with one space between them, ``line`` its hash.
    Whole texts are normalised before their lines become rows, so once each; Spark would
    repeat that in a filter which it puts before an explode that isn't an outer one.
    """
    texts = documents.select(
        _row().alias("row"), "doc_id", F.regexp_replace(F.lower("text"), f"[{SEPARATORS}]+ *", " ").alias("text")
    )
    single = F.when(F.contains("text", F.lit("  ")), F.regexp_replace("text", "  +", " ")).otherwise(F.col("text"))
    lines = texts.select("row", "doc_id", F.posexplode_outer(F.split(single, "\n")).alias("place", "line"))
    plain = lines.select("row", "doc_id", "place", F.trim("line").alias("plain"))
    return plain.where("plain <> ''").withColumn("line", F.xxhash64("plain"))


def picks(hashes: Column, lift: Column) -> list[Column]:
    """Aggregates: PICKS min-hashes.  Each takes the hash that is nearest to a number of its own.

    These numbers are spread evenly, so that different ones seldom pick the same.  A small
    ``lift`` brings a hash nearer.
    """
    step = (1 << 64) // PICKS
    numbers = [k * step + 0x9E3779B97F4A7C15 * (k + 1) % step for k in range(PICKS)]
    signed = [n - (1 << 64) if n >> 63 else n for n in numbers]
    return [F.min(F.shiftrightunsigned(hashes.bitwiseXOR(F.lit(n)), 12) * lift) for n in signed]


def line_blocks(lines: DataFrame) -> DataFrame:
    """(line, chars, sketch, blocks) of the lines with LEAST_WORDS words, each once."""
    split = lines.select("line", F.length("plain").alias("chars"), words_of(F.col("plain")).alias("words"))
    # Spark would split each line again in a filter before an explode that isn't an outer one.
    words = split.select("line", "chars", "words", F.posexplode_outer("words").alias("at", "word"))
    second, third = F.get("words", F.col("at") + 1), F.get("words", F.col("at") + 2)
    length = F.length("word")
    hashed = words.select(
        "line",
        "chars",
        "at",
        F.xxhash64("word").alias("one"),
        (1 / (length + 1)).alias("lift"),
        F.xxhash64("word", second, third).alias("run"),
        (1 / (length + F.coalesce(F.length(second), F.lit(0)) + F.coalesce(F.length(third), F.lit(0)) + 1)).alias("run_lift"),
    )
    picked = hashed.groupBy("line").agg(
        F.min("chars").alias("chars"),
        F.max("at").alias("last"),
        *[pick.alias(f"word{k}") for k, pick in enumerate(picks(F.col("one"), F.col("lift")))],
        *[pick.alias(f"run{k}") for k, pick in enumerate(picks(F.col("run"), F.col("run_lift")))],
    )
    sketch = [F.shiftleft(F.xxhash64(f"word{k}").bitwiseAND(F.lit(255)), 8 * k) for k in range(PICKS)]
    # Six bytes tell blocks apart, and take less room than eight.  Lines that meet by chance are compared like others.
    blocks = [F.shiftrightunsigned(F.xxhash64(F.lit(k), f"run{k}"), 16) for k in range(PICKS)]
    longer = picked.where(F.col("last") >= LEAST_WORDS - 1)
    return longer.select("line", "chars", reduce(Column.bitwiseOR, sketch).alias("sketch"), F.array(*blocks).alias("blocks"))


def _bytes(sketch: Column) -> list[Column]:
    return [F.shiftrightunsigned(sketch, 8 * k).bitwiseAND(F.lit(255)) for k in range(PICKS)]


def may_be_alike(chars: Column, length: Column, sketch: Column, other: Column) -> Column:
    """Whether two lines need to be compared, by their lengths and, if they have any, their sketches."""
    same = reduce(Column.__add__, [(b == 0).cast("int") for b in _bytes(sketch.bitwiseXOR(other))])
    return (F.least(chars, length) * 100 >= F.greatest(chars, length) * PERCENT) & F.coalesce(same >= SAME_PICKS, F.lit(True))


def _stored(table: DataFrame, path: str) -> DataFrame:
    """The table, written and read again."""
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _broadcast_if_few(table: DataFrame, numbers: Column | None = None) -> DataFrame:
    """Marked for broadcast if it is small: by its rows, or by the numbers that each row holds."""
    size = table.agg(F.count("*") if numbers is None else F.sum(numbers)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_LINES else table


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def alike_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links (line, other) that connect all lines alike that share a block and SAME_PICKS bytes of
    their sketches.  ``blocks`` has each line once; without a ``sketch``, the block is enough.

    Each line is first compared with the smallest line of one of its blocks.  Lines that this does
    not connect to the smallest one of a block are then compared with all others there, so a
    block of many copies needs few comparisons and no two such lines stay apart.
    """
    folder = run_folder(lines.sparkSession, "line-dedup")
    sketch = F.col("sketch") if "sketch" in blocks.columns else F.lit(None).cast("long")
    keys = blocks.select("line", "chars", sketch.alias("sketch"), F.explode(F.array_distinct("blocks")).alias("block"))
    # Most blocks hold a single line, so they are found by counts alone, without any line's hash.
    shared = _broadcast_if_few(keys.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").checkpoint())
    members = _stored(keys.join(shared, "block"), f"{folder}/members")
    firsts = members.groupBy("block").agg(F.min(F.struct("line", "chars", "sketch")).alias("first"))
    members = _stored(members.join(firsts, "block"), f"{folder}/with-first")
    near = members.where(may_be_alike(F.col("chars"), F.col("first.chars"), F.col("sketch"), F.col("first.sketch")))
    found = _alike(lines, near.groupBy("line").agg(F.min("first.line").alias("other")).where("line > other")).checkpoint()

    names = _broadcast_if_few(connected_components(found).checkpoint())
    named = (
        members.withColumn("first", F.col("first.line"))
        .join(names.withColumnsRenamed({"node": "line", "component": "own"}), "line", "left")
        .join(names.withColumnsRenamed({"node": "first", "component": "main"}), "first", "left")
        .withColumns({"own": F.coalesce("own", "line"), "main": F.coalesce("main", "first")})
    )
    # Lines that need to be compared agree on SAME_PICKS bytes of their sketches, so on one of any six.
    parts = F.array(*[(b + 256 * k + 1).cast("int") for k, b in enumerate(_bytes(F.col("sketch"))[SAME_PICKS - 1 :])])
    part = F.when((F.col("n") > SMALL_BLOCK) & F.col("sketch").isNotNull(), parts).otherwise(F.array(F.lit(0)))
    named = named.select("block", F.explode(part).alias("part"), "line", "chars", "sketch", "own", (F.col("own") != F.col("main")).alias("apart"))
    others = named.withColumnsRenamed({"line": "other", "chars": "length", "sketch": "second", "own": "group", "apart": "too"})
    met = named.where("apart").join(others, ["block", "part"]).where("own <> group and (not too or line > other)")
    met = met.where(may_be_alike(F.col("chars"), F.col("length"), F.col("sketch"), F.col("second")))
    pairs = met.select(F.greatest("line", "other").alias("line"), F.least("line", "other").alias("other")).distinct()
    return found.unionByName(_alike(lines, pairs))


def in_symbols(words: Column) -> Column:
    """A line with one letter for each word, so that words are compared as quickly as letters."""
    codes = F.transform(words, lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(0x8000)) + 0x1000))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def few_words_differ(most_edits: Column) -> Column:
    """Whether changing whole words already makes one line the other within the limit.

    So many changed words take at most the letters of the longest ones, with a space each.  For
    long lines this saves an edit distance of letters, which takes the square of their length.
    """
    lengths = F.sort_array(F.concat("lengths", "second_lengths"), asc=False)
    changed = F.levenshtein("symbols", "second_symbols")

    def within(n: Column) -> Column:
        return F.aggregate(F.slice(lengths, 1, n), F.lit(0), lambda total, length: total + length + 1) <= most_edits

    return F.exists(F.array(changed), within)


def _alike(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (line, other) whose texts are alike, as ``a`` and ``b``."""
    pairs = pairs.checkpoint()
    wanted = _broadcast_if_few(pairs.select("line").union(pairs.select("other")).distinct().checkpoint())
    texts = lines.select("line", "plain").join(wanted, "line", "left_semi").dropDuplicates(["line"])
    words = words_of(F.col("plain"))
    texts = texts.withColumns({"symbols": in_symbols(words), "lengths": F.transform(words, F.length)})
    texts = _stored(texts, f"{run_folder(lines.sparkSession, 'line-dedup')}/texts")
    longest = F.greatest(F.length("plain"), F.length("second"))
    most_edits = F.floor(longest * (100 - PERCENT) / 100).cast("int")
    others = {"line": "other", "plain": "second", "symbols": "second_symbols", "lengths": "second_lengths"}
    return (
        pairs.join(texts, "line")
        .join(texts.withColumnsRenamed(others), "other")
        .where(F.least(F.length("plain"), F.length("second")) * 100 >= longest * PERCENT)
        .withColumn("most_edits", most_edits)
        .where(few_words_differ(F.col("most_edits")) | F.expr("levenshtein(plain, second, most_edits) >= 0"))
        .select(F.col("line").alias("a"), F.col("other").alias("b"))
    )


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(row, places): the positions of each document's lines that occur elsewhere before.

    The occurrence with the smallest doc_id, then the first in its text, is the one that
    stays.  ``row`` is a hash of doc_id and text.
    """
    folder = run_folder(documents.sparkSession, "line-dedup")
    lines = _stored(lines_of(documents), f"{folder}/lines")
    near = alike_lines(lines, _stored(line_blocks(lines), f"{folder}/blocks"))
    groups = connected_components(near).withColumnRenamed("node", "line")

    place = F.struct("doc_id", "row", "place")
    grouped = lines.select("row", "doc_id", "place", "line").join(groups, "line", "left")
    grouped = grouped.select("row", "doc_id", "place", F.coalesce("component", "line").alias("group"))
    several = grouped.groupBy("group").agg(F.min(place).alias("stays"), F.count("*").alias("n")).where("n > 1")
    return (
        grouped.join(several.select("group", "stays"), "group")
        .where(place != F.col("stays"))
        .groupBy("row")
        .agg(F.collect_set("place").alias("places"))
    )


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without lines that occur elsewhere before, and ``n_removed`` for each.

    All rows and columns stay; only ``text`` changes.  Lines without a word always
    stay, as do null and empty texts.  Rows that repeat a doc_id and its text are
    treated alike, as one document.
    """
    columns = [c for c in documents.columns if c != "n_removed"]
    gone = repeated_lines(documents).withColumnsRenamed({"row": "__row", "places": "__places"}).checkpoint()
    gone = _broadcast_if_few(gone, F.size("__places") + 4)
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__places", i))
    text = F.when(F.col("__places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return documents.select(*columns, _row().alias("__row")).join(gone, "__row", "left").select(
        *[text.alias(c) if c == "text" else F.col(c) for c in columns],
        F.coalesce(F.size("__places"), F.lit(0)).alias("n_removed"),
    )
