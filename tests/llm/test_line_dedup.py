"""Line deduplication on small made-up texts."""

import random

from pyspark.sql import functions as F

from tablecheck.llm import line_dedup

LONG = "the quick brown fox jumps over the lazy dog near the old river bank today"


def clean(spark, rows):
    docs = spark.createDataFrame([(d, t, 5) for d, t in rows], "doc_id long, text string, row int").repartition(3)
    return sorted(((r["doc_id"], r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_lines(docs).collect()), key=str)


def test_one_occurrence_of_each_group_stays(spark):
    near = LONG.replace("fox", "cat")
    rows = [
        (1, f"{LONG}\nshort line\nAn own line of document number one"),
        (2, f"short line\n{LONG.upper()}!\nsomething else that only document two says"),
        (3, f"{near}\n{LONG}\n"),
        (4, None),
        (5, ""),
        (None, "a row without an id has a line of its own"),
    ]
    assert clean(spark, rows) == sorted(
        [
            (1, rows[0][1], 0),
            (2, "something else that only document two says", 2),
            (3, "", 2),
            (4, None, 0),
            (5, "", 0),
            (None, rows[5][1], 0),
        ],
        key=str,
    )


def test_lines_with_several_edited_words_are_found(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = []
    for edits in (2, 3, 4, 5):
        for _ in range(60):
            line = rng.choices(words, k=6 * edits)
            near = list(line)
            for at in rng.sample(range(len(line)), edits):
                near[at] = rng.choice(words)
            a, b = " ".join(line), " ".join(near)
            rows += [(len(rows), a), (len(rows) + 1, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    both = docs.alias("a").join(docs.alias("b"), F.expr("a.doc_id < b.doc_id and levenshtein(a.text, b.text) * 5 <= greatest(length(a.text), length(b.text))"))
    alike = {r[0] for r in both.select("b.doc_id").collect()}
    removed = {d for d, _, n in clean(spark, rows) if n}
    assert len(alike) > 150 and removed <= alike
    assert len(removed) >= 0.97 * len(alike)


def test_a_repeated_line_has_its_blocks_once(spark):
    docs = spark.createDataFrame([(k, f"{LONG}\n{k} is the number of this document") for k in range(20)], "doc_id long, text string")
    blocks = line_dedup.line_blocks(line_dedup.lines_of(docs)).collect()
    assert len(blocks) == len({r["line"] for r in blocks}) == 21


def test_blocks_take_six_bytes(spark):
    docs = spark.createDataFrame([(k, f"{LONG}\n{k} is the number of this document") for k in range(20)], "doc_id long, text string")
    blocks = line_dedup.line_blocks(line_dedup.lines_of(docs)).select(F.explode("blocks").alias("block"))
    assert blocks.where("block < 0 or block >= 281474976710656").count() == 0 < blocks.count()


def test_a_line_has_eight_blocks_however_long(spark):
    docs = spark.createDataFrame([(1, LONG), (2, " ".join(f"{LONG} {k}" for k in range(99)))], "doc_id long, text string")
    blocks = line_dedup.line_blocks(line_dedup.lines_of(docs)).select(F.size("blocks")).collect()
    assert [n for n, in blocks] == [8, 8]


def test_few_changed_words_never_hide_too_many_edits(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 12))) for _ in range(400)]
    rows = []
    for changes in range(12):
        for _ in range(20):
            line = rng.choices(words, k=30)
            near = [rng.choice(words) if rng.random() * 30 < changes else w for w in line]
            rows.append((" ".join(line), " ".join(near[rng.randint(0, 1) :])))
    pairs = spark.createDataFrame(rows, "plain string, second string")
    a, b = line_dedup.words_of(F.col("plain")), line_dedup.words_of(F.col("second"))
    pairs = pairs.withColumns({"symbols": line_dedup.in_symbols(a), "second_symbols": line_dedup.in_symbols(b)})
    pairs = pairs.withColumns({"lengths": F.transform(a, F.length), "second_lengths": F.transform(b, F.length)})
    close = line_dedup.few_words_differ(F.lit(40))
    found = pairs.select(close.alias("close"), F.levenshtein("plain", "second").alias("edits")).collect()
    assert all(r["edits"] <= 40 for r in found if r["close"]) and sum(r["close"] for r in found) > 40


def test_alike_lines_meet_though_the_first_of_their_block_is_unlike(spark):
    lines = {1: "a b c d e one two three four five", 2: "z y x w v six seven eight nine ten", 3: "z y x w v six seven eight nine tin"}
    table = spark.createDataFrame(list(lines.items()), "line long, plain string")
    blocks = spark.createDataFrame([(k, len(t), [7]) for k, t in lines.items()], "line long, chars int, blocks array<long>")
    assert [tuple(r) for r in line_dedup.alike_lines(table, blocks).collect()] == [(3, 2)]


def test_short_lines_and_scripts_without_spaces(spark):
    chinese = "我们在河边的老房子里住了很多年每天早上都能听见鸟叫"
    rows = [(1, f"Read more\n---\n{chinese}"), (2, f"read more!\n---\n{chinese}"), (3, chinese.replace("老", "新")), (4, "Read less")]
    assert clean(spark, rows) == [(1, rows[0][1], 0), (2, "---", 2), (3, "", 1), (4, "Read less", 0)]


def test_simhash_takes_the_majority_of_each_bit(spark):
    for hashes in ([0x0F, 0x35, -1, 1 << 62, -(1 << 63) + 5], [0x0F, 0x35], [-1] * 300 + [7] * 299, [12345678901234567]):
        places = [k + first for k in range(line_dedup.SUMS) for first in range(0, 63, line_dedup.WIDTH)]
        bits = sum((sum(h >> k & 1 for h in hashes) * 2 > len(hashes)) << k for k in places)
        table = spark.createDataFrame([(h,) for h in hashes], "h long").repartition(3)
        assert table.agg(line_dedup.simhash(F.col("h"))).first()[0] == bits


def test_very_long_line_and_empty_table(spark):
    words = " ".join(f"w{i}" for i in range(3000))
    assert clean(spark, [(1, words), (2, words + " more")]) == [(1, words, 0), (2, "", 1)]
    assert clean(spark, [(1, "")]) == [(1, "", 0)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.remove_repeated_lines(empty).count() == 0
