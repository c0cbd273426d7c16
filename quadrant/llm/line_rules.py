"""Cleaning by rules on single lines, then on what they leave of the document.

A line fails as navigation (many short items between separators), as boilerplate
(licence, copyright, cookie and similar notices) or for its marks (long without
any closing punctuation, mostly symbols, or shouted).  Failed lines are removed; a
document that loses too large a part of its text, has under ten words, or repeats
itself too much is rejected.  Everything is built-in column functions within one
row, so a scan does all of the work and nothing is shuffled.

A null text has no words and is rejected, like an empty one; rows are judged one
by one, so repeated rows and null keys all appear; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT, MAX_LOST = 10, 20, 0.5
# marks that end a sentence: before a blank or the line's end in scripts with blanks after them, anywhere in others
SENTENCE_END = r"""[.!?…:;।॥؟؛۔։።፧။។]["'”’»)\]]*(\s|$)|[。！？；：｡།]"""
BOILERPLATE = (r"(?i)^\W*(all rights reserved|copyright\b|\(c\) \d{4}|released under|licensed under|this work is licensed"
               r"|.*\b(cookie policy|privacy policy|terms of (use|service)|enable javascript|subscribe to our|sign up for)\b)")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE), "")


def count_of(text: Column, marks: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, marks, ""))


def joined(left: str, right: str, shift: int) -> Column:
    """Hashes of each item of ``left`` with the item ``shift`` places further on in ``right``."""
    return F.zip_with(left, F.slice(right, F.lit(shift + 1), F.greatest(F.lit(0), F.size(right) - shift)),
                      lambda a, b: F.xxhash64(a, b))


def repeated_words(windows: Column) -> Column:
    """Words inside five-word windows that occur at least twice.

    Equal windows meet in sorted order; the places of those with a twin then
    cover five words each, less where the next one starts earlier.
    """
    distinct = F.size(F.array_distinct(windows)) == F.size(windows)

    def places(w: Column) -> Column:
        order = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # a run of equal hashes: take every place whose neighbour has the same hash
        twin = F.filter(F.zip_with(
            F.zip_with(order, F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.slice(order, 1, F.size(order) - 1)),
                       lambda a, b: F.struct(a.alias("a"), (a["h"] == b["h"]).alias("same"))),
            F.slice(order, 2, F.size(order)),
            lambda x, c: F.when(F.coalesce(x["same"], F.lit(False)) | F.coalesce(x["a"]["h"] == c["h"], F.lit(False)), x["a"]["i"])),
            lambda i: i.isNotNull())
        return F.sort_array(twin)

    start = F.struct(F.lit(-5).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(places(windows), start,
                          lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(5), i - acc["last"])).alias("n")),
                          lambda acc: acc["n"])
    return F.when(distinct, F.lit(0)).otherwise(covered)


def line_fails(line: Column, n_words: Column) -> Column:
    """True for navigation, boilerplate and badly marked lines; lines without a word pass."""
    navigation = count_of(line, "|›»•") >= F.greatest(F.lit(3), n_words / 5)
    symbols = count_of(line, SYMBOLS + "{}[]~^=_\\") * 4 > n_words * 2
    shouted = (n_words >= 3) & (count_of(line, "!") * 3 > n_words) | \
        (F.char_length(line) >= 30) & (F.upper(line) == line) & (F.lower(line) != line)
    unclosed = (n_words >= 30) & ~line.rlike(SENTENCE_END)
    return (n_words > 0) & (navigation | symbols | shouted | unclosed | line.rlike(BOILERPLATE))


def clean(docs: DataFrame, *, key: str = "doc_id", text: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """A row per document: its counts, cleaned_text, lost (share of characters removed), base_failed and kept."""
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # the words of a text are those of its lines, so each line is split once
    lines = source.select("key", "text", F.transform(
        F.split("text", "\n"), lambda x: F.struct(x.alias("line"), words_of(x).alias("words"))).alias("lines"))
    split = lines.select("key", "text", "lines", F.flatten("lines.words").alias("words"),
                         F.filter("lines", lambda x: F.size(x["words"]) > 0)["line"].alias("full"))
    # a hash of each five-word window, from those of one, two and four words
    split = (split.withColumn("one", F.transform("words", lambda w: F.xxhash64(w))).withColumn("two", joined("one", "one", 1))
             .withColumn("four", joined("two", "two", 2)).withColumn("five", joined("four", "one", 4))
             .withColumn("windows", F.slice("five", F.lit(1), F.greatest(F.lit(0), F.size("words") - 4))))
    counted = split.select(
        "key", "text", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("lines", lambda x: ~line_fails(x["line"], F.size(x["words"])))["line"], "\n").alias("cleaned_text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = 1 - F.char_length("cleaned_text") / F.greatest(F.char_length("text"), F.lit(1))
    judged = counted.withColumns({"lost": lost, "base_failed": failed})
    return judged.select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & (F.col("lost") <= max_lost)).alias("kept"),
                         "lost", "cleaned_text")
