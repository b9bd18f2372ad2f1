"""Line-first cleaning: drop the lines that aren't prose, then the texts that lose too much.

Every line is held against rules for punctuation, navigation and boilerplate. Lines that fail are
taken out; a text is rejected if these hold more than a given share of its characters, if it is
short, or if it mostly repeats itself. All of it is DataFrame expressions on one row at a time, so there is no
shuffle, and memory follows the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 3  # words that are looked for again in the text
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
MOST_LOST = 50  # per cent of the characters

LONG_LINE = 150  # characters
MARKS = r"[.,;:!?…。、，！？；：।؟،]"
SHOUTS = r"[!?]{2,}"
CAPITALS = r"\p{Lu}{2,}"
SIGNS = r"[#*$%&|<>»«·/\\!?]+"
DIVIDERS = r"[|»«>·/\\](?=[\x20\t]|$)"  # signs that stand between the entries of a menu or path
# Phrases of legal notes, consent banners and page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy", "use cookies", "uses cookies",
    "accept cookies", "enable javascript", "javascript is disabled", "click here", "sign up for", "subscribe to our",
    "skip to content", "skip to main content", "back to top", "powered by", "share on facebook", "share on twitter",
    "licensed under", "lorem ipsum", "alle rechte vorbehalten", "datenschutzerklärung", "tous droits réservés",
    "politique de confidentialité", "todos los derechos reservados", "política de privacidad",
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that the array ``words`` holds twice or more.

    Runs are compared by hashes of 48 bits at least, within one array only. Hash and place of a run share one
    number, which sorts much faster than a pair; only arrays of over 65,535 words need pairs.
    """
    hashed = lambda word, at: F.xxhash64(word, *(F.get(words, at + k) for k in range(1, WINDOW)))
    packed = F.transform(words, lambda word, at: F.shiftleft(hashed(word, at), 16).bitwiseOR(at.cast("long")))
    pairs = F.transform(words, lambda word, at: F.struct(hashed(word, at).alias("hash"), at.cast("long").alias("at")))
    in_order = lambda runs: F.sort_array(F.slice(runs, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))))

    def packed_twice(s: Column) -> Column:  # runs with one hash differ in the last 16 bits only
        equal = lambda run, k: (run.bitwiseOR(F.lit(0xFFFF)) >= F.get(s, k + 1)) | (run.bitwiseAND(F.lit(-0x10000)) <= F.get(s, k - 1))
        return F.transform(F.filter(s, equal), lambda run: run.bitwiseAND(F.lit(0xFFFF)))

    def paired_twice(s: Column) -> Column:
        equal = lambda run, k: (run["hash"] == F.get(s, k + 1)["hash"]) | (run["hash"] == F.get(s, k - 1)["hash"])
        return F.transform(F.filter(s, equal), lambda run: run["at"])

    def covered(starts: Column) -> Column:  # every word counts once, for the last run that begins before it
        new = F.transform(starts, lambda at, k: F.coalesce(F.least(F.get(starts, k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(new, F.lit(0).cast("long"), lambda n, x: n + x)

    twice = F.when(F.size(words) < 1 << 16, _let(in_order(packed), packed_twice)).otherwise(_let(in_order(pairs), paired_twice))
    return _let(F.sort_array(twice), covered)


def line_fault(line: Column) -> Column:
    """'punctuation', 'navigation' or 'boilerplate' for a line that fails the rule of this name, else null.

    Shares are of the line's characters. Navigation: two dividers or more, and one in 50. Punctuation: over 5 %
    symbols, over 5 % repeated exclamation or question marks, over 40 % runs of capitals, or no mark at all in a
    line of ``LONG_LINE``. Boilerplate: a known phrase in a line of twice ``LONG_LINE`` at most.
    """
    size = F.length(line)
    held = lambda pattern: size - F.length(F.regexp_replace(line, pattern, ""))
    known = _let(F.lower(line), lambda low: reduce(or_, (low.contains(phrase) for phrase in BOILERPLATE)))
    # most lines hold so few of these signs that no rule about them can fail
    noisy = (held(SIGNS) * 50 >= size) | (held(CAPITALS) * 10 > size * 4)
    return (F.when(noisy & (held(DIVIDERS) >= F.greatest(F.lit(2), size / 50)), "navigation")
            .when(noisy & ((held(SYMBOLS) * 20 > size) | (held(SHOUTS) * 20 > size) | (held(CAPITALS) * 10 > size * 4)), "punctuation")
            .when((size >= LONG_LINE) & ~line.rlike(MARKS), "punctuation")
            .when((size <= 2 * LONG_LINE) & known, "boilerplate"))


def clean_lines(docs: DataFrame, least_words: int = LEAST_WORDS, most_repeated: int = MOST_REPEATED, most_lost: int = MOST_LOST,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its measures, its verdict and what is left of its text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier one), ``n_repeat_words`` (words in three-word runs that occur again);
    ``base_failed``: too few words, or more than ``most_repeated`` per cent of them repeated;
    ``n_lost_lines`` and ``lost_chars``: what the line rules took out; ``kept``: neither ``base_failed`` nor more than
    ``most_lost`` per cent of the characters lost; ``clean_text``: the other lines. A null text counts as empty, and
    an empty text fails. Repeated rows each get their result. Other columns of ``docs`` are ignored.
    """
    size = lambda items: F.size(items).cast("long")
    without = lambda pattern: F.length(F.regexp_replace("text", pattern, ""))
    spaced = reduce(lambda t, mark: F.replace(t, F.lit(mark), F.lit(" ")), "\t\n\x0b\f\r", F.col("text"))
    full = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    checked = F.transform(F.split("text", "\n"), lambda line: F.struct(line.alias("line"), line_fault(line).isNull().alias("good")))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumns({
        "words": _let(F.filter(F.split(spaced, " "), lambda w: w != ""), lambda w: F.struct(
            size(w).alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"), repeated_words(w).alias("again"))),
        "lines": checked, "full": full})
    rows = rows.withColumns({
        "n_words": F.col("words.n"), "n_repeat_words": F.col("words.again"), "clean": F.filter("lines", lambda x: x["good"]), "lost": F.filter("lines", lambda x: ~x["good"])})
    rows = rows.withColumn("lost_chars", F.aggregate("lost", F.lit(0).cast("long"), lambda n, x: n + F.length(x["line"])))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return rows.select(
        F.col("id").alias(id_col), "n_words", F.col("words.chars").alias("word_chars"),
        (F.length("text") - without(SYMBOLS)).cast("long").alias("n_symbols"), (size("full") - size(F.array_distinct("full"))).alias("n_dup_lines"),
        "n_repeat_words", failed.alias("base_failed"), size("lost").alias("n_lost_lines"), "lost_chars",
        (~failed & (100 * F.col("lost_chars") <= most_lost * F.length("text"))).alias("kept"),
        F.array_join(F.transform("clean", lambda x: x["line"]), "\n").alias("clean_text"))
