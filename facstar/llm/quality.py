"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Every measure is computed from the whole text with built-in functions only, so the filter runs
inside the JVM as part of the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "with", "for", "as",
    "le", "la", "les", "de", "des", "et", "un", "une", "dans", "pour",
    "der", "die", "das", "und", "ist", "von", "ein", "eine", "mit", "zu",
    "el", "los", "las", "que", "en", "una", "por", "con", "para", "del",
)


@dataclass(frozen=True)
class Threshold:
    """A document passes if `measure` (SQL over the columns of `measures`) is within the limits."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


# Limits of published web-text filters, wide enough for all four languages of the stop words.
THRESHOLDS = (
    Threshold("word_length", "word_chars / n_words", 2.5, 12),
    Threshold("symbols_per_word", "n_symbols / n_words", most=0.25),
    Threshold("stop_words", "n_stop_words", least=2),
    Threshold("duplicate_lines", "n_dup_lines / n_lines", most=0.5),
)

# Hash of the three words from word i on; different words with the same hash are still told apart.
WINDOW_HASH = "xxhash64(quality_words[i], quality_words[i + 1], quality_words[i + 2])"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the measures of `docs.text` to it; columns of the same names are replaced.

    n_words, word_chars (characters in words), n_symbols, n_lines (lines with a word), n_dup_lines
    (those equal to an earlier line), n_repeat_words (words in three-word windows that occur twice
    or more) and n_stop_words (distinct ones). A null or empty text has none of these.
    """
    text = F.coalesce("text", F.lit(""))
    ascii_blank = F.translate(text, WHITE_SPACE[1:], " " * (len(WHITE_SPACE) - 1))
    split = docs.withColumns({
        "word_chars": F.length(F.translate(text, WHITE_SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "quality_words": F.array_remove(F.split(ascii_blank, " "), ""),
        "quality_lines": F.filter(
            F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != ""
        ),
    })
    sized = split.withColumns({
        "n_words": F.size("quality_words").cast("long"),
        "n_lines": F.size("quality_lines").cast("long"),
        "n_dup_lines": (F.size("quality_lines") - F.size(F.array_distinct("quality_lines"))).cast("long"),
        "n_stop_words": F.size(
            F.array_intersect("quality_words", F.array(*map(F.lit, STOP_WORDS)))
        ).cast("long"),
    })
    # Sorted by hash, and by the words themselves only where hashes are equal.
    windows = sized.withColumn("quality_windows", F.expr(f"""
        sort_array(if(n_words < 3, array(), transform(sequence(0, int(n_words) - 3), i -> named_struct(
            'hash', {WINDOW_HASH}, 'a', quality_words[i], 'b', quality_words[i + 1], 'c', quality_words[i + 2], 'place', bigint(i)))))
    """))
    same = "x.hash = {0}.hash and x.a = {0}.a and x.b = {0}.b and x.c = {0}.c"
    repeats = windows.withColumn("quality_repeats", F.expr(f"""
        sort_array(transform(
            filter(quality_windows, (x, i) ->
                (i > 0 and {same.format("quality_windows[i - 1]")})
                or (i < size(quality_windows) - 1 and {same.format("quality_windows[i + 1]")})),
            x -> x.place))
    """))
    covered = F.expr("""
        aggregate(quality_repeats, named_struct('words', 0L, 'next', 0L),
            (a, i) -> named_struct('words', a.words + i + 3 - greatest(i, a.next), 'next', i + 3),
            a -> a.words)
    """)
    # Spark moves filters below computed columns and computes those again there, inside out and for
    # every word. It doesn't do so where a column depends on the partition, as this one seems to.
    held = F.when(F.spark_partition_id() >= 0, covered)
    return repeats.withColumn("n_repeat_words", held).drop(
        "quality_words", "quality_lines", "quality_windows", "quality_repeats"
    )


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def passes(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """The table of thresholds as one condition; only asked of texts that have words."""
    checks = F.lit(True)
    for t in thresholds:
        value = F.expr(t.measure)
        if t.least is not None:
            checks = checks & (value >= t.least)
        if t.most is not None:
            checks = checks & (value <= t.most)
    return F.when(base_failed(), False).otherwise(checks)


def quality_report(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Measures and verdict for every row of `docs` (doc_id, text)."""
    return with_measures(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), passes(thresholds).alias("kept"), "n_stop_words", "n_lines",
    )


def keep_good_documents(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The rows of `docs` that pass, with the columns they came with."""
    measured = with_measures(docs.select(F.struct("*").alias("document"), "text"))
    return measured.where(passes(thresholds)).select("document.*")
