"""Line-first cleaning: judge lines, drop the bad ones, then judge the document.

Every line is tested by itself for odd punctuation, navigation and boilerplate.
Lines that fail are removed, and a document is rejected when too little of it is
left, or when it is short or repeats itself.  Everything is computed inside the
row, so the job has no shuffle and its memory need is one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.text import BLANKS, words_between

SYMBOLS = r"[#*$%&|<>]"
HAS_WORD = r"[^\x20\x09-\x0D]"
# Marks that follow each other or stand in bulk: "!!", "***", "$$$".
PUNCTUATION_RUNS = r"[!?#*$%&=~^_]{2,}"
# Marks that part the entries of menus and breadcrumbs.
ENTRY_MARKS = r"[|»›•·]|(?<=\s)[<>](?=\s)"
# Phrases of site furniture; they condemn a line only while it is short.
BOILERPLATE = (r"(?i)\b(accept (all )?cookies|we use cookies|cookie (policy|settings)|privacy policy|"
               r"terms (of (use|service)|and conditions)|all rights reserved|click here|read more|"
               r"sign (in|up)|log ?in|subscribe (now|to our)|enable javascript|share (this|on)|"
               r"skip to (main )?content|back to top|lorem ipsum)\b")
BOILERPLATE_MAX_WORDS = 20
MARKS_PER_WORD = 0.25
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MIN_KEPT_SHARE = 0.5
ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "kept_share", "kept")


def _line_fails(line: Column) -> Column:
    n_words = F.size(F.split(F.trim(line), BLANKS, -1))
    crowded = lambda pattern: F.regexp_count(line, F.lit(pattern)) > MARKS_PER_WORD * n_words
    return ((line.rlike(PUNCTUATION_RUNS) & crowded(PUNCTUATION_RUNS))
            | (line.rlike(ENTRY_MARKS) & crowded(ENTRY_MARKS))
            | (line.rlike(BOILERPLATE) & (n_words <= BOILERPLATE_MAX_WORDS)))


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the verdict, the cleaned text and the counts behind them to every row.

    Added columns: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words inside three-word windows that the text
    holds at least twice), ``base_failed``, ``kept_share`` (share of word
    characters on lines that passed), ``kept`` and ``clean_text``.

    A null or blank text has no words, so it fails and is not kept; its clean
    text is null or its blank lines.  Rows are judged one by one, so repeated
    rows get equal verdicts; an empty table gives an empty result.  Input columns
    stay as they are, except that one with the name of an added column is replaced.
    """
    own = [c for c in docs.columns if c not in ADDED]
    # The input row travels as one column, so that none of its names can clash.
    t = F.col("_text")
    split = docs.select(
        F.struct(*own).alias("_row"), F.col(text).alias("_text"), words_between(F.col(text), BLANKS).alias("_words"),
        F.split(F.col(text), "\n", -1).alias("_lines"))
    # A window's key is its hash in the high bits and its place in the low bits, so
    # that sorting plain numbers brings equal windows together.
    measured = split.select(
        "_row", "_text", "_lines", F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.length(F.bin(F.size("_words"))).alias("_bits"),
        F.filter("_lines", lambda x: x.rlike(HAS_WORD)).alias("_full"),
        F.filter("_lines", lambda x: ~_line_fails(x)).alias("_good"),
        F.expr("""sort_array(slice(transform(_words, (w, i) ->
            shiftleft(xxhash64(w, get(_words, i + 1), get(_words, i + 2)), length(bin(size(_words))))
            | cast(i as bigint)), 1, greatest(size(_words) - 2, 0)))""").alias("_keys"))
    twice = measured.withColumn("_places", F.expr("""sort_array(transform(
        filter(_keys, (k, i) -> coalesce(shiftright(k, _bits) = shiftright(get(_keys, i - 1), _bits), false)
                             or coalesce(shiftright(k, _bits) = shiftright(get(_keys, i + 1), _bits), false)),
        k -> k & (shiftleft(1L, _bits) - 1)))"""))
    n_repeat = F.expr("""aggregate(transform(_places, (p, i) ->
        least(3L, coalesce(get(_places, i + 1) - p, 3L))), 0L, (a, b) -> a + b)""")
    # The values leave a generator, so that a filter on them is not moved below the
    # work they come from and run it again for every use.
    values = F.struct(
        "n_words", "word_chars",
        F.coalesce(F.regexp_count(t, F.lit(SYMBOLS)), F.lit(0)).cast("bigint").alias("n_symbols"),
        F.coalesce(F.size("_full") - F.size(F.array_distinct("_full")), F.lit(0)).cast("bigint")
        .alias("n_dup_lines"),
        n_repeat.alias("n_repeat_words"), F.array_join("_good", "\n").alias("clean_text"))
    counted = twice.select("_row", F.explode_outer(F.array(values)).alias("_values")).select("_row", "_values.*")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    left = F.length(F.regexp_replace("clean_text", BLANKS, ""))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept_share", F.coalesce(left / F.nullif("word_chars", F.lit(0)), F.lit(0.0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("kept_share") >= MIN_KEPT_SHARE))
            .select("_row.*", *ADDED))
