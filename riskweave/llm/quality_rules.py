"""Quality rules whose limits follow the corpus.

A few fixed rules reject documents that are no prose at all.  The others
compare a document with its own language and source: Spark summarises each
measure there in a quantile sketch, and a document fails when it lies further
above the median than a multiple of the distance from the median to the upper
quartile.  Junk can't widen that distance before it makes up a quarter of a
source.  Sketches merge, so every task summarises what it reads, and groups
too small to speak for themselves use the merged sketches of their language,
or of everything.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.llm.batches import map_batches

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

#: Measures that are limited, the least distance from median to limit, and the
#: measure's greatest value.  The least distance only counts where three quarters
#: of a source agree, as in sources without any symbols: there the quartiles say
#: nothing about ordinary documents.  One symbol in ten words is what common
#: rules for web text allow.
MEASURES = {
    "symbols_per_word": ("n_symbols / n_words", 0.1, math.inf),
    "repeated_line_share": ("n_dup_lines / n_lines", 0.4, 1.0),
    "word_length": ("word_chars / n_words", 0.5, math.inf),
}


def measure_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all 0 for null.

    Words stand between ASCII white space.  Lines count if they hold a word.
    """
    if not text:
        return (0,) * len(COUNTS)
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated(words), len(lines))


def _repeated(words: list[bytes]) -> int:
    """Words inside windows that the text has twice or more."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + WINDOW - max(at, end)
            end = at + WINDOW
    return covered


def measure(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` and, in the struct ``_counts``, those of :func:`measure_text`.

    Texts are read whole.
    """
    def convert(columns: dict[str, list]) -> dict[str, list]:
        counts = [dict(zip(COUNTS, measure_text(text), strict=True)) for text in columns["text"]]
        return columns | {"_counts": counts}

    counted = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])
    return map_batches(docs, T.StructType([*docs.schema.fields, T.StructField("_counts", counted)]), convert)


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def limits(measured: DataFrame, width: float = 12.0, least: int = 100) -> DataFrame:
    """Upper limit of each measure by ``lang`` and ``source``.

    A limit lies ``width`` times as far above the median as the upper quartile.
    With 12, that is eight standard deviations of a normal distribution, which
    leaves room for the long tails of short texts.  It stays below a measure's greatest value, half way from the median at most.

    ``measured`` has ``lang, source`` and the columns of ``COUNTS``.  Only
    documents that pass the fixed rules count.  Groups with fewer than
    ``least`` of them use their language's limits, and languages with fewer
    use those of all documents.
    """
    sound = measured.where(~base_failed())
    sketches = [F.kll_sketch_agg_double(F.expr(value)).alias(name) for name, (value, *_) in MEASURES.items()]
    groups = sound.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *sketches)
    merged = [F.kll_merge_agg_double(name).alias(name) for name in MEASURES]

    def bounds(frame: DataFrame, *keys: Column) -> DataFrame:
        found = []
        for name, (_, distance, greatest) in MEASURES.items():
            middle, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.75))
            limit = middle + F.greatest(width * (high - middle), F.lit(distance))
            found.append(F.least(limit, (middle + F.lit(greatest)) / 2).alias(name))
        return frame.select(*keys, "n", F.struct(*found).alias("_limits"))

    own = bounds(groups, F.col("lang"), F.col("source"))
    by_lang = bounds(groups.groupBy("lang").agg(F.sum("n").alias("n"), *merged), F.col("lang").alias("_lang"))
    overall = bounds(groups.agg(F.sum("n").alias("n"), *merged).where("n > 0"))  # without documents the sketches are empty
    joined = (own.join(by_lang.select("_lang", F.col("n").alias("_lang_n"), F.col("_limits").alias("_lang_limits")),
                       F.col("lang").eqNullSafe(F.col("_lang")))
              .join(overall.select(F.col("_limits").alias("_all_limits"))))  # one row
    chosen = (F.when(F.col("n") >= least, F.col("_limits")).when(F.col("_lang_n") >= least, F.col("_lang_limits"))
              .otherwise(F.col("_all_limits")))
    return joined.select(F.col("lang").alias("_for_lang"), F.col("source").alias("_for_source"), chosen.alias("_limits"))


def judge(measured: DataFrame, bounds: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    A document without words fails; a null language or source is a group of
    its own.
    """
    joined = measured.join(bounds, F.col("lang").eqNullSafe(F.col("_for_lang"))
                           & F.col("source").eqNullSafe(F.col("_for_source")), "left")
    over = F.lit(False)
    for name, (value, *_) in MEASURES.items():
        over |= F.coalesce((F.col("n_words") > 0) & (F.expr(value) > F.col(f"_limits.{name}")), F.lit(False))
    return (joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~over)
            .drop("_for_lang", "_for_source", "_limits"))


def keep_good(docs: DataFrame, width: float = 12.0, least: int = 100) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns.

    Texts are measured twice, once for the limits and once for the verdict:
    that is cheaper than moving them through a shuffle.
    """
    bounds = limits(measure(docs.select("lang", "source", "text")).select("lang", "source", "_counts.*"), width, least)
    whole = measure(docs.select("lang", "source", "text", F.struct(*[f"`{c}`" for c in docs.columns]).alias("_row")))
    return judge(whole.select("lang", "source", "_row", "_counts.*"), bounds).where("kept").select("_row.*")
