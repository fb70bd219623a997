"""Category dictionaries: frequency, code, group statistics and smoothed
target rates, all computed in long form.

The category columns are unpivoted once into ``(column_name, value)`` rows,
so one shuffle serves every column and every statistic.  Dictionaries stay
DataFrames: name and address dictionaries can be as large as the table, so
nothing here forces a broadcast; adaptive execution broadcasts a dictionary
only when its measured size is below the broadcast threshold, and splits
skewed partitions of a hot value otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.config import CATEGORY_COLUMNS, LABEL, MEASURES, NAN_TEXT
from riskweave.operators.ordering import positions


def unpivot_categories(df: DataFrame, columns: list[str] | None = None, carry: list[str] | None = None,
                       measures: list[str] | None = None) -> DataFrame:
    """One row per (input row, category column): ``column_name``, ``value``
    (text, null kept), ``value_text`` (null as ``nan``), plus ``carry`` and
    ``measures`` columns."""
    columns = columns or CATEGORY_COLUMNS
    carry = carry or []
    measures = measures or []
    long = df.select(*carry, *measures, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_c"))
    return long.select(
        *carry, *measures, F.col("_c.column_name").alias("column_name"), F.col("_c.value").alias("value"),
        F.coalesce(F.col("_c.value"), F.lit(NAN_TEXT)).alias("value_text"))


def freq_encode(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column and non-null value: its share of the column's non-null rows."""
    long = unpivot_categories(df, columns).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    # One row per category column.
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", (F.col("n") / F.col("total")).alias("freq"))


def label_encode(df: DataFrame, columns: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Per column and value text (null as ``nan``): its 0-based rank among the
    column's distinct texts in code-point order.

    Ranks are computed with range partitioning and per-partition offsets, so
    a column with billions of distinct texts is never sorted in one task.
    """
    distinct = unpivot_categories(df, columns).select("column_name", F.col("value_text").alias("value")).distinct()
    coded = positions(distinct, ["column_name"], ["value"], out="code", partitions=partitions)
    return coded.select("column_name", "value", F.col("code").cast("int").alias("code"))


def category_measure_stats(df: DataFrame, columns: list[str] | None = None, measures: list[str] | None = None) -> DataFrame:
    """Per column, value text (null as ``nan``) and measure: rows, mean, sum
    (0 when all null), sample std, min and max of the non-null values."""
    measures = measures or MEASURES
    long = unpivot_categories(df, columns, measures=measures)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in measures:
        v = F.col(m).cast("double")
        aggs += [F.avg(v).alias(f"{m}__mean"), F.coalesce(F.sum(v), F.lit(0.0)).alias(f"{m}__sum"),
                 F.stddev_samp(v).alias(f"{m}__std"), F.min(v).alias(f"{m}__min"), F.max(v).alias(f"{m}__max")]
    wide = long.groupBy("column_name", F.col("value_text").alias("value")).agg(*aggs)
    return wide.select("column_name", "value", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col("n_rows"), F.col(f"{m}__mean").alias("mean"),
                 F.col(f"{m}__sum").alias("sum"), F.col(f"{m}__std").alias("std"),
                 F.col(f"{m}__min").alias("min"), F.col(f"{m}__max").alias("max")) for m in measures
    ])).alias("s")).select("column_name", "value", "s.measure", "s.n_rows", "s.mean", "s.sum", "s.std",
                           "s.min", "s.max")


def target_encode(train: DataFrame, columns: list[str] | None = None, label: str = LABEL,
                  weight: float = 10.0) -> DataFrame:
    """Smoothed positive rate per column and value text of the training rows:
    ``(positives + weight * prior) / (n + weight)``; unseen values take the prior."""
    rows = train.where(F.col(label).isNotNull())
    prior = rows.select(F.avg(F.col(label).cast("double"))).scalar()
    long = unpivot_categories(rows, columns, measures=[label])
    stats = long.groupBy("column_name", F.col("value_text").alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("positives"))
    return stats.withColumn(
        "encoding", (F.col("positives") + F.lit(weight) * prior) / (F.col("n") + F.lit(weight)))


def fold_target_encode(rows: DataFrame, key_cols: list[str], columns: list[str] | None = None, label: str = LABEL,
                       fold: str = "fold", weight: float = 10.0) -> DataFrame:
    """``key_cols``, ``fold`` and per category column its smoothed positive rate ``{column}_te``.

    Rows with a fold are the training rows.  Rates are those of
    :func:`target_encode` over the training rows of all other folds: the
    totals of a value less what the row's own fold adds to them, so no row's
    label affects its own rates.  Rows without a fold take the totals.  A rate
    is null where no training row is left.  ``key_cols`` must name each row once.
    """
    columns = columns or CATEGORY_COLUMNS
    sums = [F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("positives")]
    by_fold = {r[fold]: (r["n"], r["positives"]) for r in rows.where(F.col(fold).isNotNull()).groupBy(fold).agg(*sums).collect()}
    n_all, positives_all = (sum(part[k] for part in by_fold.values()) for k in (0, 1))
    prior = F.lit(positives_all / n_all if n_all else None).cast("double")
    for own, (n, positives) in by_fold.items():
        outside = (positives_all - positives) / (n_all - n) if n_all > n else None
        prior = F.when(F.col(fold) == own, F.lit(outside).cast("double")).otherwise(prior)

    long = unpivot_categories(rows, columns, carry=[*key_cols, fold], measures=[label])
    within = long.where(F.col(fold).isNotNull()).groupBy("column_name", "value_text", fold).agg(*sums)
    totals = within.groupBy("column_name", "value_text").agg(
        F.sum("n").alias("n"), F.sum("positives").alias("positives"),
        F.map_from_entries(F.collect_list(F.struct(fold, F.struct("n", "positives")))).alias("_own"))  # an entry per fold
    joined = long.join(totals, ["column_name", "value_text"], "left")

    def outside(name: str) -> Column:
        own = F.when(F.col(fold).isNotNull(), F.col("_own")[F.col(fold)][name])
        return F.coalesce(name, F.lit(0)) - F.coalesce(own, F.lit(0))

    rate = (outside("positives") + F.lit(weight) * prior) / (outside("n") + F.lit(weight))
    return joined.withColumn("_rate", rate).groupBy(*key_cols, fold).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("_rate"))).alias(f"{c}_te") for c in columns])


def category_pair_rates(rows: DataFrame, columns: list[str] | None = None, label: str = LABEL, share: float = 0.01) -> DataFrame:
    """Positive rate of every two values of different columns that at least ``share`` of the labelled rows hold together.

    Only values that are as frequent by themselves can be part of such a pair.
    There are at most ``1 / share`` of them in a column, so rows shrink to
    their frequent values and are counted by these before any pairs are made.
    """
    columns = sorted(columns or CATEGORY_COLUMNS)
    known = rows.where(F.col(label).isNotNull())
    n, base = known.agg(F.count(F.lit(1)), F.avg(F.col(label).cast("double"))).first()
    counts = unpivot_categories(known, columns).groupBy("column_name", "value_text").agg(F.count(F.lit(1)).alias("n"))
    frequent: dict[str, list[str]] = {c: [] for c in columns}
    for name, text, _ in counts.where(F.col("n") / n >= share).collect():
        frequent[name].append(text)
    texts = {c: F.coalesce(F.col(c).cast("string"), F.lit(NAN_TEXT)) for c in columns}
    kept = known.select(label, *[F.when(texts[c].isin(frequent[c]), texts[c]).alias(c) for c in columns])
    sums = [F.sum("rows").alias("rows"), F.sum("positives").alias("positives")]
    alike = kept.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives"))
    pairs = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(
        F.lit(a).alias("column_a"), F.col(a).alias("value_a"), F.lit(b).alias("column_b"), F.col(b).alias("value_b")))
        for k, a in enumerate(columns) for b in columns[k + 1:]]
    found = alike.select("rows", "positives", F.explode(F.array_compact(F.array(*pairs))).alias("_pair")).select(
        "rows", "positives", "_pair.*").groupBy("column_a", "value_a", "column_b", "value_b").agg(*sums)
    rate = F.col("positives") / F.col("rows")
    return found.where(F.col("rows") / n >= share).withColumns({"rate": rate, "lift": F.try_divide(rate, F.lit(base).cast("double"))})


def category_dictionary(df: DataFrame, columns: list[str] | None = None, measures: list[str] | None = None,
                        with_min_max: bool = False, partitions: int | None = None) -> DataFrame:
    """One dictionary keyed by ``(column_name, value_text)`` with the code,
    the frequency of the text as a non-null value, and the group statistics
    (mean, sum, std, optionally min and max) of each measure."""
    measures = measures or MEASURES
    long = unpivot_categories(df, columns, measures=measures)
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_present")]
    for m in measures:
        v = F.col(m).cast("double")
        aggs += [F.avg(v).alias(f"{m}__mean"), F.coalesce(F.sum(v), F.lit(0.0)).alias(f"{m}__sum"),
                 F.stddev_samp(v).alias(f"{m}__std")]
        if with_min_max:
            aggs += [F.min(v).alias(f"{m}__min"), F.max(v).alias(f"{m}__max")]
    stats = long.groupBy("column_name", "value_text").agg(*aggs)
    totals = stats.groupBy("column_name").agg(F.sum("n_present").alias("_present_total"))
    stats = stats.join(F.broadcast(totals), "column_name").withColumn(
        "freq", F.when(F.col("n_present") > 0, F.col("n_present") / F.col("_present_total"))).drop("_present_total")
    return positions(stats, ["column_name"], ["value_text"], out="code", partitions=partitions).withColumn(
        "code", F.col("code").cast("int"))


def encode_categories(df: DataFrame, key_cols: list[str], columns: list[str] | None = None,
                      measures: list[str] | None = None, with_min_max: bool = False,
                      partitions: int | None = None, dictionary_source: DataFrame | None = None) -> DataFrame:
    """Replace each category by its code and add ``{cat}_freq`` and the group
    statistics ``{measure}_{cat}_{stat}``.

    Rows are identified by ``key_cols`` (nulls allowed, matched null-safe).
    The work is one unpivot, one join with the dictionary and one pivot back,
    instead of a join per category.  The dictionary is built from
    ``dictionary_source`` when given (for example the population, when extra
    rows are encoded with its codes), else from ``df``.
    """
    columns = columns or CATEGORY_COLUMNS
    measures = measures or MEASURES
    stats = ["mean", "sum", "std"] + (["min", "max"] if with_min_max else [])
    source = dictionary_source if dictionary_source is not None else df
    dictionary = category_dictionary(source, columns, measures, with_min_max, partitions)
    keys = [F.col(k).alias(f"_k{i}") for i, k in enumerate(key_cols)]
    long = unpivot_categories(df.select(*keys, *columns), columns, carry=[f"_k{i}" for i in range(len(key_cols))])
    joined = long.join(dictionary, ["column_name", "value_text"], "left")
    aggs = []
    for c in columns:
        here = F.col("column_name") == c
        aggs.append(F.max(F.when(here, F.col("code"))).alias(f"_code_{c}"))
        aggs.append(F.max(F.when(here & F.col("value").isNotNull(), F.col("freq"))).alias(f"{c}_freq"))
        for m in measures:
            for s in stats:
                aggs.append(F.max(F.when(here, F.col(f"{m}__{s}"))).alias(f"{m}_{c}_{s}"))
    pivoted = joined.groupBy(*[f"_k{i}" for i in range(len(key_cols))]).agg(*aggs)
    cond = None
    for i, k in enumerate(key_cols):
        term = df[k].eqNullSafe(pivoted[f"_k{i}"])
        cond = term if cond is None else cond & term
    out = df.join(pivoted, cond, "left")
    out = out.select(*[F.col(f"_code_{c}").alias(c) if c in columns else df[c] for c in df.columns],
                     *[F.col(f"{c}_freq") for c in columns],
                     *[F.col(f"{m}_{c}_{s}") for c in columns for s in stats for m in measures])
    return out
