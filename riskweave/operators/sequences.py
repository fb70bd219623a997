"""Per-account request-log operators: time statistics, gaps, ordering,
first/last attributes and token sequences.

Everything that depends on an account's time order goes through
``operators.ordering`` so that a crawler account holding a large share of all
lines is split over many tasks.  Aggregates (counts, extremes, variances) use
Spark's partial aggregation, which combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.config import NAN_TEXT
from riskweave.operators.ordering import positions, with_neighbors


def _time_sort_keys(df: DataFrame, time: str) -> DataFrame:
    """Sort keys for 'time ascending, null times last'."""
    return df.withColumn("_t_null", F.col(time).isNull()).withColumn("_t_key", F.coalesce(F.col(time), F.lit(0)))


def time_gaps(requests: DataFrame, key: str = "request_user", time: str = "request_time",
              seq: str = "row_seq", keep: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Per line with a non-null key: the next line's time and the gap to it.

    Lines are ordered within the key by time ascending, null times last, ties
    by ``seq``.  ``next_time`` is the following line's time (null at the end),
    ``gap`` is ``next_time - time``, 0 when the time is set but no later line
    has one (the trailing zero gap), and null when the time is null.
    """
    keep = [c for c in (keep or []) if c not in (key, time, seq)]
    base = requests.where(F.col(key).isNotNull()).select(key, time, seq, *keep)
    base = _time_sort_keys(base, time)
    linked = with_neighbors(base, [key], ["_t_null", "_t_key", seq], [time], partitions=partitions, prev=False)
    next_time = F.col("_next").getField(time)
    return linked.select(
        key, time, seq, *keep,
        next_time.alias("next_time"),
        F.when(F.col(time).isNull(), F.lit(None).cast("long"))
        .otherwise(F.coalesce(next_time - F.col(time), F.lit(0).cast("long"))).alias("gap"),
        "_t_null", "_t_key",
    )


def request_time_order(requests: DataFrame, key: str = "request_user", time: str = "request_time",
                       seq: str = "row_seq", partitions: int | None = None) -> DataFrame:
    """Per line with a non-null key: 1-based position in the account's time
    order (null times last, ties by ``seq``), next time and gap."""
    gaps = time_gaps(requests, key, time, seq, partitions=partitions)
    placed = positions(gaps, [key], ["_t_null", "_t_key", seq], out="_pos", partitions=partitions)
    return placed.select(seq, key, time, (F.col("_pos") + 1).alias("pos"), "next_time", "gap")


def timed_gaps(requests: DataFrame, key: str = "request_user", time: str = "request_time",
               seq: str = "row_seq", partitions: int | None = None) -> DataFrame:
    """Lines with a non-null key and time, numbered from 1 within the account
    in time order (ties by ``seq``), with the gap to the next line (0 last)."""
    timed = requests.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(seq, key, time)
    gaps = time_gaps(timed, key, time, seq, partitions=partitions)
    placed = positions(gaps, [key], ["_t_key", seq], out="_pos", partitions=partitions)
    return placed.select(seq, key, time, (F.col("_pos") + 1).cast("int").alias("seq"), "gap")


def request_time_features(requests: DataFrame, key: str = "request_user", time: str = "request_time",
                          seq: str = "row_seq", partitions: int | None = None) -> DataFrame:
    """Per account: request count and statistics of request times and gaps.

    ``request_num`` counts all lines (repeats and null-time lines included).
    Time statistics are over non-null times: min, max, population variance and
    range.  Gap statistics are over the n gaps of n sorted times, the last gap
    being 0, so ``diff_time_min`` is 0 and ``diff_time_mean`` is range / n.
    """
    gaps = time_gaps(requests, key, time, seq, partitions=partitions)
    return gaps.groupBy(key).agg(
        F.count(F.lit(1)).alias("request_num"),
        F.min(time).alias("time_min"),
        F.max(time).alias("time_max"),
        F.var_pop(time).alias("time_var"),
        (F.max(time) - F.min(time)).alias("time_max_min"),
        F.max("gap").alias("diff_time_max"),
        F.var_pop("gap").alias("diff_time_var"),
        F.avg("gap").alias("diff_time_mean"),
        F.min("gap").alias("diff_time_min"),
    )


def time_sum_std(requests: DataFrame, key: str = "request_user", time: str = "request_time",
                 seq: str = "row_seq", partitions: int | None = None) -> DataFrame:
    """Per account with a non-null time: sum and population standard deviation
    of its times and of its gaps (n gaps, the last one 0)."""
    timed = requests.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(seq, key, time)
    gaps = time_gaps(timed, key, time, seq, partitions=partitions)
    return gaps.groupBy(key).agg(
        F.sum(time).cast("long").alias("time_sum"),
        F.stddev_pop(time).alias("time_std"),
        F.sum("gap").cast("long").alias("diff_time_sum"),
        F.stddev_pop("gap").alias("diff_time_std"),
    )


def first_last_attrs(requests: DataFrame, key: str = "request_user", seq: str = "row_seq",
                     first: dict | None = None, last: dict | None = None) -> DataFrame:
    """Per account: values of its first and last line in ``seq`` (file) order.

    A null on that line is the answer; it is not skipped.  ``first`` and
    ``last`` map source columns to output names.
    """
    first = first if first is not None else {"request_device_type": "device_type", "request_app_channel": "channel"}
    last = last if last is not None else {"request_app_version": "app_version"}
    aggs = []
    if first:
        aggs.append(F.min(F.struct(F.col(seq), *[F.col(c) for c in first])).alias("_first"))
    if last:
        aggs.append(F.max(F.struct(F.col(seq), *[F.col(c) for c in last])).alias("_last"))
    grouped = requests.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return grouped.select(
        F.col(key).alias("user"),
        *[F.col("_first").getField(c).alias(n) for c, n in first.items()],
        *[F.col("_last").getField(c).alias(n) for c, n in last.items()],
    )


def stringify_tokens(column: str) -> F.Column:
    """A value as decimal text, or the text ``nan`` when missing."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NAN_TEXT))


def sequence_chunks(requests: DataFrame, key: str = "request_user", token: str = "request_target",
                    time: str | None = "request_time", seq: str = "row_seq", chunk: int = 1000,
                    partitions: int | None = None) -> DataFrame:
    """Per account, its tokens in order as rows of at most ``chunk`` tokens.

    Order is time ascending with null times last, ties by ``seq``; with
    ``time=None`` it is ``seq`` (file) order.  Returns ``(key, chunk_no,
    tokens)``; a hot account becomes many bounded rows instead of one.
    """
    cols = [key, seq, token] + ([time] if time else [])
    base = requests.where(F.col(key).isNotNull()).select(*cols).withColumn("_tok", stringify_tokens(token))
    if time:
        base = _time_sort_keys(base, time)
        order = ["_t_null", "_t_key", seq]
    else:
        order = [seq]
    placed = positions(base, [key], order, out="_pos", partitions=partitions)
    chunked = placed.groupBy(key, (F.col("_pos") / F.lit(chunk)).cast("long").alias("chunk_no")).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_items"))
    return chunked.select(key, "chunk_no", F.transform("_items", lambda x: x.getField("_tok")).alias("tokens"))


def target_sequences(requests: DataFrame, key: str = "request_user", token: str = "request_target",
                     time: str | None = "request_time", seq: str = "row_seq", partitions: int | None = None) -> DataFrame:
    """Per account: the whole ordered token list and its length.

    The list is assembled from bounded chunks; note that one row then holds an
    account's full history, so downstream jobs should prefer
    ``sequence_chunks``.
    """
    chunks = sequence_chunks(requests, key, token, time, seq, partitions=partitions)
    whole = chunks.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("chunk_no", "tokens"))).alias("_c"))
    tokens = F.flatten(F.transform("_c", lambda x: x.getField("tokens")))
    return whole.select(key, tokens.alias("tokens")).withColumn("n_tokens", F.size("tokens").cast("int"))
