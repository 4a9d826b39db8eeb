"""Report aggregates over an analysed review table.

All are grouped or global aggregates with partial (map-side) aggregation, so
a bank holding a third of the rows is reduced before the shuffle. Crosstabs
are returned in long form; missing cells are filled from the list of distinct
values, which stay data and never become column names. Ties are broken by name so every ordering is
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import percent, round_half_even

LABEL_ORDER = ("positive", "neutral", "negative")


def zero_filled_counts(df: DataFrame, row_key: str, col_key: str, count_name: str = "review_count") -> DataFrame:
    """Long-form ``row_key`` x ``col_key`` counts over the distinct values of each.

    Rows with a null in either key are ignored; missing cells count 0.
    """
    counts = (df.where(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
              .groupBy(row_key, col_key).agg(F.count("*").alias("_n")))
    values = counts.agg(F.collect_set(col_key).alias("_values"))
    cells = counts.groupBy(row_key).agg(F.map_from_entries(F.collect_list(F.struct(col_key, "_n"))).alias("_cells"))
    filled = cells.join(F.broadcast(values)).select(row_key, "_cells", F.explode("_values").alias(col_key))
    return filled.select(row_key, col_key, F.coalesce(F.col("_cells")[F.col(col_key)], F.lit(0)).cast("bigint").alias(count_name))


def ordered(df: DataFrame, metric: str, key: str) -> DataFrame:
    """Sort by ``metric`` descending, ties by ``key`` ascending."""
    return df.orderBy(F.col(metric).desc(), F.col(key).asc())


def bank_counts(df: DataFrame) -> DataFrame:
    out = df.where(F.col("bank").isNotNull()).groupBy("bank").agg(F.count(F.lit(1)).alias("review_count"))
    return ordered(out, "review_count", "bank")


def label_distribution(df: DataFrame, label_col: str = "sentiment_label", keep_null: bool = True) -> DataFrame:
    """Rows per label, largest first; the null label is a group unless dropped."""
    base = df if keep_null else df.where(F.col(label_col).isNotNull())
    out = base.groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.col("count").desc(), F.col(label_col).asc_nulls_first())


def theme_distribution(df: DataFrame) -> DataFrame:
    out = (df.where(F.col("identified_theme").isNotNull()).groupBy("identified_theme")
           .agg(F.count(F.lit(1)).alias("review_count")))
    return ordered(out, "review_count", "identified_theme")


def mean_score_by(df: DataFrame, key: str, with_count: bool = False) -> DataFrame:
    """Mean sentiment per ``key``: unrounded and to 4 decimals (halves to even)."""
    aggs = [F.avg("sentiment_score").alias("mean_score")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("review_count"))
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    cols = [key, "mean_score", round_half_even("mean_score", 4).alias("mean_score_4")]
    if with_count:
        cols.append("review_count")
    return out.select(*cols).orderBy(key)


def label_coverage(df: DataFrame, label_col: str = "sentiment_label") -> DataFrame:
    out = df.agg(F.count(label_col).alias("labelled"), F.count(F.lit(1)).alias("total"))
    return out.select("labelled", "total", percent("labelled", "total").alias("coverage_pct"))


def dataset_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def distinct_banks(df: DataFrame, order_col: str = "review_id") -> DataFrame:
    """Banks in order of first appearance (smallest order key)."""
    firsts = df.where(F.col("bank").isNotNull()).groupBy("bank").agg(F.min(order_col).alias("first_review_id"))
    # One row per bank: a small table, so one ordered pass is cheap.
    pos = F.row_number().over(Window.orderBy("first_review_id", "bank"))
    return firsts.select("bank", "first_review_id", pos.cast("int").alias("position")).orderBy("position")


def avg_rating_ranking(df: DataFrame) -> DataFrame:
    out = (df.where(F.col("bank").isNotNull() & F.col("rating").isNotNull())
           .groupBy("bank").agg(F.avg("rating").alias("avg_rating")))
    pos = F.row_number().over(Window.orderBy(F.col("avg_rating").desc(), F.col("bank").asc()))
    return out.select("bank", "avg_rating", pos.cast("int").alias("position")).orderBy("position")


def theme_frequency(df: DataFrame) -> DataFrame:
    out = (df.where(F.col("bank").isNotNull() & F.col("identified_theme").isNotNull())
           .groupBy("bank", "identified_theme").agg(F.count(F.lit(1)).alias("review_count")))
    return out.orderBy(F.col("bank"), F.col("review_count").desc(), F.col("identified_theme"))


def top_themes(df: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent themes of each bank (ties by theme name)."""
    counts = (df.where(F.col("bank").isNotNull() & F.col("identified_theme").isNotNull())
              .groupBy("bank", "identified_theme").agg(F.count(F.lit(1)).alias("review_count")))
    w = Window.partitionBy("bank").orderBy(F.col("review_count").desc(), F.col("identified_theme"))
    ranked = counts.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)
    return ranked.select("bank", "position", "identified_theme", "review_count").orderBy("bank", "position")


def _by_theme(df: DataFrame, *figures: Column) -> DataFrame:
    """Figures per bank and theme, from which all figures of a bank follow without reading its reviews again."""
    return df.where(F.col("bank").isNotNull()).groupBy("bank", "identified_theme").agg(F.count("*").alias("n"), *figures)


def _ranked_themes() -> Column:
    """A bank's themes as structs (``order``, theme, count), most frequent first, ties by name; for :func:`_by_theme`."""
    return F.array_sort(F.collect_list(F.when(F.col("identified_theme").isNotNull(), F.struct(
        (-F.col("n")).alias("order"), F.col("identified_theme").alias("theme"), F.col("n").alias("count")))))


def top_theme(df: DataFrame) -> DataFrame:
    """Most frequent non-null theme per bank, ties by name; General can win."""
    best = _by_theme(df).groupBy("bank").agg(F.get(_ranked_themes(), F.lit(0)).alias("b"))
    return best.select("bank", F.col("b.theme").alias("top_theme"), F.col("b.count").alias("review_count")).orderBy("bank")


def monthly_mean_score(df: DataFrame) -> DataFrame:
    """Mean sentiment per (yyyy-MM, bank) over dated rows; gaps have no row."""
    dated = df.where(F.col("date").isNotNull() & F.col("bank").isNotNull())
    out = dated.groupBy(F.date_format("date", "yyyy-MM").alias("month"), "bank").agg(
        F.avg("sentiment_score").alias("mean_score"))
    return out.orderBy("month", "bank")


def label_counts_by_bank(df: DataFrame) -> DataFrame:
    return zero_filled_counts(df, "bank", "sentiment_label").orderBy("bank", "sentiment_label")


def label_share_by_bank(df: DataFrame) -> DataFrame:
    counts = zero_filled_counts(df, "bank", "sentiment_label")
    w = Window.partitionBy("bank")
    share = percent(F.col("review_count"), F.sum("review_count").over(w))
    return counts.select("bank", "sentiment_label", share.alias("share_pct")).orderBy("bank", "sentiment_label")


def _label_rank(label: Column) -> Column:
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(LABEL_ORDER))):
        expr = F.when(label == F.lit(name), F.lit(i)).otherwise(expr)
    return expr


def sentiment_stack(df: DataFrame) -> DataFrame:
    """Stacked-bar offsets per bank in the order positive, neutral, negative.

    Every bank gets a row for each of the three labels present anywhere in
    the table; the offset is the running total of the earlier labels.
    """
    base = df.where(F.col("bank").isNotNull() & F.col("sentiment_label").isin(*LABEL_ORDER))
    banks = df.where(F.col("bank").isNotNull())
    wide = banks.groupBy("bank").agg(*[
        F.count_if(F.col("sentiment_label") == F.lit(name)).alias(name) for name in LABEL_ORDER])
    present = [r[0] for r in base.select("sentiment_label").distinct().collect()]
    labels = [name for name in LABEL_ORDER if name in present]
    if not labels:
        return banks.select(F.col("bank"), F.lit(None).cast("string").alias("sentiment_label"),
                            F.lit(0).cast("bigint").alias("review_count"), F.lit(0.0).alias("share_pct"),
                            F.lit(0).cast("bigint").alias("offset_count"), F.lit(0.0).alias("offset_pct")).limit(0)
    long = wide.unpivot(["bank"], labels, "sentiment_label", "review_count")
    w = Window.partitionBy("bank")
    order = Window.partitionBy("bank").orderBy(_label_rank(F.col("sentiment_label"))).rowsBetween(
        Window.unboundedPreceding, -1)
    share = percent(F.col("review_count"), F.sum("review_count").over(w))
    with_share = long.select("bank", "sentiment_label", F.col("review_count").cast("bigint").alias("review_count"),
                             share.alias("share_pct"))
    out = with_share.select(
        "*",
        F.coalesce(F.sum("review_count").over(order), F.lit(0)).cast("bigint").alias("offset_count"),
        F.coalesce(F.sum("share_pct").over(order), F.lit(0.0)).alias("offset_pct"),
    )
    return out.orderBy("bank", _label_rank(F.col("sentiment_label")))


def rating_box_stats(df: DataFrame) -> DataFrame:
    """Box-plot statistics of ratings per bank.

    Ratings are first counted per (bank, rating) - a table bounded by the
    number of distinct ratings - and quartiles come from Spark's exact
    ``percentile`` with frequencies (linear interpolation, as NumPy does).
    Whiskers are the furthest ratings within 1.5 IQR of the box, never inside
    it; outliers are the ratings beyond the whiskers.
    """
    counts = (df.where(F.col("bank").isNotNull() & F.col("rating").isNotNull())
              .groupBy("bank", "rating").agg(F.count(F.lit(1)).alias("freq")))
    quart = counts.groupBy("bank").agg(
        F.sum("freq").cast("bigint").alias("n"),
        F.percentile(F.col("rating"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("freq")).alias("q"),
    ).select("bank", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    j = counts.join(quart, "bank")
    iqr = F.col("q3") - F.col("q1")
    lo_val = F.col("q1") - F.lit(1.5) * iqr
    hi_val = F.col("q3") + F.lit(1.5) * iqr
    whisk = j.groupBy("bank", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("rating") >= lo_val, F.col("rating"))).alias("lo_in"),
        F.max(F.when(F.col("rating") <= hi_val, F.col("rating"))).alias("hi_in"),
    )
    whisk = whisk.select(
        "bank", "n", "q1", "median", "q3",
        F.when(F.col("lo_in").isNull() | (F.col("lo_in") > F.col("q1")), F.col("q1"))
        .otherwise(F.col("lo_in").cast("double")).alias("lower_whisker"),
        F.when(F.col("hi_in").isNull() | (F.col("hi_in") < F.col("q3")), F.col("q3"))
        .otherwise(F.col("hi_in").cast("double")).alias("upper_whisker"),
    )
    j2 = counts.join(whisk, "bank")
    outside = (F.col("rating") < F.col("lower_whisker")) | (F.col("rating") > F.col("upper_whisker"))
    out = j2.groupBy("bank", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker").agg(
        F.coalesce(F.sum(F.when(outside, F.col("freq"))), F.lit(0)).cast("bigint").alias("outlier_count"),
        F.array_sort(F.collect_set(F.when(outside, F.col("rating")))).cast("array<int>").alias("outlier_values"),
    )
    return out.select("bank", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      "outlier_count", "outlier_values").orderBy("bank")


def bank_insights(df: DataFrame) -> DataFrame:
    """Per bank: count, mean rating, positive/negative counts and shares, top 3 themes."""
    figures = _by_theme(df, F.sum("rating").alias("stars"), F.count("rating").alias("rated"),
                        *(F.count_if(F.col("sentiment_label") == label).alias(label) for label in ("positive", "negative")))
    banks = figures.groupBy("bank").agg(
        F.sum("n").alias("total_reviews"), F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        F.sum("positive").alias("positive_count"), F.sum("negative").alias("negative_count"),
        F.slice(_ranked_themes(), 1, 3).alias("top"))
    return banks.select(
        "bank", "total_reviews", "avg_rating",
        "positive_count", percent("positive_count", "total_reviews").alias("positive_pct"),
        "negative_count", percent("negative_count", "total_reviews").alias("negative_pct"),
        F.transform("top", lambda t: F.struct(t["theme"].alias("theme"), t["count"].alias("count"))).alias("top_themes"),
    ).orderBy("bank")


def bank_summary(df: DataFrame) -> DataFrame:
    """Final per-bank scorecard, four figures rounded to 2 decimals (halves to even)."""
    figures = _by_theme(df, *(F.count(c).alias(f"{c}_n") for c in ("review", "rating", "sentiment_score")),
                        F.sum("rating").alias("stars"), F.sum("sentiment_score").alias("sentiment"),
                        *(F.count_if(F.col("sentiment_label") == label).alias(label) for label in ("positive", "negative")))
    mean = lambda total, n: round_half_even(F.try_divide(F.sum(total), F.sum(n)), 2)
    share = lambda label: round_half_even(percent(F.sum(label), F.sum("n")), 2)
    return figures.groupBy("bank").agg(
        F.sum("review_n").alias("total_reviews"), mean("stars", "rating_n").alias("avg_rating"),
        mean("sentiment", "sentiment_score_n").alias("avg_sentiment"), share("positive").alias("pct_positive"),
        share("negative").alias("pct_negative"), F.get(_ranked_themes(), F.lit(0))["theme"].alias("top_theme"),
    ).orderBy("bank")


def slice_reviews(df: DataFrame, bank: str, label: str | None = None) -> DataFrame:
    cond = F.col("bank") == F.lit(bank)
    if label is not None:
        cond = cond & (F.col("sentiment_label") == F.lit(label))
    return df.where(cond)


def preview(df: DataFrame, n: int = 5, order_col: str = "review_id", sample_chars: int = 100) -> DataFrame:
    """The ``n`` first rows by ``order_col``; the first row's review cut as a sample."""
    head = df.orderBy(F.col(order_col).asc()).limit(n)
    # At most n rows remain, so this ordered pass is tiny.
    first = F.row_number().over(Window.orderBy(F.col(order_col))) == 1
    return head.select(
        order_col, "bank", "rating", "sentiment_label",
        F.when(first, F.substring("review", 1, sample_chars)).alias("sample"),
    ).orderBy(order_col)


def monthly_mean_rating(df: DataFrame) -> DataFrame:
    """Mean star rating and review count per (yyyy-MM, bank) over dated rows."""
    dated = df.where(F.col("date").isNotNull() & F.col("bank").isNotNull())
    out = dated.groupBy(F.date_format("date", "yyyy-MM").alias("month"), "bank").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("review_count"))
    return out.orderBy("month", "bank")


def reply_rate(registered: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per bank: reviews, how many got a reply, the reply share and the median reply delay.

    The delay (hours from posting to reply, replies with both times only) is
    an approximate median: a bounded sketch per bank, merged map-side, so a
    bank with a large share of the rows never collects its delays in one task.
    """
    replied = F.col("reply_content").isNotNull()
    delay = F.when(replied & F.col("at").isNotNull() & F.col("replied_at").isNotNull(),
                   (F.unix_micros("replied_at") - F.unix_micros("at")) / F.lit(3_600_000_000.0))
    out = registered.groupBy("bank").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(replied).alias("replied"),
        F.percentile_approx(delay, 0.5, accuracy).alias("median_reply_hours"))
    return out.select("bank", "reviews", "replied", percent("replied", "reviews").alias("reply_pct"),
                      "median_reply_hours").orderBy("bank")


def monthly_theme_share(df: DataFrame) -> DataFrame:
    """Per (yyyy-MM, bank, theme): review count and its share of the bank's dated reviews that month."""
    dated = df.where(F.col("date").isNotNull() & F.col("bank").isNotNull() & F.col("identified_theme").isNotNull())
    counts = dated.groupBy(F.date_format("date", "yyyy-MM").alias("month"), "bank", "identified_theme").agg(
        F.count(F.lit(1)).alias("review_count"))
    # One window row per (month, bank, theme): a small aggregate table.
    share = percent(F.col("review_count"), F.sum("review_count").over(Window.partitionBy("month", "bank")))
    return counts.select("month", "bank", "identified_theme", "review_count", share.alias("share_pct")).orderBy(
        "month", "bank", "identified_theme")
