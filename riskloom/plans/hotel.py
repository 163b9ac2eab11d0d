"""Hotel booking jobs: preparation, monthly reporting, profiling, tests and encodings.

Repeated booking rows are exact copies sharing a booking id, so one row per id
is kept before anything is counted.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions.distributions import chi2_upper_p, f_upper_p
from riskloom.functions.exprs import MONTH_NAMES, bin_right_closed, hash_uniform, month_number
from riskloom.operators.ordering import rank_within
from riskloom.operators.selection import exact_quantiles_by
from riskloom.sources.tables import read_table, write_parquet
from riskloom.functions.aggs import attach_row
from riskloom.session import output_dir

LOG = logging.getLogger(__name__)

LEAKY = ["reservation_status", "reservation_status_date", "assigned_room_type"]


def bookings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct booking rows."""
    return read_table(spark, base, "hotel_bookings").dropDuplicates(["booking_id"])


def arrival_date(year: Column, month_name: Column, day: Column) -> Column:
    """Date from year, English month name (case and outer space ignored) and day; null if not a real date."""
    m = month_number(F.trim(month_name), MONTH_NAMES)
    first = F.make_date(year.cast("int"), m, F.lit(1))
    valid = m.isNotNull() & year.isNotNull() & (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(valid, F.make_date(year.cast("int"), m, day.cast("int")))


def arrival() -> Column:
    """Arrival date of a raw booking; null if it is not a real date."""
    return arrival_date(F.col("arrival_date_year"), F.col("arrival_date_month"), F.col("arrival_date_day_of_month"))


def guests() -> Column:
    return F.col("adults") + F.coalesce(F.col("children"), F.lit(0.0)) + F.col("babies")


def top_values(df: DataFrame, col: str, n: int) -> DataFrame:
    """The n most frequent non-null values of ``col`` (ties to the smaller value), as column ``value``."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).count()
    w = Window.orderBy(F.col("count").desc(), F.col("value"))
    return counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).select("value")


def hotel_bookings_prepare(spark: SparkSession, base: str) -> DataFrame:
    """Bookings with guests, arrival date, stay features and grouped countries; leaky columns left out."""
    kept = bookings(spark, base).filter(guests() > 0)
    top = top_values(kept, "country", 20).select(F.col("value").alias("country"), F.lit(True).alias("_top"))
    d = kept.join(top, "country", "left")
    arr = arrival()
    return d.select(
        "booking_id", "hotel", "is_canceled", "lead_time", arr.alias("arrival_date"),
        (F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")).alias("total_nights"),
        guests().cast("double").alias("total_guests"),
        F.when(arr.isNotNull(), F.dayofweek(arr).isin(1, 7)).alias("weekend_arrival"),
        F.when(F.col("_top"), F.col("country")).otherwise(F.lit("OTHER")).alias("country_group"),
        "adr",
    )


def hotel_bookings_prepare_written(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The prepared bookings written as Parquet (default: under the shared checkpoint folder) and read back.

    The number of bookings dropped for having no guests is logged.
    """
    out = out_dir or output_dir(spark, "hotel_bookings_prepare", base)
    report = write_prepared_bookings(spark, base, out)
    LOG.info("hotel_bookings_prepare %s: %s", out, report)
    return spark.read.parquet(out)


def write_prepared_bookings(spark: SparkSession, base: str, path: str) -> dict[str, int]:
    """Write the prepared table as Parquet and report the rows dropped for zero guests."""
    write_parquet(hotel_bookings_prepare(spark, base), path)
    b = bookings(spark, base)
    dropped = b.filter(~(guests() > 0) | guests().isNull()).count()
    return {"written": spark.read.parquet(path).count(), "dropped_zero_guests": dropped}


def hotel_monthly_report(spark: SparkSession, base: str) -> DataFrame:
    """Bookings, cancellations and cancellation rate per arrival month, empty months included."""
    d = bookings(spark, base).select(arrival().alias("a"), "is_canceled").filter(F.col("a").isNotNull())
    monthly = d.groupBy(F.last_day("a").alias("month_end")).agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("is_canceled") == 1).alias("cancellations"))
    span = monthly.agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    cal = span.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                           F.expr("interval 1 month"))).alias("m")).select(F.last_day("m").alias("month_end"))
    out = cal.join(monthly, "month_end", "left").fillna(0, ["bookings", "cancellations"])
    return out.select("month_end", F.col("bookings").cast("bigint"), F.col("cancellations").cast("bigint"),
                      F.when(F.col("bookings") > 0, F.col("cancellations") / F.col("bookings")).alias("cancel_rate"))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Label counts, positive rate, imbalance ratio and severity, overall and per hotel."""
    d = bookings(spark, base)
    g = d.rollup("hotel").agg(F.count_if(F.col("is_canceled") == 0).alias("negatives"),
                              F.count_if(F.col("is_canceled") == 1).alias("positives"), F.grouping("hotel").alias("_g"))
    ratio = F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives"))
    sev = F.when(ratio.isNull(), F.lit(None)).when(ratio > 10, "severe").when(ratio > 5, "high") \
        .when(ratio > 2, "moderate").otherwise("balanced")
    return g.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("hotel")).alias("grp"), "negatives",
                    "positives", (F.col("positives") / (F.col("negatives") + F.col("positives"))).alias("positive_rate"),
                    ratio.alias("ratio"), sev.alias("severity"))


def rate_by_category(spark: SparkSession, base: str, col: str = "market_segment") -> DataFrame:
    """Cancellation count and rate per category value, highest rate first."""
    d = bookings(spark, base).filter(F.col(col).isNotNull())
    g = d.groupBy(col).agg(F.count(F.lit(1)).alias("count"), F.count_if(F.col("is_canceled") == 1).alias("positives"))
    g = g.withColumn("rate", F.col("positives") / F.col("count"))
    w = Window.orderBy(F.col("rate").desc(), F.col(col))
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def _binned(values: Column, cap: float, edges: list[float], variable: str) -> tuple[Column, list, str]:
    capped = F.when(values > cap, F.lit(float(cap))).otherwise(values)
    return bin_right_closed(capped, edges, include_lowest=True), edges, variable


def mean_by_bin(spark: SparkSession, base: str) -> DataFrame:
    """Cancellation rate by capped lead-time bin and by capped length-of-stay bin."""
    d = bookings(spark, base)
    specs = [
        ("lead_time", F.col("lead_time").cast("double"), 365.0, [0, 7, 14, 30, 60, 90, 180, 365]),
        ("nights", (F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")).cast("double"), 14.0,
         [0, 1, 2, 3, 5, 7, 10, 14]),
    ]
    parts = []
    for name, value, cap, edges in specs:
        b, _, _ = _binned(value, cap, edges, name)
        lo = F.element_at(F.array(*[F.lit(float(e)) for e in edges[:-1]]), b)
        hi = F.element_at(F.array(*[F.lit(float(e)) for e in edges[1:]]), b)
        binned = d.select(F.lit(name).alias("variable"), b.cast("int").alias("bin"), lo.alias("lower"),
                          hi.alias("upper"), "is_canceled").filter(F.col("bin").isNotNull())
        parts.append(binned.groupBy("variable", "bin", "lower", "upper").agg(
            F.count(F.lit(1)).alias("n"), F.avg("is_canceled").alias("cancel_rate")))
    return parts[0].unionByName(parts[1])


def histogram(spark: SparkSession, base: str, bins: int = 30, cap_quantile: float = 0.99) -> DataFrame:
    """Equal-width histogram of room rate from its minimum to its 99th percentile (values above capped)."""
    d = bookings(spark, base).filter(F.col("adr").isNotNull()).select("adr")
    st = attach_row(d.agg(F.min("adr").alias("lo")), exact_quantiles_by(d, {"cap": (F.col("adr"), cap_quantile)}))
    x = attach_row(d, st)
    capped = F.least(F.col("adr"), F.col("cap"))
    width = (F.col("cap") - F.col("lo")) / bins
    b = F.when(width <= 0, F.lit(1)).otherwise(F.floor((capped - F.col("lo")) / width).cast("int") + 1)
    counts = x.select(F.least(b, F.lit(bins)).alias("bin")).groupBy("bin").count()
    grid = attach_row(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), st)
    w = (F.col("cap") - F.col("lo")) / bins
    return grid.join(counts, "bin", "left").select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"), (F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def pivot_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean room rate of kept bookings by arrival month (rows) and hotel (columns)."""
    d = bookings(spark, base).filter((F.col("is_canceled") == 0) & F.col("adr").isNotNull())
    d = d.withColumn("month_number", month_number(F.trim("arrival_date_month"), MONTH_NAMES)).filter(
        F.col("month_number").isNotNull())
    p = d.groupBy("month_number").pivot("hotel", ["City Hotel", "Resort Hotel"]).agg(F.avg("adr"))
    return p.select(F.col("month_number").cast("int"), F.col("`City Hotel`").alias("city"),
                    F.col("`Resort Hotel`").alias("resort"))


def column_diagnostics(spark: SparkSession, base: str, max_categories: int = 100) -> DataFrame:
    """Role of each booking column and flags for low distinctness or variance, one value, many categories."""
    d = bookings(spark, base)
    fields = d.schema.fields
    numeric = {f.name for f in fields if isinstance(f.dataType, NumericType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        aggs.append(F.count_distinct(F.col(f.name)).alias(f"d_{f.name}"))
        if f.name in numeric:
            aggs.append(F.var_samp(F.col(f.name)).alias(f"v_{f.name}"))
    row = d.agg(*aggs)
    structs = []
    for f in fields:
        dist = F.col(f"d_{f.name}")
        is_num = f.name in numeric
        role = F.when(dist == 2, "binary").otherwise(F.lit("numeric" if is_num else "categorical"))
        var = F.col(f"v_{f.name}") if is_num else F.lit(None).cast("double")
        structs.append(F.struct(
            F.lit(f.name).alias("column"), role.alias("role"), dist.alias("distinct"),
            (dist / F.col("_rows") < 0.01).alias("low_distinct"),
            (F.lit(is_num) & F.coalesce(var < 0.01, F.lit(False))).alias("low_variance"),
            (dist <= 1).alias("single_value"),
            ((role == "categorical") & (dist > max_categories)).alias("many_categories"),
        ))
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# ---------------------------------------------------------------- tests of association


def contingency(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Counts per (feature, non-null value) for label 0 (``c0``) and 1 (``c1``), zero cells kept."""
    stacked = df.select(label, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features])).alias("s"))
    stacked = stacked.select("s.feature", "s.value", label).filter(F.col("value").isNotNull())
    return stacked.groupBy("feature", "value").agg(F.count_if(F.col(label) == 0).alias("c0"),
                                                   F.count_if(F.col(label) == 1).alias("c1"))


def chi_square_table(cells: DataFrame, group: str = "feature", min_rows: int = 10) -> DataFrame:
    """Pearson chi-square of each group's value x label table (Yates' correction at 1 degree of freedom)."""
    tot = cells.groupBy(group).agg(F.sum("c0").alias("t0"), F.sum("c1").alias("t1"), F.count(F.lit(1)).alias("levels"))
    j = cells.join(tot, group)
    n = F.col("t0") + F.col("t1")
    row = F.col("c0") + F.col("c1")
    e0, e1 = row * F.col("t0") / n, row * F.col("t1") / n
    yates = F.col("levels") == 2

    def term(o: Column, e: Column) -> Column:
        diff = F.abs(o - e)
        adj = F.when(yates, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
        return F.when(e > 0, adj * adj / e)

    j = j.withColumn("_x", term(F.col("c0"), e0) + term(F.col("c1"), e1))
    g = j.groupBy(group).agg(F.first("levels").alias("levels"), F.first(n).alias("n"), F.sum("_x").alias("_stat"),
                             F.count_if(F.col("_x").isNull()).alias("_bad"))
    ok = (F.col("n") > min_rows) & (F.col("levels") >= 2) & (F.col("_bad") == 0)
    stat = F.when(ok, F.col("_stat"))
    dof = F.when(ok, (F.col("levels") - 1).cast("int"))
    return g.select(group, F.col("n").cast("bigint").alias("n"), F.col("levels").cast("int").alias("levels"),
                    stat.alias("statistic"), dof.alias("dof"))


def chi_square(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test of independence between booking categories and cancellation."""
    cols = ["hotel", "meal", "market_segment", "deposit_type", "customer_type"]
    t = chi_square_table(contingency(bookings(spark, base), cols, "is_canceled"))
    p = chi2_upper_p(F.col("statistic"), F.col("dof"))
    return t.withColumn("p", F.when(F.col("statistic").isNotNull(), p)).select(
        "feature", "n", "levels", "statistic", "dof", "p", (F.col("p") < 0.05).alias("significant"))


def category_collapse_audit(spark: SparkSession, base: str, top_n: int = 20) -> DataFrame:
    """Cancellation rates and chi-square of country before and after keeping only the top 20 values."""
    d = bookings(spark, base).filter(F.col("country").isNotNull())
    top = top_values(d, "country", top_n).select(F.col("value").alias("country"), F.lit(True).alias("_top"))
    d = d.join(top, "country", "left").withColumn(
        "after", F.when(F.col("_top"), F.col("country")).otherwise(F.lit("OTHER"))).withColumnRenamed("country", "before")
    cells = contingency(d, ["before", "after"], "is_canceled")
    rates = cells.groupBy("feature").agg(F.max(F.col("c1") / (F.col("c0") + F.col("c1"))).alias("max_rate"),
                                         F.min(F.col("c1") / (F.col("c0") + F.col("c1"))).alias("min_rate"))
    t = chi_square_table(cells, min_rows=0).join(rates, "feature")
    ret = t.agg(F.max(F.when(F.col("feature") == "after", F.col("statistic"))).alias("_a"),
                F.max(F.when(F.col("feature") == "before", F.col("statistic"))).alias("_b"))
    return attach_row(t, ret).select(
        F.col("feature").alias("stage"), "levels", "statistic", "dof", "max_rate", "min_rate",
        (F.col("_a") / F.col("_b")).alias("retained"))


def anova_f(spark: SparkSession, base: str) -> DataFrame:
    """One-way ANOVA F of numeric booking features across cancelled and kept bookings."""
    cols = ["lead_time", "adr", "booking_changes", "days_in_waiting_list", "total_of_special_requests",
            "previous_cancellations"]
    d = bookings(spark, base)
    stacked = d.select("is_canceled", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols])).alias("s")).select(
        "s.feature", "s.x", "is_canceled").filter(F.col("x").isNotNull())
    g = stacked.groupBy("feature", "is_canceled").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"),
                                                      F.sum(F.col("x") * F.col("x")).alias("q"))
    f = g.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"),
                                 F.sum(F.col("s") * F.col("s") / F.col("n")).alias("_between_raw"),
                                 F.count(F.lit(1)).alias("k"))
    ssb = F.col("_between_raw") - F.col("s") * F.col("s") / F.col("n")
    ssw = F.col("q") - F.col("_between_raw")
    msb = ssb / (F.col("k") - 1)
    msw = ssw / (F.col("n") - F.col("k"))
    fstat = F.when((msw > 0) & (F.col("k") >= 2), msb / msw)
    out = f.select("feature", F.col("n").cast("bigint"), fstat.alias("f"))
    out = out.withColumn("p", f_upper_p(F.col("f"), F.lit(1.0), F.col("n") - 2))
    w = Window.orderBy(F.col("f").desc_nulls_last(), F.col("feature"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- splits and encodings


def assign_folds(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Stratified k folds: within each class, rank by u('fold') and deal folds round-robin."""
    d = bookings(spark, base).select("booking_id", "is_canceled",
                                     hash_uniform(F.col("booking_id"), "fold").alias("u"))
    r = rank_within(d, ["is_canceled"], "u", ["booking_id"])
    return r.select("booking_id", "is_canceled", (1 + F.col("pos") % k).cast("int").alias("fold"))


def _train_flag() -> Column:
    return hash_uniform(F.col("booking_id"), "split") < 0.8


def label_encode_categories(spark: SparkSession, base: str, cols=("meal", "market_segment", "customer_type")
                            ) -> DataFrame:
    """Position of each value among sorted distinct training values; unseen and null get -1."""
    d = bookings(spark, base)
    out = d.select("booking_id", *cols)
    train = d.filter(_train_flag())
    for c in cols:
        vocab = train.filter(F.col(c).isNotNull()).select(c).distinct()
        vocab = vocab.withColumn(f"{c}_code", (F.row_number().over(Window.orderBy(c)) - 1).cast("int"))
        out = out.join(vocab, c, "left")
    return out.select("booking_id", *[F.coalesce(F.col(f"{c}_code"), F.lit(-1)).alias(f"{c}_code") for c in cols])


def one_hot_categories(spark: SparkSession, base: str, cols=("hotel", "meal", "deposit_type", "customer_type"),
                       max_values: int = 10) -> DataFrame:
    """Long one-hot flags (booking, column, level) for low-cardinality columns, first sorted level dropped.

    The level table holds at most ``max_values`` levels per column, so its
    broadcast is bounded by construction.
    """
    d = bookings(spark, base)
    stacked = d.select("booking_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("s")).select(
        "booking_id", "s.column", "s.value")
    distinct = stacked.filter(F.col("value").isNotNull()).select("column", "value").distinct()
    w = Window.partitionBy("column").orderBy("value")
    levels = distinct.select("column", F.col("value").alias("level"), F.row_number().over(w).alias("_r"),
                             F.count(F.lit(1)).over(Window.partitionBy("column")).alias("_k"))
    levels = levels.filter((F.col("_k") <= max_values) & (F.col("_r") > 1)).select("column", "level")
    j = stacked.join(F.broadcast(levels), "column")
    return j.select("booking_id", "column", "level",
                    F.coalesce(F.col("value") == F.col("level"), F.lit(False)).cast("int").alias("flag"))


def write_one_hot(spark: SparkSession, base: str, path: str) -> None:
    write_parquet(one_hot_categories(spark, base), os.path.join(path, "one_hot"))


def isolation_outliers(spark: SparkSession, base: str, contamination: float = 0.1) -> DataFrame:
    """Room rates flagged by a one-column isolation forest; the most isolated ``contamination`` share is flagged.

    The forest (100 trees on 256-row hash subsamples) scores every distinct
    booking with a known rate; rows at or above the exact score quantile
    1 - contamination are flagged, so equal rates share a flag.
    """
    from riskloom.operators.isolation import flag_top_share, isolation_scores

    d = bookings(spark, base).select("booking_id", F.col("adr").cast("double").alias("adr")).filter(
        F.col("adr").isNotNull())
    scored = isolation_scores(d, "booking_id", "adr").cache()
    return flag_top_share(scored, "score", contamination).select("booking_id", "adr", "flagged")
