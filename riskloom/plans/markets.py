"""Price-series indicators per symbol: moving averages, EMAs, MACD, crossovers, trend report.

Every window is partitioned by symbol.  A symbol's history is a calendar of
daily bars, bounded by its length in time rather than by the data volume, so
one series always fits in a task.  The exponential averages are sequential
recursions, so they run per symbol in ``applyInPandas`` (Arrow batches);
everything else stays in Spark windows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table

ORDER = ["trade_date", "bar_id"]


def bars(spark: SparkSession, base: str) -> DataFrame:
    """Distinct bars with a close price."""
    return read_table(spark, base, "price_bars").dropDuplicates(["bar_id"]).filter(F.col("close").isNotNull())


def moving_average_columns(df: DataFrame, windows=(5, 20, 60), value: str = "close", by: str = "symbol") -> DataFrame:
    """Trailing means over the last w rows of each symbol; null until w rows exist."""
    base = Window.partitionBy(by).orderBy(*ORDER)
    cols = {}
    for w in windows:
        frame = base.rowsBetween(-(w - 1), 0)
        cols[f"ma{w}"] = F.when(F.count(F.col(value)).over(frame) == w, F.avg(F.col(value)).over(frame))
    return df.withColumns(cols)


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 5, 20 and 60-bar mean closes for every bar."""
    d = moving_average_columns(bars(spark, base))
    return d.select("bar_id", "symbol", "trade_date", "ma5", "ma20", "ma60")


def _ewm(x: np.ndarray, span: int) -> np.ndarray:
    """Adjusted EWMA: sum (1-a)^i x[t-i] / sum (1-a)^i, computed by its stable recursion."""
    a = 2.0 / (span + 1.0)
    out = np.empty(len(x))
    num = den = 0.0
    for i, v in enumerate(x):
        num = v + (1 - a) * num
        den = 1.0 + (1 - a) * den
        out[i] = num / den
    return out


def _macd_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(ORDER, kind="mergesort")
    close = pdf["close"].to_numpy(dtype="float64")
    e12, e26 = _ewm(close, 12), _ewm(close, 26)
    macd = e12 - e26
    signal = _ewm(macd, 9)
    return pd.DataFrame({"bar_id": pdf["bar_id"].to_numpy(), "ema12": e12, "ema26": e26, "macd": macd,
                         "signal": signal, "histogram": macd - signal})


MACD_SCHEMA = "bar_id bigint, ema12 double, ema26 double, macd double, signal double, histogram double"


def ewma_macd_frame(df: DataFrame) -> DataFrame:
    return df.select("symbol", "bar_id", "trade_date", "close").groupBy("symbol").applyInPandas(_macd_group, MACD_SCHEMA)


def ewma_macd(spark: SparkSession, base: str) -> DataFrame:
    """EMA 12 and 26 of close, MACD, its EMA 9 signal and the histogram for every bar."""
    return ewma_macd_frame(bars(spark, base))


def indicators(spark: SparkSession, base: str) -> DataFrame:
    b = bars(spark, base)
    return moving_average_columns(b).join(ewma_macd_frame(b), "bar_id")


def crossover_signals(spark: SparkSession, base: str, last_n: int = 10) -> DataFrame:
    """The latest crossover events per symbol: MACD against its signal and MA5 against MA20."""
    d = indicators(spark, base)
    w = Window.partitionBy("symbol").orderBy(*ORDER)
    a = F.coalesce(F.col("macd") > F.col("signal"), F.lit(False))
    b = F.coalesce(F.col("ma5") > F.col("ma20"), F.lit(False))
    s = d.select("symbol", "bar_id", "trade_date", a.alias("a"), b.alias("b"),
                 F.lag(a).over(w).alias("pa"), F.lag(b).over(w).alias("pb"))
    ev = s.select("symbol", "bar_id", "trade_date", F.explode(F.array(
        F.when(F.col("pa").isNotNull() & (F.col("a") != F.col("pa")),
               F.when(F.col("a"), F.lit("macd_up")).otherwise(F.lit("macd_down"))),
        F.when(F.col("pb").isNotNull() & (F.col("b") != F.col("pb")),
               F.when(F.col("b"), F.lit("ma_up")).otherwise(F.lit("ma_down"))))).alias("kind")).filter(
        F.col("kind").isNotNull())
    wl = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc(), F.col("bar_id").desc(), F.col("kind").desc())
    return ev.withColumn("_r", F.row_number().over(wl)).filter(F.col("_r") <= last_n).drop("_r")


def price_trend_report(spark: SparkSession, base: str) -> DataFrame:
    """Latest close per symbol with its averages, MACD, trend regime and MACD signal."""
    d = indicators(spark, base)
    latest = d.groupBy("symbol").agg(F.max_by(F.struct("trade_date", "close", "ma5", "ma20", "ma60", "macd", "signal"),
                                              F.struct(*ORDER)).alias("r")).select("symbol", "r.*")
    c, m5, m20, m60 = (F.col(x) for x in ("close", "ma5", "ma20", "ma60"))
    trend = (F.when((c > m5) & (m5 > m20) & (m20 > m60), "strong_up").when((c > m20) & (m20 > m60), "up")
             .when((c < m5) & (m5 < m20) & (m20 < m60), "strong_down").when((c < m20) & (m20 < m60), "down")
             .otherwise("sideways"))
    sig = F.when(F.col("macd") > F.col("signal"), "buy").when(F.col("macd") < F.col("signal"), "sell").otherwise("neutral")
    return latest.select("symbol", "trade_date", "close", "ma5", "ma20", "ma60", "macd", "signal",
                         F.coalesce(trend, F.lit("sideways")).alias("trend"), sig.alias("macd_signal"))
