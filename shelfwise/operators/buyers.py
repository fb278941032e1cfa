"""Buyers over time: whether they come back, and which are alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfwise.operators.sales import CHANNELS, kept_lines, with_amount

FEATURES = ["recency", "frequency", "spending"]
#: Squared distances up to this are what rounding leaves between equal buyers and their mean.
ROUNDING = 1e-20


def cohort_retention(lines_wk: DataFrame) -> DataFrame:
    """Buyers of each first month, how many buy again in each later month, and for how much.

    Lines are summed by buyer and month first, so a buyer's window holds one row a month.
    """
    bought = with_amount(lines_wk.where((F.col("quantity") > 0) & F.col("bill_customer_sk").isNotNull()))
    months = (bought.groupBy("bill_customer_sk", F.trunc("d_date", "month").alias("month"))
              .agg(F.sum("sales_amt").alias("amt")))
    first = F.min("month").over(Window.partitionBy("bill_customer_sk"))
    found = (months.withColumn("cohort_month", first)
             .withColumn("month_no", F.months_between("month", "cohort_month").cast("int"))
             .groupBy("cohort_month", "month_no").agg(F.count("*").alias("buyers"), F.sum("amt").cast("decimal(38,2)").alias("sales_amt")))
    whole = F.max(F.when(F.col("month_no") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return found.select("cohort_month", "month_no", "buyers", whole.alias("cohort_buyers"), "sales_amt")


def buyer_totals(lines_wk: DataFrame) -> DataFrame:
    """Per buyer: days since their last sale, counted from the last of all, lines and exact amount."""
    last = lines_wk.where(F.col("bill_customer_sk").isNotNull())
    totals = (with_amount(last).groupBy("bill_customer_sk")
              .agg(F.max("sold_date_sk").alias("day"), F.count("*").alias("lines"), F.sum("sales_amt").cast("decimal(38,2)").alias("sales_amt")))
    end = totals.agg(F.max("day")).first()[0]
    return totals.select("bill_customer_sk", (F.lit(end) - F.col("day")).cast("bigint").alias("recency_days"), "lines", "sales_amt")


def scaled_features(totals: DataFrame) -> DataFrame:
    """Recency, frequency and spending with mean 0 and deviation 1 over all buyers; a constant one is 0."""
    amount = F.greatest(F.col("sales_amt"), F.lit(0)).cast("double")
    raw = totals.withColumns({"recency": F.col("recency_days").cast("double"), "frequency": F.log1p("lines"), "spending": F.log1p(amount)})
    stats = raw.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in FEATURES for f in (F.avg, F.stddev_pop)]).first()

    def scaled(c: str) -> Column:
        deviation = stats[f"stddev_pop_{c}"]
        # A deviation this small is what rounding leaves of a constant.
        return (F.col(c) - stats[f"avg_{c}"]) / deviation if deviation and deviation > 1e-9 else F.lit(0.0)
    return raw.withColumns({c: scaled(c) for c in FEATURES})


def _nearest(centres: Sequence[Sequence[float]]) -> Column:
    """``(distance, segment)`` of the nearest centre, segments counted from 1."""
    def distance(centre: Sequence[float]) -> Column:
        return sum(((F.col(c) - F.lit(x)) ** 2 for c, x in zip(FEATURES, centre)), F.lit(0.0))
    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("segment")) for i, c in enumerate(centres, 1)]))


def segments(buyers: DataFrame, many: int = 5, unsettled: float = 0.001) -> DataFrame:
    """Add ``segment``: k-means over the scaled features, each round one aggregation over all buyers.

    Rounds end once at most the share ``unsettled`` of buyers would change segments. A centre that loses all its
    buyers moves to a buyer far from theirs, so segments stay empty only if fewer than ``many`` different
    buyers exist. Centres start at quantiles of the features' sum.
    """
    total = buyers.select(*FEATURES, (F.col("frequency") + F.col("spending") - F.col("recency")).alias("value"))
    cuts = total.agg(F.percentile_approx("value", [i / many for i in range(1, many)] or [0.5], 1000)).first()[0]
    if cuts is None:
        return buyers.withColumn("segment", F.lit(1))
    group = sum(((F.col("value") > c).cast("int") for c in cuts[:many - 1]), F.lit(0))
    started = total.groupBy(group.alias("group")).agg(*[F.avg(c).alias(c) for c in FEATURES]).orderBy("group")
    centres = [[r[c] for c in FEATURES] for r in started.collect()]
    before = None
    while True:
        found = _segment_means(buyers, centres, before or centres)
        far = sorted((r["farthest"] for r in found.values() if r["farthest"]["distance"] > ROUNDING), reverse=True)
        whole = len(found) == many or not far
        # The centres are the means of the segments that ``before`` gave, so who moves is nearer to another mean.
        if whole and before and sum(r["moved"] for r in found.values()) <= unsettled * sum(r["buyers"] for r in found.values()):
            return buyers.withColumn("segment", _nearest(before)["segment"])
        before = centres if whole else None
        moved = [found.pop(i, None) or (far.pop(0) if far else None) for i in range(1, many + 1)]
        centres = [[r[c] for c in FEATURES] for r in moved if r]


def _segment_means(buyers: DataFrame, centres: list[list[float]], before: list[list[float]]) -> dict[int, Row]:
    """Mean, size and farthest buyer of each segment, and how many buyers changed segments since ``before``."""
    near = buyers.select(*FEATURES, _nearest(centres).alias("near"), _nearest(before)["segment"].alias("was"))
    found = near.groupBy(F.col("near.segment").alias("segment")).agg(
        *[F.avg(c).alias(c) for c in FEATURES], F.count("*").alias("buyers"),
        F.count(F.when(F.col("near.segment") != F.col("was"), 1)).alias("moved"),
        F.max(F.struct("near.distance", *FEATURES)).alias("farthest"))
    return {r["segment"]: r for r in found.collect()}


def channel_mix(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines and amount that each of ``customers`` (c_customer_sk) bought through each channel, and their shares.

    Lines are summed by buyer before the join. Shares are null where there is nothing to share.
    """
    bought = with_amount(kept_lines(lines).where(F.col("bill_customer_sk").isNotNull())).groupBy(F.col("bill_customer_sk").alias("c_customer_sk"))
    of = {c: F.col("channel") == c for c in CHANNELS}
    sums = bought.agg(*[F.count(F.when(here, 1)).alias(f"{c}_lines") for c, here in of.items()],
                      *[F.sum(F.when(here, F.col("sales_amt"))).cast("decimal(38,2)").alias(f"{c}_amt") for c, here in of.items()])
    figures = [f"{c}_{what}" for what in ("lines", "amt") for c in CHANNELS]
    rows = customers.select("c_customer_sk").join(sums, "c_customer_sk", "left")
    rows = rows.withColumns({f: F.coalesce(F.col(f), F.lit(0)).cast(sums.schema[f].dataType) for f in figures})

    def share(figure: str) -> Column:
        what = figure.split("_")[1]
        whole = sum((F.col(f"{c}_{what}") for c in CHANNELS), F.lit(0)).cast("double")
        return F.when(whole > 0, F.col(figure).cast("double") / whole).alias(f"{figure.split('_')[0]}_{what.removesuffix('s')}_share")
    return rows.select("c_customer_sk", *figures, *[share(f) for f in figures])


def sales_by_version(lines_wk: DataFrame, history: DataFrame) -> DataFrame:
    """Weekly sales of each customer version: lines belong to the version that held on their day.

    Sales before a customer's first version belong to the first. Lines are summed by buyer and day before
    they meet the versions, so even lines without a buyer are few rows by then.
    """
    days = (with_amount(lines_wk).groupBy("bill_customer_sk", "d_date", "yr_num", "wk_num")
            .agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("qty"), F.sum("sales_amt").alias("amt"), F.sum("net_profit").alias("profit")))
    first = F.min("start_date").over(Window.partitionBy("c_customer_sk"))
    versions = history.select("c_customer_sk", "start_date", "end_date", (F.col("start_date") == first).alias("is_first"))
    day = F.col("d_date").cast("timestamp_ntz")
    held = ((F.col("bill_customer_sk") == F.col("c_customer_sk")) & (F.col("is_first") | (F.col("start_date") <= day))
            & (F.col("end_date").isNull() | (day < F.col("end_date"))))
    return (days.join(versions, held, "left")
            .groupBy("c_customer_sk", "start_date", F.col("yr_num").cast("int").alias("yr_num"), F.col("wk_num").cast("int").alias("wk_num"))
            .agg(F.sum("n_lines").alias("n_lines"), F.sum("qty").cast("bigint").alias("sum_qty_wk"),
                 F.sum("amt").cast("decimal(38,2)").alias("sum_amt_wk"), F.sum("profit").cast("decimal(38,2)").alias("sum_profit_wk")))
