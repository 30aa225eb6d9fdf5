"""Do the item codes of one variable measure the same thing?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import dictionary as d
from wardflow.operators.filters import valid_chart_events
from wardflow.operators.measurements import long_values


def item_code_agreement(chartevents: DataFrame, rules=d.RULES) -> DataFrame:
    """Compares each item code's values with those of the other codes of its variable.

    ``distance`` is the largest gap between the two cumulative distributions
    (0: alike, 1: apart).  A code for alarm limits, another specimen or another
    unit stands out by it and by its median.  Repeated deliveries count once.

    Values are counted before anything is ordered, so each code's order covers
    the different values of its variable, however many events there are.
    """
    codes = [code for rule in rules for code in rule.codes]
    known = valid_chart_events(chartevents).where(F.col("itemid").isin(codes))
    counts = (long_values(known, ["row_id", "itemid"], rules).distinct()
              .groupBy("variable", "itemid", "value").agg(F.count(F.lit(1)).alias("n")))
    # Each code meets the values of all codes of its variable: a dozen at most.
    targets = {name: sorted({c for r in rules if r.column == name for c in r.codes}) for name in {r.column for r in rules}}
    fan_out = F.create_map(*[part for name, items in targets.items()
                             for part in (F.lit(name), F.array(*map(F.lit, items)))])
    own = F.col("itemid") == F.col("target")
    levels = (counts.withColumn("target", F.explode(fan_out[F.col("variable")]))
              .groupBy("variable", "target", "value")
              .agg(F.sum(F.when(own, F.col("n")).otherwise(0)).alias("own"),
                   F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("others")))
    whole = Window.partitionBy("variable", "target")
    up_to = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    for side in ("own", "others"):
        levels = (levels.withColumn(f"{side}_total", F.sum(side).over(whole))
                  .withColumn(f"{side}_so_far", F.sum(side).over(up_to)))

    def median(side: str):
        so_far, total = F.col(f"{side}_so_far"), F.col(f"{side}_total")
        # The middle value, or the mean of the two in the middle.
        return (F.min(F.when(so_far * 2 >= total, F.col("value")))
                + F.min(F.when(so_far * 2 > total, F.col("value")))) / 2

    gap = F.abs(F.col("own_so_far") / F.col("own_total") - F.col("others_so_far") / F.col("others_total"))
    return (levels.where("own_total > 0 and others_total > 0")
            .groupBy(F.col("target").alias("itemid"), "variable")
            .agg(F.max("own_total").alias("n"), F.max("others_total").alias("n_others"),
                 median("own").alias("median_value"), median("others").alias("median_others"),
                 F.max(gap).alias("distance")))
