"""What each later delivery of a file changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions.columns import MONEY_TYPE
from farebox.operators import bounded_broadcast
from farebox.sources import delivered


def correction_report(lines: DataFrame, schema: StructType, amount: str) -> DataFrame:
    """Trips added, removed and kept, and the change of ``amount``, per repeated delivery of a file.

    Each delivery is compared with the latest earlier one of the same file name. Trips
    are equal when all ``schema`` columns are, NULLs included; a trip held several
    times counts as often. Amounts are summed exactly as written in the lines.

    Every trip is counted once for its own delivery and once for the next, so both
    sides meet in one aggregation without a join of the deliveries.
    """
    order = Window.partitionBy("file_name").orderBy("arrived_at")
    steps = (
        lines.groupBy("file_name", "arrived_at")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "file_name",
            "arrived_at",
            F.lag("arrived_at").over(order).isNotNull().alias("__again"),
            F.lead("arrived_at").over(order).alias("__next"),
        )
        .where(F.col("__again") | F.col("__next").isNotNull())
        .checkpoint()
    )
    repeated = lines.join(bounded_broadcast(steps.select("file_name", "arrived_at")), ["file_name", "arrived_at"], "left_semi")
    parsed = delivered.parse_delivered_lines(repeated, schema, exact_names=False, texts={"__written": amount})
    trips = parsed.where(F.col("reason").isNull()).withColumn(
        "__amount", F.coalesce(F.col("__written").try_cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))
    )
    # Side 1 is a delivery's own trips; side -1 those it is compared with.
    sides = F.filter(
        F.array(
            F.struct(F.when(F.col("__again"), F.col("arrived_at")).alias("report"), F.lit(1).alias("side")),
            F.struct(F.col("__next").alias("report"), F.lit(-1).alias("side")),
        ),
        lambda s: s["report"].isNotNull(),
    )
    counted = (
        trips.join(bounded_broadcast(steps), ["file_name", "arrived_at"])
        .withColumn("__s", F.explode(sides))
        .groupBy("file_name", F.col("__s.report").alias("__report"), *schema.fieldNames())
        .agg(
            F.count_if(F.col("__s.side") == 1).alias("__now"),
            F.count_if(F.col("__s.side") == -1).alias("__before"),
            F.sum(F.when(F.col("__s.side") == 1, F.col("__amount")).otherwise(-F.col("__amount"))).alias("__change"),
        )
    )
    now, before, none = F.col("__now"), F.col("__before"), F.lit(0)
    changes = counted.groupBy("file_name", F.col("__report").alias("arrived_at")).agg(
        F.sum(F.greatest(now - before, none)).alias("trips_added"),
        F.sum(F.greatest(before - now, none)).alias("trips_removed"),
        F.sum(F.least(now, before)).alias("trips_kept"),
        F.sum("__change").cast(MONEY_TYPE).alias("revenue_change"),
    )
    # Deliveries without a single good line on either side still get their row.
    reported = steps.where("__again").select("file_name", "arrived_at")
    return reported.join(changes, ["file_name", "arrived_at"], "left").select(
        "file_name",
        "arrived_at",
        *[F.coalesce(c, none).cast("bigint").alias(c) for c in ("trips_added", "trips_removed", "trips_kept")],
        F.coalesce("revenue_change", none.cast(MONEY_TYPE)).alias("revenue_change"),
    )
