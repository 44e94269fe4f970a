"""Adding what a table of periods says of each row's day, such as an office's name as it was then.

Rows and periods meet on their key and month, and the exact days decide. So a key with many periods never meets all of
its rows, and Spark can split a hot key further. Months before the first or after the last change count as one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from flowgate.reports.quality import utc_wall_clock


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def add_as_of(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    period_key: str,
    day: str,
    valid_from: str,
    valid_to: str,
    add: Sequence[str],
    form: Callable[[Column], Column] = lambda c: c,
) -> DataFrame:
    """Every row of ``df`` once, with the columns ``add`` of the period that holds for its ``key`` on its ``day``.

    ``valid_from`` and ``valid_to`` are a period's first and last day; null leaves that side open. Where periods of a
    key overlap, the one that began last holds. ``form`` is applied to both keys before they are compared. The day of a
    timestamp is its UTC date. Without a key, a day or a fitting period the added columns are null. Existing columns of
    these names are replaced.
    """
    first, last = F.to_date(F.lit("0001-01-01")), F.to_date(F.lit("9999-12-31"))
    known = periods.select(
        form(F.col(period_key)).alias("_key"), F.coalesce(F.col(valid_from).cast("date"), first).alias("_from"),
        F.coalesce(F.col(valid_to).cast("date"), last).alias("_to"), F.struct(*add).alias("_values"),
    ).where("_key is not null and _from <= _to")
    known = known.groupBy("_key", "_from").agg(F.max(F.struct("_to", "_values")).alias("p")).select("_key", "_from", "p.*")
    next_from = F.lead("_from").over(Window.partitionBy("_key").orderBy("_from"))
    known = known.withColumn("_to", F.least("_to", F.date_sub(next_from, 1)))
    changes = known.select(F.explode(F.array("_from", "_to")).alias("at")).where((F.col("at") > first) & (F.col("at") < last))
    low, high = changes.agg(F.min(_month(F.col("at"))), F.max(_month(F.col("at")))).first()

    def place(date: Column) -> Column:
        return F.least(F.greatest(_month(date), F.lit(low or 0)), F.lit(high or 0))

    known = known.withColumn("_month", F.explode(F.sequence(place(F.col("_from")), place(F.col("_to")))))
    date = utc_wall_clock(F.col(day)).cast("date") if isinstance(df.schema[day].dataType, TimestampType) else F.col(day).cast("date")
    rows = df.withColumns({"_row_key": form(F.col(key)), "_day": date})
    holds = (F.col("_row_key") == F.col("_key")) & (place(F.col("_day")) == F.col("_month")) & F.col("_day").between(F.col("_from"), F.col("_to"))
    joined = rows.join(known, holds, "left")
    return joined.withColumns({name: F.col(f"_values.{name}") for name in add}).drop("_row_key", "_day", "_key", "_from", "_to", "_month", "_values")
