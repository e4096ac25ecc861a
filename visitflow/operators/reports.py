"""Trend reports over the stored daily counts.

Input: ``daily_counts`` with ``clinic_id``, ``appointment_date`` and
``appointment_count``; a sparse series with no rows for days a clinic had no
bookings.  Averages therefore cover observed days only (gaps are not zeros),
and "previous day" means the previous observed date, however far back.

Every report aggregates before it windows: per-date totals (one row per
calendar day) or per-clinic series (one row per clinic and day), so the windows
partitioned by clinic -- or the single overall series -- hold at most one row
per day and stay small however many bookings the counts summarise.  Top-k
results use ``orderBy().limit()`` (a ``TakeOrderedAndProject``) or a
``row_number`` filter, which Spark runs as a per-partition group limit.

Each report has a DuckDB SQL text beside it (``*_SQL``) stating the same
result over a view named ``daily_counts``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.timestamps import calendar_month, weekday_name
from visitflow.session import numbered

_COUNT = "appointment_count"


def daily_totals(counts: DataFrame) -> DataFrame:
    """Total appointments and reporting clinics per observed date."""
    return counts.groupBy("appointment_date").agg(
        F.sum(_COUNT).cast("bigint").alias("total_appointments"),
        F.countDistinct("clinic_id").alias("clinics"),
    )


DAILY_TOTALS_SQL = """
SELECT appointment_date, CAST(SUM(appointment_count) AS BIGINT) AS total_appointments,
       COUNT(DISTINCT clinic_id) AS clinics
FROM daily_counts GROUP BY appointment_date
"""


def clinic_daily_averages(counts: DataFrame) -> DataFrame:
    """Every clinic's observed days, total, average per observed day and rank."""
    per = counts.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum(_COUNT).cast("bigint").alias("total")
    ).withColumn("avg_per_day", F.col("total") / F.col("days"))
    ranked = numbered(per, "rank", F.desc("avg_per_day"), F.asc("clinic_id"))
    return ranked.select("clinic_id", "days", "total", "avg_per_day", F.col("rank").cast("int"))


CLINIC_DAILY_AVERAGES_SQL = """
SELECT clinic_id, days, total, avg_per_day,
       CAST(ROW_NUMBER() OVER (ORDER BY avg_per_day DESC, clinic_id) AS INTEGER) AS rank
FROM (SELECT clinic_id, COUNT(*) AS days, CAST(SUM(appointment_count) AS BIGINT) AS total,
             SUM(appointment_count) / COUNT(*) AS avg_per_day
      FROM daily_counts GROUP BY clinic_id)
"""


def busiest_clinic(counts: DataFrame) -> DataFrame:
    """The clinic with the highest average per observed day; ties to the smallest id."""
    return (
        counts.groupBy("clinic_id")
        .agg(F.avg(_COUNT).alias("avg_per_day"))
        .orderBy(F.desc("avg_per_day"), F.asc("clinic_id"))
        .limit(1)
    )


BUSIEST_CLINIC_SQL = """
SELECT clinic_id, AVG(appointment_count) AS avg_per_day
FROM daily_counts GROUP BY clinic_id
ORDER BY avg_per_day DESC, clinic_id LIMIT 1
"""


def weekday_averages(counts: DataFrame) -> DataFrame:
    """Per weekday: dates observed and the mean of their daily totals."""
    totals = counts.groupBy("appointment_date").agg(F.sum(_COUNT).alias("total"))
    return totals.groupBy(weekday_name("appointment_date").alias("weekday_name")).agg(
        F.count(F.lit(1)).alias("dates"), F.avg("total").alias("avg_appointments")
    )


WEEKDAY_AVERAGES_SQL = """
SELECT dayname(appointment_date) AS weekday_name, COUNT(*) AS dates, AVG(total) AS avg_appointments
FROM (SELECT appointment_date, SUM(appointment_count) AS total FROM daily_counts GROUP BY appointment_date)
GROUP BY 1
"""


def busiest_weekday(counts: DataFrame) -> DataFrame:
    """The weekday whose daily totals average highest (an average of sums)."""
    return (
        weekday_averages(counts)
        .select("weekday_name", "avg_appointments")
        .orderBy(F.desc("avg_appointments"), F.asc("weekday_name"))
        .limit(1)
    )


BUSIEST_WEEKDAY_SQL = """
SELECT dayname(appointment_date) AS weekday_name, AVG(total) AS avg_appointments
FROM (SELECT appointment_date, SUM(appointment_count) AS total FROM daily_counts GROUP BY appointment_date)
GROUP BY 1 ORDER BY avg_appointments DESC, weekday_name LIMIT 1
"""


def overall_day_changes(counts: DataFrame) -> DataFrame:
    """Each date's total against the previous observed date's total.

    The window has no partition key, but it runs over one row per calendar
    date, after the totals are aggregated.
    """
    totals = counts.groupBy("appointment_date").agg(F.sum(_COUNT).cast("bigint").alias("total_appointments"))
    w = Window.orderBy("appointment_date")
    return (
        totals.select(
            "appointment_date",
            F.lag("appointment_date").over(w).alias("prev_date"),
            "total_appointments",
            F.lag("total_appointments").over(w).alias("prev_total"),
        )
        .where(F.col("prev_date").isNotNull())
        .withColumn("spike", F.col("total_appointments") - F.col("prev_total"))
    )


OVERALL_DAY_CHANGES_SQL = """
SELECT * FROM (
  SELECT appointment_date,
         LAG(appointment_date) OVER (ORDER BY appointment_date) AS prev_date,
         total_appointments,
         LAG(total_appointments) OVER (ORDER BY appointment_date) AS prev_total,
         total_appointments - LAG(total_appointments) OVER (ORDER BY appointment_date) AS spike
  FROM (SELECT appointment_date, CAST(SUM(appointment_count) AS BIGINT) AS total_appointments
        FROM daily_counts GROUP BY appointment_date))
WHERE prev_date IS NOT NULL
"""


def top_spikes_overall(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` dates with the largest rise over the previous observed date."""
    return overall_day_changes(counts).orderBy(F.desc("spike"), F.asc("appointment_date")).limit(k)


TOP_SPIKES_OVERALL_SQL = f"""
SELECT * FROM ({OVERALL_DAY_CHANGES_SQL}) ORDER BY spike DESC, appointment_date LIMIT 3
"""


def clinic_day_changes(counts: DataFrame) -> DataFrame:
    """Each clinic day against that clinic's previous observed day."""
    per = counts.groupBy("clinic_id", "appointment_date").agg(
        F.sum(_COUNT).cast("bigint").alias("total_appointments")
    )
    w = Window.partitionBy("clinic_id").orderBy("appointment_date")
    return (
        per.select(
            "clinic_id",
            "appointment_date",
            F.lag("appointment_date").over(w).alias("prev_date"),
            "total_appointments",
            F.lag("total_appointments").over(w).alias("prev_total"),
        )
        .where(F.col("prev_date").isNotNull())
        .withColumn("spike", F.col("total_appointments") - F.col("prev_total"))
    )


CLINIC_DAY_CHANGES_SQL = """
SELECT * FROM (
  SELECT clinic_id, appointment_date,
         LAG(appointment_date) OVER w AS prev_date,
         total_appointments,
         LAG(total_appointments) OVER w AS prev_total,
         total_appointments - LAG(total_appointments) OVER w AS spike
  FROM (SELECT clinic_id, appointment_date, CAST(SUM(appointment_count) AS BIGINT) AS total_appointments
        FROM daily_counts GROUP BY clinic_id, appointment_date)
  WINDOW w AS (PARTITION BY clinic_id ORDER BY appointment_date))
WHERE prev_date IS NOT NULL
"""


def _top_per_clinic(changes: DataFrame, k: int, largest: bool) -> DataFrame:
    order = F.desc("spike") if largest else F.asc("spike")
    rn = F.row_number().over(Window.partitionBy("clinic_id").orderBy(order, F.asc("appointment_date")))
    return changes.withColumn("_rn", rn).where(F.col("_rn") <= k).drop("_rn")


def top_spikes_per_clinic(counts: DataFrame, k: int = 3) -> DataFrame:
    """Per clinic, the ``k`` largest rises over its previous observed day."""
    return _top_per_clinic(clinic_day_changes(counts), k, largest=True)


TOP_SPIKES_PER_CLINIC_SQL = f"""
SELECT clinic_id, appointment_date, prev_date, total_appointments, prev_total, spike FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY clinic_id ORDER BY spike DESC, appointment_date) AS rn
  FROM ({CLINIC_DAY_CHANGES_SQL})) WHERE rn <= 3
"""


def top_drops_per_clinic(counts: DataFrame, k: int = 3) -> DataFrame:
    """Per clinic, the ``k`` largest falls (smallest signed change)."""
    return _top_per_clinic(clinic_day_changes(counts), k, largest=False)


TOP_DROPS_PER_CLINIC_SQL = f"""
SELECT clinic_id, appointment_date, prev_date, total_appointments, prev_total, spike FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY clinic_id ORDER BY spike ASC, appointment_date) AS rn
  FROM ({CLINIC_DAY_CHANGES_SQL})) WHERE rn <= 3
"""


def clinic_weekday_averages(counts: DataFrame) -> DataFrame:
    """Average count per observed day for every clinic and weekday."""
    return counts.groupBy("clinic_id", weekday_name("appointment_date").alias("weekday_name")).agg(
        F.count(F.lit(1)).alias("days"), F.avg(_COUNT).alias("avg_appointments")
    )


CLINIC_WEEKDAY_AVERAGES_SQL = """
SELECT clinic_id, dayname(appointment_date) AS weekday_name, COUNT(*) AS days,
       AVG(appointment_count) AS avg_appointments
FROM daily_counts GROUP BY 1, 2
"""


def busiest_weekday_per_clinic(counts: DataFrame) -> DataFrame:
    """Per clinic, the weekday with the highest average; ties to the smallest name."""
    rn = F.row_number().over(
        Window.partitionBy("clinic_id").orderBy(F.desc("avg_appointments"), F.asc("weekday_name"))
    )
    return (
        clinic_weekday_averages(counts)
        .withColumn("_rn", rn)
        .where(F.col("_rn") == 1)
        .select("clinic_id", "weekday_name", "avg_appointments")
    )


BUSIEST_WEEKDAY_PER_CLINIC_SQL = f"""
SELECT clinic_id, weekday_name, avg_appointments FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY clinic_id ORDER BY avg_appointments DESC, weekday_name) AS rn
  FROM ({CLINIC_WEEKDAY_AVERAGES_SQL})) WHERE rn = 1
"""


def busiest_clinic_per_month(counts: DataFrame) -> DataFrame:
    """Per calendar month, the clinic with the highest average per observed day."""
    per = counts.groupBy(calendar_month("appointment_date").alias("month"), "clinic_id").agg(F.avg(_COUNT).alias("avg_per_day"))
    rn = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("avg_per_day"), F.asc("clinic_id")))
    return per.withColumn("_rn", rn).where(F.col("_rn") == 1).select("month", "clinic_id", "avg_per_day")


BUSIEST_CLINIC_PER_MONTH_SQL = """
SELECT month, clinic_id, avg_per_day FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY avg_per_day DESC, clinic_id) AS rn
  FROM (SELECT strftime(appointment_date, '%Y-%m') AS month, clinic_id, AVG(appointment_count) AS avg_per_day
        FROM daily_counts GROUP BY 1, 2)) WHERE rn = 1
"""


def monthly_clinic_counts(counts: DataFrame) -> DataFrame:
    """Monthly totals per clinic with the number of observed days."""
    return counts.groupBy("clinic_id", calendar_month("appointment_date").alias("month")).agg(
        F.sum(_COUNT).cast("bigint").alias("appointments"), F.count(F.lit(1)).alias("days")
    )


MONTHLY_CLINIC_COUNTS_SQL = """
SELECT clinic_id, strftime(appointment_date, '%Y-%m') AS month,
       CAST(SUM(appointment_count) AS BIGINT) AS appointments, COUNT(*) AS days
FROM daily_counts GROUP BY 1, 2
"""


def monthly_changes_per_clinic(counts: DataFrame) -> DataFrame:
    """Each clinic month against the clinic's previous month with data."""
    w = Window.partitionBy("clinic_id").orderBy("month")
    return (
        monthly_clinic_counts(counts)
        .select(
            "clinic_id",
            "month",
            F.lag("month").over(w).alias("prev_month"),
            "appointments",
            F.lag("appointments").over(w).alias("prev_appointments"),
        )
        .where(F.col("prev_month").isNotNull())
        .withColumn("change", F.col("appointments") - F.col("prev_appointments"))
    )


MONTHLY_CHANGES_PER_CLINIC_SQL = f"""
SELECT * FROM (
  SELECT clinic_id, month, LAG(month) OVER w AS prev_month, appointments,
         LAG(appointments) OVER w AS prev_appointments,
         appointments - LAG(appointments) OVER w AS change
  FROM ({MONTHLY_CLINIC_COUNTS_SQL}) WINDOW w AS (PARTITION BY clinic_id ORDER BY month))
WHERE prev_month IS NOT NULL
"""


def weekly_totals(counts: DataFrame) -> DataFrame:
    """Totals per ISO week (starting Monday) with the number of observed dates."""
    week = F.date_trunc("week", F.col("appointment_date")).cast("date")
    return counts.groupBy(week.alias("week_start")).agg(
        F.sum(_COUNT).cast("bigint").alias("appointments"),
        F.countDistinct("appointment_date").alias("days"),
    )


WEEKLY_TOTALS_SQL = """
SELECT CAST(date_trunc('week', appointment_date) AS DATE) AS week_start,
       CAST(SUM(appointment_count) AS BIGINT) AS appointments, COUNT(DISTINCT appointment_date) AS days
FROM daily_counts GROUP BY 1
"""


def clinic_activity_span(counts: DataFrame) -> DataFrame:
    """Each clinic's first and last reporting day, observed days and total."""
    return counts.groupBy("clinic_id").agg(
        F.min("appointment_date").alias("first_date"),
        F.max("appointment_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum(_COUNT).cast("bigint").alias("total"),
    )


CLINIC_ACTIVITY_SPAN_SQL = """
SELECT clinic_id, MIN(appointment_date) AS first_date, MAX(appointment_date) AS last_date,
       COUNT(*) AS days, CAST(SUM(appointment_count) AS BIGINT) AS total
FROM daily_counts GROUP BY clinic_id
"""


def clinic_longest_gaps(counts: DataFrame) -> DataFrame:
    """Per clinic, the longest stretch between consecutive observed days; ties to the earliest."""
    days = counts.select("clinic_id", "appointment_date").distinct()
    w = Window.partitionBy("clinic_id").orderBy("appointment_date")
    gaps = days.select(
        "clinic_id",
        F.lag("appointment_date").over(w).alias("gap_start"),
        F.col("appointment_date").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull()).withColumn("gap_days", F.datediff("gap_end", "gap_start"))
    rn = F.row_number().over(Window.partitionBy("clinic_id").orderBy(F.desc("gap_days"), F.asc("gap_start")))
    return gaps.withColumn("_rn", rn).where(F.col("_rn") == 1).select("clinic_id", "gap_start", "gap_end", "gap_days")


CLINIC_LONGEST_GAPS_SQL = """
SELECT clinic_id, gap_start, gap_end, gap_days FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY clinic_id ORDER BY gap_days DESC, gap_start) AS rn FROM (
    SELECT clinic_id, LAG(appointment_date) OVER (PARTITION BY clinic_id ORDER BY appointment_date) AS gap_start,
           appointment_date AS gap_end,
           CAST(appointment_date - LAG(appointment_date) OVER (PARTITION BY clinic_id ORDER BY appointment_date) AS INTEGER) AS gap_days
    FROM (SELECT DISTINCT clinic_id, appointment_date FROM daily_counts))
  WHERE gap_start IS NOT NULL) WHERE rn = 1
"""


def rolling_average_per_clinic(counts: DataFrame, days: int = 7) -> DataFrame:
    """Rolling ``days``-calendar-day sum, observed days and average per clinic day.

    A range frame over the date's day number covers calendar days, so missing
    days are neither rows nor zeros.
    """
    per = counts.groupBy("clinic_id", "appointment_date").agg(F.sum(_COUNT).cast("bigint").alias("n"))
    day_no = F.unix_date(F.col("appointment_date"))
    w = Window.partitionBy("clinic_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return per.select(
        "clinic_id",
        "appointment_date",
        F.sum("n").over(w).cast("bigint").alias("rolling_sum"),
        F.count(F.lit(1)).over(w).cast("int").alias("observed_days"),
    ).withColumn("rolling_avg", F.col("rolling_sum") / F.col("observed_days"))


ROLLING_AVERAGE_PER_CLINIC_SQL = """
SELECT clinic_id, appointment_date,
       CAST(SUM(n) OVER w AS BIGINT) AS rolling_sum,
       CAST(COUNT(*) OVER w AS INTEGER) AS observed_days,
       SUM(n) OVER w / COUNT(*) OVER w AS rolling_avg
FROM (SELECT clinic_id, appointment_date, SUM(appointment_count) AS n FROM daily_counts GROUP BY 1, 2)
WINDOW w AS (PARTITION BY clinic_id ORDER BY appointment_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""
