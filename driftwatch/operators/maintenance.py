"""Asset maintenance analytics: health summaries, remaining life, service
dates and parts shortfalls.

Regressions are pre-aggregated per asset (one pass over the readings), then
joined to the few plan rows of each asset, so a hot asset's readings are never
multiplied by its number of components.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.times import ntz, ntz_micros
from driftwatch.operators.topk import rank_in_groups

DAY_MICROS = 86_400_000_000.0
# Share of remaining life used before service, by criticality 1 to 5; any
# other criticality uses the default.
CRITICALITY_ALPHA = {1: 0.6, 2: 0.7, 3: 0.8, 4: 0.85, 5: 0.9}
DEFAULT_ALPHA = 0.8


def _days(c):
    return ntz_micros(c) / F.lit(DAY_MICROS)


def asset_health(readings: DataFrame, meta: DataFrame, low_power_kw: float = 300.0,
                 low_limit: float = 4.5, high_limit: float = 7.1, flat_band: float = 0.01) -> DataFrame:
    """Per asset: rounded temperature and vibration statistics, the vibration
    limit from rated power, whether the maximum exceeds it, and the trend.

    ``readings`` are parsed rows with trimmed asset ids. The register is
    reduced to one row per asset first; an asset whose rows disagree on power,
    or lack it, gets no limit.
    """
    r2 = lambda c: F.round(c, 2)
    g = readings.groupBy("asset_id").agg(
        r2(F.min("temperature_c")).alias("temp_min"),
        r2(F.max("temperature_c")).alias("temp_max"),
        r2(F.avg("temperature_c")).alias("temp_mean"),
        r2(F.stddev_samp("temperature_c")).alias("temp_std"),
        r2(F.min("vibration_mm_s")).alias("vib_min"),
        r2(F.max("vibration_mm_s")).alias("vib_max"),
        r2(F.avg("vibration_mm_s")).alias("vib_mean"),
        r2(F.stddev_samp("vibration_mm_s")).alias("vib_std"),
        F.max("vibration_mm_s").alias("_vmax"),
        F.regr_slope(F.col("vibration_mm_s"), _days(F.col("timestamp"))).alias("_slope"),
    )
    reg = meta.withColumn("asset_id", F.trim(F.col("asset_id"))).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("rated_power_kw").alias("_with_power"),
        F.countDistinct("rated_power_kw").alias("_powers"),
        F.min("rated_power_kw").alias("_power"),
    )
    ok = (F.col("_rows") == F.col("_with_power")) & (F.col("_powers") == 1)
    reg = reg.select(
        "asset_id",
        F.when(ok, F.when(F.col("_power") < low_power_kw, F.lit(low_limit)).otherwise(F.lit(high_limit))).alias("vib_limit"),
    )
    out = g.join(reg, on="asset_id", how="left")
    trend = (
        F.when(F.col("_slope") > flat_band, F.lit("up"))
        .when(F.col("_slope") < -flat_band, F.lit("down"))
        .otherwise(F.lit("flat"))
    )
    return out.select(
        "asset_id", "temp_min", "temp_max", "temp_mean", "temp_std", "vib_min", "vib_max", "vib_mean", "vib_std",
        "vib_limit", (F.col("_vmax") > F.col("vib_limit")).alias("over_limit"), trend.alias("trend"),
    )


def remaining_life(readings: DataFrame, plans: DataFrame, as_of: datetime, limit: float = 7.1) -> DataFrame:
    """Per plan row: least-squares fit of vibration against days since the
    last service, and the days until the fit reaches ``limit`` (rising fits
    only). ``confidence`` is the fit's r squared.

    The fit is computed once per asset against absolute days ``t`` and moved
    to each plan's origin: with ``x = t - t0`` the slope and r squared are
    unchanged and the intercept becomes ``a + b * t0``.
    """
    vib = readings.where(F.col("vibration_mm_s").isNotNull())
    t = _days(F.col("timestamp"))
    fit = vib.groupBy("asset_id").agg(
        F.regr_count(F.col("vibration_mm_s"), t).alias("_n"),
        F.regr_slope(F.col("vibration_mm_s"), t).alias("_b"),
        F.regr_intercept(F.col("vibration_mm_s"), t).alias("_a"),
        F.regr_r2(F.col("vibration_mm_s"), t).alias("_r2"),
        F.avg(t).alias("_tbar"),
        F.avg(F.col("vibration_mm_s")).alias("_ybar"),
    )
    p = plans.withColumn("_asset", F.trim(F.col("asset_id")))
    j = p.join(fit.withColumnRenamed("asset_id", "_asset"), on="_asset", how="left")
    t0 = _days(F.col("last_service").cast("timestamp_ntz"))
    usable = F.col("last_service").isNotNull() & (F.col("_n") >= 2) & F.col("_b").isNotNull()
    # Intercept at x = 0 computed from the means, which keeps precision when
    # t0 is far from the epoch: a(x) = ybar - b * (tbar - t0).
    intercept = F.col("_ybar") - F.col("_b") * (F.col("_tbar") - t0)
    x_as_of = _days(ntz(as_of)) - t0
    rul = F.when(F.col("_b") > 0, (F.lit(limit) - (intercept + F.col("_b") * x_as_of)) / F.col("_b"))
    return j.select(
        "asset_id",
        "component_id",
        F.when(usable, F.col("_b")).alias("slope"),
        F.when(usable, intercept).alias("intercept"),
        F.when(usable, rul).alias("rul_days"),
        F.when(usable, F.col("_r2")).alias("confidence"),
    )


def maintenance_dates(life: DataFrame, plans: DataFrame, as_of: date, default_horizon: int = 14) -> DataFrame:
    """Per plan row: the earlier of the maker-cycle date and ``as_of`` plus a
    criticality-weighted share of remaining life, its reason and a due flag.
    A remaining life beyond the year 9999 counts as its last day."""
    alpha = F.lit(DEFAULT_ALPHA)
    for crit, a in sorted(CRITICALITY_ALPHA.items(), reverse=True):
        alpha = F.when(F.col("criticality") == crit, F.lit(a)).otherwise(alpha)
    j = plans.join(life.select("asset_id", "component_id", "rul_days"), on=["asset_id", "component_id"], how="left")
    ref = F.lit(as_of).cast("date")
    cycle = F.date_add(F.col("last_service"), F.col("oem_cycle_days"))
    days = F.least(F.floor(alpha * F.col("rul_days")), F.lit((date.max - as_of).days)).cast("int")
    cond = F.when(F.col("rul_days").isNotNull(), F.date_add(ref, days))  # least() skips nulls
    j = j.withColumn("_cycle", cycle).withColumn("_cond", cond)
    use_cycle = F.col("_cycle").isNotNull() & (F.col("_cond").isNull() | (F.col("_cycle") <= F.col("_cond")))
    target = F.when(use_cycle, F.col("_cycle")).otherwise(F.col("_cond"))
    reason = F.when(use_cycle, F.lit("oem_cycle")).when(F.col("_cond").isNotNull(), F.lit("condition"))
    horizon = F.coalesce(F.col("horizon_days"), F.lit(default_horizon))
    return j.select(
        "asset_id",
        "component_id",
        target.alias("target_date"),
        reason.alias("reason"),
        (target <= F.date_add(ref, horizon)).alias("due"),
    )


def draft_work_orders(dates: DataFrame, plans: DataFrame, health: DataFrame, as_of: date) -> DataFrame:
    """One work order per asset with services due, numbered by urgency.

    ``dates`` and ``health`` are what ``maintenance_dates`` and ``asset_health`` return. First come assets over
    their vibration limit, then those with more critical components, then earlier dates. An order's date
    and reason are those of its first component; a date that has passed becomes ``as_of``.
    """
    critical = F.coalesce(F.when(F.col("criticality").between(1, 5), F.col("criticality")), F.lit(3))
    levels = plans.groupBy("asset_id", "component_id").agg(F.max(critical).cast("int").alias("criticality"))
    due = dates.where("due").join(levels, ["asset_id", "component_id"], "left")
    orders = due.groupBy("asset_id").agg(
        F.array_sort(F.collect_set(F.struct("target_date", "component_id", "reason"))).alias("parts"), F.max("criticality").alias("criticality")
    )
    first = F.get("parts", F.lit(0))
    orders = orders.join(health.select("asset_id", "over_limit"), "asset_id", "left").select(
        "asset_id", F.greatest(first["target_date"], F.lit(as_of)).alias("plan_date"),
        F.transform("parts", lambda p: p["component_id"]).alias("components"), first["reason"].alias("reason"), "criticality", "over_limit",
    )
    urgency = [F.coalesce("over_limit", F.lit(False)).desc(), F.desc("criticality"), F.asc("plan_date"), F.asc("asset_id")]
    return rank_in_groups(orders, [], urgency, "priority")


def _needs(reservations: DataFrame) -> DataFrame:
    """The positive total needs (task_list_id, part_no, need) of task lists."""
    return reservations.groupBy("task_list_id", "part_no").agg(F.sum("qty").cast("double").alias("need")).where("need > 0")


def purchase_requests(reservations: DataFrame, stock: DataFrame) -> DataFrame:
    """Parts to order when all task lists draw on the same stock, with the
    quantity that leaves the minimum on hand after every need is met. A part
    outside the catalogue has no stock and no minimum."""
    need = _needs(reservations).groupBy("part_no").agg(F.sum("need").alias("total_need"), F.count("*").alias("task_lists"))
    amount = lambda c: F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c)
    parts = need.join(stock, "part_no", "left").select(
        "part_no", "description", "total_need", "task_lists", amount("on_hand"), amount("min_stock"), "lead_time_days"
    )
    order = parts.withColumn("order_qty", F.col("total_need") + F.col("min_stock") - F.col("on_hand")).where("order_qty > 0")
    return order.select("part_no", "description", "total_need", "task_lists", "on_hand", "min_stock", "order_qty",
                        F.col("lead_time_days").cast("int"))


def inventory_shortfall(reservations: DataFrame, stock: DataFrame) -> DataFrame:
    """Per task list and part with a positive total need: stock, minimum, lead
    time, whether stock after the need falls below the minimum, and whether the
    whole task list is free of shortfalls."""
    need = _needs(reservations)
    j = need.join(stock.select("part_no", "on_hand", "min_stock", "lead_time_days"), on="part_no", how="left")
    j = j.select(
        "task_list_id",
        "part_no",
        F.col("need").cast("double"),
        F.coalesce(F.col("on_hand"), F.lit(0.0)).cast("double").alias("on_hand"),
        F.coalesce(F.col("min_stock"), F.lit(0.0)).cast("double").alias("min_stock"),
        F.col("lead_time_days").cast("int"),
    ).withColumn("short", F.col("on_hand") - F.col("need") < F.col("min_stock"))
    ok = j.groupBy("task_list_id").agg((~F.bool_or("short")).alias("ok"))
    return j.join(ok, on="task_list_id", how="inner").select(
        "task_list_id", "part_no", "need", "on_hand", "min_stock", "lead_time_days", "short", "ok"
    )
