"""Traffic reports over routed network-log records.

Each report starts from the rows the routing load writes to the bandwidth,
rule or local-traffic table, computed straight from the lines (the same
classification the load uses), so a report never depends on a table having
been loaded first.  Aggregations are hash aggregations with map-side partial
aggregation, so a site holding a large share of all records is summed in
every task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglift.functions.text import epoch_seconds_to_ntz, nz, strict_long
from loglift.layouts import BANDWIDTH, LOCAL, RULE
from loglift.operators.tagged import branch, data_rows
from loglift.sources.files import read_table

TAGGED = "tagged_log_lines"
CIRCUITS = "site_circuits"


def bandwidth_records(lines: DataFrame) -> DataFrame:
    """Bandwidth-monitor rows with numbers typed: ``sent``, ``recvd``,
    ``sessions``, ``duration_s``, epoch ``t_s`` and wall-clock ``t`` (UTC)."""
    b = branch(lines, BANDWIDTH)
    return b.select(
        "*",
        strict_long("sentOctets").alias("sent"),
        strict_long("recvdOctets").alias("recvd"),
        strict_long("sessCnt").alias("sessions"),
        strict_long("duration").alias("duration_s"),
        strict_long("generateTime").alias("t_s"),
    ).withColumn("t", epoch_seconds_to_ntz("t_s"))


def typed_rows(lines: DataFrame, layout) -> DataFrame:
    return branch(lines, layout).select(
        "*",
        strict_long("sentOctets").alias("sent"),
        strict_long("recvdOctets").alias("recvd"),
    )


def _octets():
    return F.try_add(nz("sent"), nz("recvd"))


# --- per-site and per-tenant totals -------------------------------------------------

def site_bandwidth_totals_of(lines: DataFrame) -> DataFrame:
    b = bandwidth_records(lines)
    return b.groupBy("siteName").agg(
        F.count(F.lit(1)).alias("records"),
        F.try_sum("sent").alias("sent_octets"),
        F.try_sum("recvd").alias("recvd_octets"),
        F.try_sum("sessions").alias("sessions"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )


def site_bandwidth_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, octet and session totals and first/last report time per site."""
    return site_bandwidth_totals_of(read_table(spark, data_dir, TAGGED))


def hour_start(t_s):
    """Start of the UTC hour containing epoch second ``t_s``, as wall clock."""
    return epoch_seconds_to_ntz(t_s - F.pmod(t_s, F.lit(3600)))


def hourly_site_bandwidth_of(lines: DataFrame) -> DataFrame:
    b = bandwidth_records(lines).where(F.col("t").isNotNull())
    return b.groupBy("siteName", hour_start(F.col("t_s")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.try_sum("sent").alias("sent_octets"),
        F.try_sum("recvd").alias("recvd_octets"),
        F.try_sum(_octets()).alias("octets"),
    )


def hourly_site_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per site in one-hour tumbling windows of generation time."""
    return hourly_site_bandwidth_of(read_table(spark, data_dir, TAGGED))


def tenant_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily octets, records and distinct active sites per tenant."""
    b = bandwidth_records(read_table(spark, data_dir, TAGGED)).where(F.col("t").isNotNull())
    return b.groupBy("tenantName", F.col("t").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.try_sum(_octets()).alias("octets"),
        F.countDistinct("siteName").alias("sites"),
    )


def top_sites_by_traffic(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` sites with most octets in each tenant (ties: site name)."""
    b = bandwidth_records(read_table(spark, data_dir, TAGGED))
    per_site = b.groupBy("tenantName", "siteName").agg(F.try_sum(_octets()).alias("octets"))
    w = Window.partitionBy("tenantName").orderBy(F.col("octets").desc(), F.col("siteName").asc())
    return (
        per_site.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("tenantName", F.col("rank").cast("int"), "siteName", "octets")
    )


def tenant_site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Octets and records per (tenant, site), per tenant and overall."""
    b = bandwidth_records(read_table(spark, data_dir, TAGGED))
    r = b.rollup("tenantName", "siteName").agg(
        F.count(F.lit(1)).alias("records"),
        F.try_sum(_octets()).alias("octets"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "site").when(F.col("_g") == 1, "tenant").otherwise("all")
    return r.select(level.alias("level"), "tenantName", "siteName", "records", "octets")


# --- rules and site-to-site traffic ---------------------------------------------------

def rule_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule's share of its site's rule-classified octets."""
    r = typed_rows(read_table(spark, data_dir, TAGGED), RULE)
    per_rule = r.groupBy("siteName", "ruleName").agg(
        F.count(F.lit(1)).alias("records"), F.try_sum(_octets()).alias("octets"))
    site_total = F.try_sum("octets").over(Window.partitionBy("siteName"))
    return per_rule.select(
        "siteName", "ruleName", "records", "octets",
        F.when(site_total != 0, F.col("octets") / site_total).alias("share"),
    )


def local_traffic_pairs(lines: DataFrame) -> DataFrame:
    loc = typed_rows(lines, LOCAL)
    return loc.groupBy("localSiteName", "remoteSiteName").agg(
        F.count(F.lit(1)).alias("records"),
        F.try_sum(nz("sent")).alias("sent_octets"),
        F.try_sum(nz("recvd")).alias("recvd_octets"),
        F.countDistinct("ruleName").alias("rules"),
    )


def site_to_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, octets and distinct rules per ordered (local, remote) site pair."""
    return local_traffic_pairs(read_table(spark, data_dir, TAGGED))


# --- appliances and the circuit directory -----------------------------------------------

def appliance_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appliance: rows per table, distinct sites, first and last report."""
    d = data_rows(read_table(spark, data_dir, TAGGED)).withColumn(
        "t", epoch_seconds_to_ntz(strict_long("generateTime")))
    return d.groupBy("applianceName").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("target") == BANDWIDTH.table).alias("bwmonlog"),
        F.count_if(F.col("target") == RULE.table).alias("rule"),
        F.count_if(F.col("target") == LOCAL.table).alias("local"),
        F.countDistinct("site").alias("sites"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )


def circuit_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily octets of each access circuit against its contracted capacity.

    Records are reduced to one row per (site, circuit name, day) before the
    join, so the join input is bounded by the directory size times days,
    not by the record volume.
    """
    b = bandwidth_records(read_table(spark, data_dir, TAGGED)).where(F.col("t").isNotNull())
    daily = b.groupBy(
        "siteName", F.trim(F.col("accCktName")).alias("ckt"), F.col("t").cast("date").alias("day")
    ).agg(F.count(F.lit(1)).alias("records"), F.try_sum(_octets()).alias("octets"))
    circuits = read_table(spark, data_dir, CIRCUITS).select(
        "circuit_id", "site_name", "acc_ckt_name", "bandwidth_mbps")
    j = daily.join(
        circuits,
        (daily.siteName == circuits.site_name) & (daily.ckt == circuits.acc_ckt_name),
    )
    cap = F.col("bandwidth_mbps").cast("double") * 1_000_000 / 8 * 86_400
    return j.select(
        "circuit_id", "site_name", "acc_ckt_name", "day", "records", "octets",
        cap.alias("capacity_octets"),
        F.when(cap != 0, F.col("octets") / cap).alias("utilization"),
    )


def silent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory sites named by no bandwidth, rule or local-traffic record."""
    lines = read_table(spark, data_dir, TAGGED)
    reporting = data_rows(lines).select(F.col("site").alias("site_name")).distinct()
    circuits = read_table(spark, data_dir, CIRCUITS)
    silent = circuits.join(reporting, "site_name", "left_anti")
    return silent.groupBy("site_id", "site_name").agg(
        F.count(F.lit(1)).alias("circuits"),
        F.count_if(F.col("retired_on").isNull()).alias("active_circuits"),
    )


def unknown_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported site names that the circuit directory does not know."""
    b = bandwidth_records(read_table(spark, data_dir, TAGGED))
    per_site = b.groupBy("siteName").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("applianceName").alias("appliances"),
        F.min("t").alias("first_time"),
    )
    known = read_table(spark, data_dir, CIRCUITS).select(F.col("site_name").alias("siteName")).distinct()
    return per_site.join(known, "siteName", "left_anti")


# --- time-series reports ----------------------------------------------------------

def circuit_rates(lines: DataFrame) -> DataFrame:
    """Bits per second of each site access circuit at every report time."""
    b = bandwidth_records(lines).where(F.col("t").isNotNull() & (F.col("duration_s") > 0))
    octets = nz("sent").cast("double") + nz("recvd")
    # Each row's octets were counted over its own duration, so the interval's
    # rate is the sum of per-row rates.
    return b.groupBy("siteName", F.trim(F.col("accCktName")).alias("accCktName"), "t").agg(
        F.sum(octets * 8 / F.col("duration_s")).alias("rate"))


def circuit_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak bit rate per (site, circuit, day) over five-minute intervals."""
    rates = circuit_rates(read_table(spark, data_dir, TAGGED))
    return rates.groupBy("siteName", "accCktName", F.col("t").cast("date").alias("day")).agg(
        F.max("rate").alias("peak_bps"),
        F.min_by("t", F.struct(-F.col("rate"), F.col("t"))).alias("peak_time"),
        F.count(F.lit(1)).alias("intervals"),
    )


def value_at_rank(rows: DataFrame, keys: list[str], value: str, percent: int) -> DataFrame:
    """For each group the value at place ``ceil(percent * n / 100)`` in ascending order, with ``n`` and the greatest value.

    The value is exact, and no task orders a whole group: counts per range of values (64 to each
    doubling) show the range that holds the place, and only that range is ordered, with
    equal values counted together.
    """
    # Negative values, zero and each power of two have ranges of their own, in ascending order.
    size = F.floor(F.log2(F.greatest(F.abs(value), F.lit(1e-300))) * 64)
    ranged = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_times")).withColumn(
        "_range", F.when(F.col(value) == 0, 0).otherwise(F.signum(value) * (size + 100_000)).cast("long"))
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum("_times").alias("_in_range"), F.max(value).alias("_most"))
    group = Window.partitionBy(*keys)
    ahead = F.coalesce(F.sum("_in_range").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select(*keys, "_range", "_in_range", ahead.alias("_ahead"), F.sum("_in_range").over(group).alias("n"),
                           F.max("_most").over(group).alias("most")).withColumn("_place", F.expr(f"({percent} * n + 99) div 100"))
    holding = ranges.where("_ahead < _place AND _place <= _ahead + _in_range").select(
        *(F.col(k).alias(f"_of_{i}") for i, k in enumerate(keys)), F.col("_range").alias("_of_range"), "_ahead", "_place", "n", "most")
    same = F.col("_range") == F.col("_of_range")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{i}"))
    reached = F.col("_ahead") + F.sum("_times").over(Window.partitionBy(*keys).orderBy(value))
    return (ranged.join(holding, same).withColumn("_reached", reached).where("_reached >= _place")
            .groupBy(*keys, "n", "most").agg(F.min(value).alias("value")))


def circuit_billing_rate(spark: SparkSession, data_dir: str, percent: int = 95) -> DataFrame:
    """95th-percentile and greatest bit rate of each site access circuit and month, as carriers bill them."""
    rates = circuit_rates(read_table(spark, data_dir, TAGGED)).withColumn("month", F.trunc("t", "month"))
    ranked = value_at_rank(rates, ["siteName", "accCktName", "month"], "rate", percent)
    return ranked.select("siteName", "accCktName", "month", F.col("n").alias("intervals"), F.col("value").alias("p95_bps"), F.col("most").alias("max_bps"))


def _day_of(t_s):
    return F.floor(t_s / F.lit(86400))


def reporting_gaps(spark: SparkSession, data_dir: str, gap_seconds: int = 900) -> DataFrame:
    """Silences longer than ``gap_seconds`` between an appliance's reports.

    Records are reduced to distinct (appliance, time) pairs, then ordered in
    two levels so a busy appliance is never ordered in one task: the next
    report time inside each UTC day comes from a window over that day, and
    the link from a day's last report to the next day with reports comes
    from one summary row per (appliance, day).
    """
    b = bandwidth_records(read_table(spark, data_dir, TAGGED)).where(F.col("t").isNotNull())
    times = b.select("applianceName", "t_s").distinct().withColumn("_day", _day_of(F.col("t_s")))
    in_day = times.withColumn(
        "next_s", F.lead("t_s").over(Window.partitionBy("applianceName", "_day").orderBy("t_s")))
    days = times.groupBy("applianceName", "_day").agg(F.min("t_s").alias("_first"), F.max("t_s").alias("_last"))
    across = days.select(
        "applianceName", F.col("_last").alias("t_s"),
        F.lead("_first").over(Window.partitionBy("applianceName").orderBy("_day")).alias("next_s"))
    pairs = in_day.where(F.col("next_s").isNotNull()).select("applianceName", "t_s", "next_s").unionByName(
        across.where(F.col("next_s").isNotNull()))
    gaps = pairs.where(F.col("next_s") - F.col("t_s") > gap_seconds)
    return gaps.select(
        "applianceName",
        epoch_seconds_to_ntz("t_s").alias("gap_start"),
        epoch_seconds_to_ntz("next_s").alias("gap_end"),
        (F.col("next_s") - F.col("t_s")).alias("gap_seconds"),
    )


def sessionize_site_activity(spark: SparkSession, data_dir: str, idle_seconds: int = 1800) -> DataFrame:
    """Activity sessions per site, split by more than ``idle_seconds`` without records.

    Rows are pre-aggregated per (site, second).  A time starts a session when
    the previous report of the site is more than ``idle_seconds`` earlier;
    inside a UTC day that comes from a window over the day, for a day's
    first report from the previous day's last report (one summary row per
    site and day).  Session numbers are prefix sums in the same two levels,
    so no task orders a whole site.
    """
    b = bandwidth_records(read_table(spark, data_dir, TAGGED)).where(F.col("t").isNotNull())
    per_t = b.groupBy("siteName", "t_s").agg(
        F.count(F.lit(1)).alias("records"), F.try_sum(_octets()).alias("octets")).withColumn(
        "_day", _day_of(F.col("t_s")))
    in_day = Window.partitionBy("siteName", "_day").orderBy("t_s")
    flagged = per_t.select("*", F.lag("t_s").over(in_day).alias("_prev"))
    days = per_t.groupBy("siteName", "_day").agg(F.max("t_s").alias("_last"))
    by_day = Window.partitionBy("siteName").orderBy("_day")
    days = days.select("siteName", "_day", F.lag("_last").over(by_day).alias("_prev_day_last"))
    j = flagged.join(days, ["siteName", "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    j = j.withColumn("_new", F.coalesce((F.col("t_s") - prev) > idle_seconds, F.lit(True)).cast("long"))
    j = j.withColumn("_sid_in", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    starts = j.groupBy("siteName", "_day").agg(F.sum("_new").alias("_day_new"))
    offsets = starts.select(
        "siteName", "_day",
        F.coalesce(F.sum("_day_new").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    sess = j.join(offsets, ["siteName", "_day"]).withColumn("_sid", F.col("_off") + F.col("_sid_in"))
    return sess.groupBy("siteName", "_sid").agg(
        epoch_seconds_to_ntz(F.min("t_s")).alias("session_start"),
        epoch_seconds_to_ntz(F.max("t_s")).alias("session_end"),
        F.sum("records").alias("records"),
        F.try_sum("octets").alias("octets"),
    ).drop("_sid")


def bandwidth_anomalies(spark: SparkSession, data_dir: str, z_threshold: float = 3.0,
                        min_hours: int = 24) -> DataFrame:
    """Site-hours whose octets exceed the site's hourly mean by ``z_threshold`` deviations.

    The site statistics are window aggregates over the hourly rows (one row
    per site-hour, bounded by the time range), so the records are parsed and
    aggregated once.
    """
    hourly = hourly_site_bandwidth_of(read_table(spark, data_dir, TAGGED))
    site = Window.partitionBy("siteName")
    o = F.col("octets").cast("double")
    stats = hourly.select(
        "siteName", "window_start", "octets",
        F.count(F.lit(1)).over(site).alias("_hours"),
        F.avg(o).over(site).alias("mean"),
        F.stddev_pop(o).over(site).alias("stddev"),
    )
    return stats.where(
        (F.col("_hours") >= min_hours) & (F.col("stddev") > 0)
        & (F.col("octets") > F.col("mean") + z_threshold * F.col("stddev"))
    ).select(
        "siteName", "window_start", "octets", "mean", "stddev",
        ((F.col("octets") - F.col("mean")) / F.col("stddev")).alias("z"),
    )


def late_record_report(spark: SparkSession, data_dir: str, max_lag_seconds: int = 3600,
                       block_lines: int = 65536) -> DataFrame:
    """Data records more than ``max_lag_seconds`` behind earlier records of their file.

    The running maximum over a file is split in two levels so that a huge
    file does not fall into one task: a window inside fixed blocks of line
    numbers, plus the maximum of all earlier blocks from one row per block.
    Both levels read the same block-partitioned window, so the lines are
    parsed once.
    """
    d = data_rows(read_table(spark, data_dir, TAGGED)).withColumn(
        "t_s", strict_long("generateTime")).where(epoch_seconds_to_ntz("t_s").isNotNull())
    d = d.withColumn("_blk", F.floor((F.col("line_no") - 1) / block_lines))
    blk = Window.partitionBy("file_name", "_blk")
    local = d.select(
        "*",
        F.max("t_s").over(blk.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)).alias("_local_max"),
        F.max("t_s").over(blk).alias("_blk_max"),
        F.row_number().over(blk.orderBy("line_no")).alias("_rn"),
    )
    w_blk = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = local.where(F.col("_rn") == 1).select(
        "file_name", "_blk", F.max("_blk_max").over(w_blk).alias("_prior_max"))
    m = local.join(prior, ["file_name", "_blk"]).withColumn(
        "_prev_max", F.greatest("_local_max", "_prior_max"))
    late = m.where(F.col("_prev_max") - F.col("t_s") > max_lag_seconds)
    return late.select(
        "file_name", "line_no", "target",
        epoch_seconds_to_ntz("t_s").alias("generate_time"),
        (F.col("_prev_max") - F.col("t_s")).alias("lag_seconds"),
    )
