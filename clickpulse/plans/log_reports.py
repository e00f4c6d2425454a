"""Access-log jobs over a folder of tables: cleaning, geolocation and daily rankings.

``access_lines`` holds raw log lines (one message per line, redelivered copies
share a ``line_id``); ``ip_ranges`` and ``region_codes`` make the address
dimension; ``page_views`` is a cleaned page-view table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickpulse.functions.referer import classify_referer
from clickpulse.operators import access_log, geo, rankings
from clickpulse.session import new_run_dir
from clickpulse.sources.readers import read_table
from clickpulse.sources.schemas import PAGE_VIEWS


def ip_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The disjoint address-interval dimension built from the range and region tables."""
    return geo.build_ip_dim(read_table(spark, tables_dir, "ip_ranges"), read_table(spark, tables_dir, "region_codes"))


# Prepared lookups of this process, by application and source fingerprint.
_LOOKUPS: dict[tuple[str, tuple], geo.AddressLookup] = {}


def _fingerprint(df: DataFrame) -> tuple:
    """Row count and two order-independent sums of row hashes: changes whenever the content does."""
    row_hash = F.xxhash64(*df.columns)
    row = df.agg(
        F.count(F.lit(1)),
        F.sum(F.pmod(row_hash, F.lit(2147483647))),
        F.sum(F.pmod(row_hash, F.lit(2147483629))),
    ).first()
    return tuple(row)


def ip_lookup(spark: SparkSession, tables_dir: str) -> geo.AddressLookup:
    """The prepared address lookup for these range and region tables.

    Prepared once per application and content: later jobs in the same
    session reuse the written dimension instead of rebuilding it, and any
    change to either table gives a new fingerprint and a fresh build.
    """
    ranges = read_table(spark, tables_dir, "ip_ranges")
    regions = read_table(spark, tables_dir, "region_codes")
    key = (spark.sparkContext.applicationId, _fingerprint(ranges) + _fingerprint(regions))
    if key not in _LOOKUPS:
        _LOOKUPS[key] = geo.prepare_lookup(geo.build_ip_dim(ranges, regions))
    return _LOOKUPS[key]


def build_ip_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ip_dimension(spark, tables_dir).orderBy("lo")


def geolocate_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ip, region`` for every distinct token 0 of the raw log."""
    lines = read_table(spark, tables_dir, "access_lines")
    ips = lines.select(F.get(F.split("line", " ", -1), 0).alias("ip")).distinct()
    return geo.geolocate(ips, ip_lookup(spark, tables_dir), "ip", "region")


def classify_referers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``referer, content_type, content_id`` for every distinct token 11 of lines with 12+ tokens."""
    lines = read_table(spark, tables_dir, "access_lines")
    tokens = F.split("line", " ", -1)
    referers = lines.where(F.size(tokens) >= access_log.MIN_TOKENS).select(F.get(tokens, 11).alias("referer")).distinct()
    content_type, content_id = classify_referer(F.col("referer"))
    return referers.select("referer", content_type.alias("content_type"), content_id.alias("content_id"))


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_log.parse_access_log(read_table(spark, tables_dir, "access_lines"))


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, line, reason`` for each distinct unusable line."""
    return access_log.dedupe_lines(access_log.rejected_lines(parsed_lines(spark, tables_dir)))


def rejected_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``date, reason, lines``: distinct rejected lines per arrival date (UTC) and first failing rule.

    A health view of the collector and the log format: a jump in ``short`` or
    ``time`` points at truncated or re-formatted lines.  Arrival time is used
    because a rejected line may have no readable log time.
    """
    rejected = F.col("reason").isin(*access_log.REJECT_REASONS)
    unique = access_log.dedupe_lines(access_log.pick(parsed_lines(spark, tables_dir), rejected, "line_id", "received_at", "reason"))
    return (
        unique.groupBy(F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("date"), "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy("date", "reason")
    )


def request_errors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and error responses of every request path on every day, to find failing parts of the site."""
    return access_log.request_errors_daily(read_table(spark, tables_dir, "access_lines"))


def response_times_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and worst response times of every request path on each day."""
    return access_log.response_times_daily(read_table(spark, tables_dir, "access_lines"))


def clean_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, geolocated page views of the raw log, one per distinct kept ``line_id`` (not written).

    Copies are removed after parsing, on the narrow page-view projection, so
    the shuffle never carries the raw (possibly very long) line text.
    """
    columns = ("line_id", "received_at", *[c for c in access_log.PAGE_VIEW_COLUMNS if c != "region"])
    kept = access_log.pick(parsed_lines(spark, tables_dir), F.col("reason").isNull(), *columns)
    unique = access_log.dedupe_lines(kept)
    located = geo.geolocate(unique, ip_lookup(spark, tables_dir), "ip", "region")
    return located.select("line_id", "received_at", *access_log.PAGE_VIEW_COLUMNS)


def cleaning_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct kept or rejected line, parsed once: page-view fields, ``line``, ``reason`` and ``kind``.

    ``kind`` is ``page_view`` or ``rejected``; the raw ``line`` is kept only for
    rejected lines, so the de-duplication shuffle stays narrow for the rest.
    """
    is_view = F.col("reason").isNull()
    narrow = access_log.pick(
        parsed_lines(spark, tables_dir),
        is_view | F.col("reason").isin(*access_log.REJECT_REASONS),
        "line_id",
        *[c for c in access_log.PAGE_VIEW_COLUMNS if c != "region"],
        F.when(~is_view, F.col("line")).alias("line"),
        "reason",
        F.when(is_view, F.lit("page_view")).otherwise(F.lit("rejected")).alias("kind"),
    )
    located = geo.geolocate(access_log.dedupe_lines(narrow), ip_lookup(spark, tables_dir), "ip", "region")
    return located.withColumn("region", F.when(F.col("kind") == "page_view", F.col("region")))


def run_cleaning_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write clean page views and rejected lines below ``out_dir`` in one pass over the raw lines.

    One write partitioned by ``kind`` and ``day``: ``kind=page_view`` is the
    day-partitioned page-view table, ``kind=rejected`` the rejected lines.
    Rows are rebalanced by (kind, day) first, so each task writes few, evenly
    sized files.  Returns the two locations.
    """
    outcomes = cleaning_outcomes(spark, tables_dir)
    (
        outcomes.hint("rebalance", F.col("kind"), F.col("day"))
        .write.mode("errorifexists")
        .partitionBy("kind", "day")
        .parquet(f"{out_dir}/lines")
    )
    return {"page_views": f"{out_dir}/lines/kind=page_view", "rejected_lines": f"{out_dir}/lines/kind=rejected"}


def clean_access_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the cleaning job and return the written page views."""
    out_dir = out_dir or new_run_dir(spark, "clean_access_log")
    run_cleaning_job(spark, tables_dir, out_dir)
    # Read from the top: a log without page views leaves no folder of that kind.
    lines = spark.read.schema(StructType([*PAGE_VIEWS.fields, StructField("kind", StringType())])).parquet(f"{out_dir}/lines")
    return lines.where(F.col("kind") == "page_view").select(*access_log.PAGE_VIEW_COLUMNS)


def raw_log_top_videos_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw lines to each region's three most viewed videos per day."""
    views = clean_page_views(spark, tables_dir)
    return rankings.top_videos_by_region(views, None, 3)


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_views")


def top_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_videos(page_views(spark, tables_dir))


def top_videos_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_videos_by_region(page_views(spark, tables_dir))


def top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_ips(page_views(spark, tables_dir))


def top_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_articles(page_views(spark, tables_dir))


def top_videos_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_videos_by_bytes(page_views(spark, tables_dir))


def daily_content_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.daily_content_summary(page_views(spark, tables_dir))


def region_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.region_daily_views(page_views(spark, tables_dir))


def approx_daily_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.approx_daily_unique_ips(page_views(spark, tables_dir))


# ---------------------------------------------------------------------------
# Rankings and summaries in SQL over table ``page_views``.
# ---------------------------------------------------------------------------

TOP_VIDEOS_SQL = """
WITH c AS (SELECT day, content_id, count(*) AS views FROM page_views
           WHERE content_type = 'video' AND content_id <> 0 GROUP BY day, content_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, content_id) AS INTEGER) AS rank FROM c)
SELECT day, content_id, views, rank FROM r WHERE rank <= 10
"""

TOP_VIDEOS_BY_REGION_SQL = """
WITH c AS (SELECT day, region, content_id, count(*) AS views FROM page_views
           WHERE content_type = 'video' AND content_id <> 0 GROUP BY day, region, content_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day, region ORDER BY views DESC, content_id) AS INTEGER) AS rank FROM c)
SELECT day, region, content_id, views, rank FROM r WHERE rank <= 3
"""

TOP_IPS_SQL = """
WITH c AS (SELECT day, ip, count(*) AS views FROM page_views WHERE content_id <> 0 GROUP BY day, ip),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, ip) AS INTEGER) AS rank FROM c)
SELECT day, ip, views, rank FROM r WHERE rank <= 10
"""

TOP_ARTICLES_SQL = """
WITH c AS (SELECT day, content_id, count(*) AS views FROM page_views
           WHERE content_type = 'article' AND content_id <> 0 GROUP BY day, content_id),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, content_id) AS rank FROM c)
SELECT day, content_id, views FROM r WHERE rank <= 10
"""

TOP_VIDEOS_BY_BYTES_SQL = """
WITH c AS (SELECT day, content_id, CAST(sum(bytes) AS BIGINT) AS bytes FROM page_views
           WHERE content_type = 'video' AND content_id <> 0 GROUP BY day, content_id),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY bytes DESC, content_id) AS rank FROM c)
SELECT day, content_id, bytes FROM r WHERE rank <= 10
"""

DAILY_CONTENT_SUMMARY_SQL = """
SELECT day, content_type, count(*) AS views, count(DISTINCT ip) AS ips, CAST(sum(bytes) AS BIGINT) AS bytes
FROM page_views GROUP BY day, content_type
"""

REGION_DAILY_VIEWS_SQL = """
SELECT day, region, count(*) AS views, CAST(sum(bytes) AS BIGINT) AS bytes FROM page_views GROUP BY day, region
"""

REQUESTS_SQL = r"""
WITH t AS (SELECT string_split(line, ' ') AS t FROM (SELECT DISTINCT line_id, line FROM access_lines)),
f AS (SELECT t[1] AS ip, t[4] || ' ' || t[5] AS stamp, string_split(t[7], '?')[1] AS path, t[9] AS status, t[-1] AS took FROM t WHERE len(t) >= 12),
d AS (SELECT *, try_strptime(substr(stamp, 2, 20), '%d/%b/%Y:%H:%M:%S')::DATE AS day FROM f
      WHERE ip <> '10.100.0.1' AND regexp_full_match(status, '[0-9]{3}')
        AND regexp_full_match(stamp, '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}(:[0-9]{2}){3} [+-][0-9]{4}\]'))
"""

REQUEST_ERRORS_DAILY_SQL = REQUESTS_SQL + """
SELECT day, path, count(*) AS requests, count(*) FILTER (WHERE status[1] = '4') AS client_errors,
       count(*) FILTER (WHERE status[1] = '5') AS server_errors, server_errors / requests AS server_error_share
FROM d WHERE day IS NOT NULL GROUP BY day, path
"""

RESPONSE_TIMES_DAILY_SQL = REQUESTS_SQL + r"""
, s AS (SELECT day, path, CAST(took AS DOUBLE) AS s FROM d WHERE day IS NOT NULL AND regexp_full_match(took, '[0-9]+\.[0-9]{3}')),
r AS (SELECT *, 100 * row_number() OVER (PARTITION BY day, path ORDER BY s) AS place, count(*) OVER (PARTITION BY day, path) AS n FROM s)
SELECT day, path, count(*) AS requests, min(s) FILTER (WHERE place >= 50 * n) AS p50, min(s) FILTER (WHERE place >= 95 * n) AS p95,
       min(s) FILTER (WHERE place >= 99 * n) AS p99, max(s) AS slowest
FROM r GROUP BY day, path
"""

# Referer classification in SQL over ``access_lines``, written from the rules
# (prefix anywhere, quotes deleted, trailing slashes stripped, split on '/').
CLASSIFY_REFERERS_SQL = r"""
WITH t AS (
  SELECT DISTINCT string_split(line, ' ')[12] AS referer FROM access_lines
  WHERE len(string_split(line, ' ')) >= 12),
a AS (
  SELECT referer, strpos(referer, 'http://www.coursehub.example/') AS pos FROM t),
b AS (
  SELECT referer, pos,
         string_split(regexp_replace(replace(substr(referer, pos + 29), '"', ''), '/+$', ''), '/') AS segs
  FROM a),
c AS (
  SELECT referer,
         pos > 0 AND len(segs) >= 2 AS has_two,
         segs[1] AS first_seg,
         regexp_extract(segs[2], '^[0-9]+', 0) AS digits
  FROM b)
SELECT referer,
       CASE WHEN has_two THEN first_seg ELSE '' END AS content_type,
       CASE WHEN has_two AND first_seg IN ('video', 'code', 'learn', 'article')
            THEN CASE WHEN digits = '' THEN 0 ELSE TRY_CAST(digits AS BIGINT) END
            ELSE 0 END AS content_id
FROM c
"""
