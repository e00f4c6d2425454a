"""Access-log cleaning: tokens, time, bytes and content, with a reason for every unusable line.

All steps are column expressions over one projection, so batch and
streaming input share the same definitions and Spark generates one code
path for the whole chain.  Lines are split on single spaces; token 0 is the
client address, tokens 3-4 the bracketed time, 9 the response bytes and 11
the quoted referer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import numbers
from clickpulse.functions.referer import ID_TYPES, SITE, classify_referer

INTERNAL_IPS = ("10.100.0.1",)  # the site's own monitoring address
MIN_URL_LENGTH = 11  # referers of 10 characters or fewer (quotes included) are noise
MIN_TOKENS = 12

# `[dd/MMM/yyyy:HH:mm:ss +hhmm]` with an English month abbreviation.
_LOG_TIME = (
    r"^\[([0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}):"
    r"([0-9]{2}):([0-9]{2}):([0-9]{2}) [+-][0-9]{4}\]\z"
)

# Reasons, in the order the checks run.
SHORT, DROPPED, BAD_TIME, BAD_BYTES, BAD_ID = "short", "dropped", "time", "bytes", "id"
REJECT_REASONS = (SHORT, BAD_TIME, BAD_BYTES, BAD_ID)


def extract_log_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the raw fields of interest, split at single spaces (empty tokens kept), and how many tokens there are, up to one more than needed."""
    tokens = F.split(F.col(line_col), " ", MIN_TOKENS + 1)
    return lines.select(
        "*",
        F.size(tokens).alias("_n_tokens"),
        F.get(tokens, 0).alias("_ip"),
        F.concat_ws(" ", F.get(tokens, 3), F.get(tokens, 4)).alias("_time_text"),
        F.get(tokens, 9).alias("_bytes_text"),
        F.get(tokens, 11).alias("_url"),
    )


def log_time(time_text: Column) -> tuple[Column, Column]:
    """``(day, time)`` of a bracketed log time as written, the offset ignored; NULLs when invalid.

    One pattern match checks the shape (exact English month names); the
    fields then sit at fixed positions.  A strict parse checks the calendar
    date and a range test the clock.
    """
    shaped = time_text.rlike(_LOG_TIME)
    day = F.to_date(F.try_to_timestamp(F.substr(time_text, F.lit(2), F.lit(11)), F.lit("dd/MMM/yyyy")))
    clock = F.substr(time_text, F.lit(14), F.lit(8))
    hh = F.substr(clock, F.lit(1), F.lit(2)).try_cast("int")
    mm = F.substr(clock, F.lit(4), F.lit(2)).try_cast("int")
    ss = F.substr(clock, F.lit(7), F.lit(2)).try_cast("int")
    valid = shaped & (hh <= 23) & (mm <= 59) & (ss <= 59) & day.isNotNull()
    return F.when(valid, day), F.when(valid, clock)


def parse_access_log(
    lines: DataFrame,
    site: str = SITE,
    internal_ips: tuple[str, ...] = INTERNAL_IPS,
    min_url_length: int = MIN_URL_LENGTH,
    id_types: tuple[str, ...] = ID_TYPES,
) -> DataFrame:
    """Every line with its page-view fields and ``reason``: NULL for a clean line.

    Output adds ``url, content_type, content_id, bytes, ip, time, day, reason``.
    Checks run in order and the first failure wins: fewer than 12 tokens
    (``short``), an internal address or a referer of ``min_url_length - 1``
    characters or fewer (``dropped``, not an error), an invalid time, bytes
    that are not ASCII digits fitting a bigint, and a content id too large
    for a bigint.
    """
    fields = extract_log_fields(lines)
    content_type, content_id = classify_referer(F.col("_url"), site, id_types)
    day, time = log_time(F.col("_time_text"))
    parsed = fields.select(
        "*",
        content_type.alias("content_type"),
        content_id.alias("content_id"),
        numbers.ascii_long(F.col("_bytes_text")).alias("bytes"),
        day.alias("day"),
        time.alias("time"),
    )
    reason = (
        F.when(F.col("_n_tokens") < MIN_TOKENS, F.lit(SHORT))
        .when(F.col("_ip").isin(*internal_ips) | (F.length("_url") < min_url_length), F.lit(DROPPED))
        .when(F.col("day").isNull(), F.lit(BAD_TIME))
        .when(F.col("bytes").isNull(), F.lit(BAD_BYTES))
        .when(F.col("content_id").isNull(), F.lit(BAD_ID))
    )
    return parsed.select(
        *[c for c in lines.columns],
        F.col("_url").alias("url"),
        "content_type",
        "content_id",
        "bytes",
        F.col("_ip").alias("ip"),
        "time",
        "day",
        reason.alias("reason"),
    )


def _requests(lines: DataFrame, internal_ips: tuple[str, ...], **more: Column) -> DataFrame:
    """``day, path`` (without its query), ``status`` (its first digit) and ``more`` of each request.

    Counts each ``line_id`` once, if the line has 12 tokens, an outside address, a valid
    time and a status of three digits.
    """
    tokens = F.split("line", " ", 12)  # 240 KB lines aren't split further than needed
    token = lambda number: F.get("_tokens", F.lit(number))
    day, _ = log_time(F.concat_ws(" ", token(3), token(4)))
    status = F.when(token(8).rlike(r"^[0-9]{3}\z"), F.substr(token(8), F.lit(1), F.lit(1)))
    usable = (F.size("_tokens") >= MIN_TOKENS) & ~token(0).isin(*internal_ips)
    fields = lines.select("line_id", tokens.alias("_tokens"), *[column.alias(name) for name, column in more.items()]).where(usable)
    fields = fields.select("line_id", day.alias("day"), F.substring_index(token(6), "?", 1).alias("path"), status.alias("status"), *more).distinct()
    return fields.where(F.col("day").isNotNull() & F.col("status").isNotNull())


def request_errors_daily(lines: DataFrame, internal_ips: tuple[str, ...] = INTERNAL_IPS) -> DataFrame:
    """``day, path, requests, client_errors, server_errors, server_error_share`` of every path without its query."""
    requests, server = F.count("*"), F.count_if(F.col("status") == "5")
    return _requests(lines, internal_ips).groupBy("day", "path").agg(
        requests.alias("requests"), F.count_if(F.col("status") == "4").alias("client_errors"), server.alias("server_errors"), (server / requests).alias("server_error_share")
    )


def response_times_daily(lines: DataFrame, internal_ips: tuple[str, ...] = INTERNAL_IPS) -> DataFrame:
    """``day, path, requests, p50, p95, p99, slowest``: seconds that requests took, for lines that end in such a time.

    A percentile is the smallest time within which that share of the requests was
    answered.  Requests are counted by time first, so a path with most of the traffic
    leaves one row for each different time.
    """
    last = F.substring_index("line", " ", -1)
    took = F.when(last.rlike(r"^[0-9]+\.[0-9]{3}\z"), last.cast("double"))
    times = _requests(lines, internal_ips, took=took).where("took IS NOT NULL").groupBy("day", "path", "took").agg(F.count("*").alias("requests"))
    of_path = Window.partitionBy("day", "path")
    up_to = F.sum("requests").over(of_path.orderBy("took"))
    ranked = times.withColumns({"up_to": up_to, "total": F.sum("requests").over(of_path)})
    percentile = lambda share: F.min(F.when(F.col("up_to") * 100 >= F.col("total") * share, F.col("took"))).alias(f"p{share}")
    return ranked.groupBy("day", "path").agg(F.sum("requests").alias("requests"), *map(percentile, (50, 95, 99)), F.max("took").alias("slowest"))


PAGE_VIEW_COLUMNS = ("url", "content_type", "content_id", "bytes", "ip", "region", "time", "day")


def pick(parsed: DataFrame, condition: Column, *columns: str | Column) -> DataFrame:
    """``columns`` of the parsed lines that satisfy ``condition``.

    A filter would be moved below the parse and repeat all of it; unnesting an array
    of one row or none is not.
    """
    row = F.array(F.struct(*columns))
    return parsed.select(F.inline(F.when(condition, row).otherwise(F.slice(row, 1, 0))))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """``line_id, line, reason`` of lines that cannot be cleaned (dropped lines are not errors)."""
    return pick(parsed, F.col("reason").isin(*REJECT_REASONS), "line_id", "line", "reason")


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: redelivered copies of a line are exact, so whole rows are compared, without sorting."""
    return lines.distinct()
