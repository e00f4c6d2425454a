"""Content classification of a referer by the site's path rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site prefix of the course site and the content types whose second path
# segment carries a numeric content id.
SITE = "http://www.coursehub.example/"
ID_TYPES = ("video", "code", "learn", "article")


def classify_referer(referer: Column, site: str = SITE, id_types: tuple[str, ...] = ID_TYPES) -> tuple[Column, Column]:
    """``(content_type, content_id)`` of a referer token.

    The prefix is matched case-sensitively anywhere in the text.  After its
    first occurrence, double quotes are deleted, trailing slashes stripped and
    the rest split on ``/``.  With two or more segments the first is the type;
    for the id types the leading ASCII digits of the second are the id.  No
    prefix, or fewer than two segments, gives ``('', 0)``; digits that do not
    fit a bigint give a NULL id.
    """
    pos = F.instr(referer, site)
    after = F.substr(referer, pos + F.lit(len(site)))
    cleaned = F.regexp_replace(F.replace(after, F.lit('"'), F.lit("")), r"/+\z", "")
    segments = F.split(cleaned, "/", -1)
    has_two = (pos > 0) & (F.size(segments) >= 2)
    content_type = F.when(has_two, F.get(segments, 0)).otherwise(F.lit(""))
    digits = F.regexp_extract(F.get(segments, 1), r"^[0-9]+", 0)
    numeric = F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))
    content_id = F.when(has_two & content_type.isin(*id_types), numeric).otherwise(F.lit(0).cast("long"))
    return content_type, content_id
