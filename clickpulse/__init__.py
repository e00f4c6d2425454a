"""clickpulse: clickstream analytics on Spark.

Batch and streaming jobs over two kinds of input:

* web access logs of a content site: cleaning, address geolocation, daily
  content rankings and live dashboard counters;
* shop behaviour events (page views, favourites, carts, purchases): traffic,
  growth, cohort retention, repurchase, conversion paths, recency/frequency
  segments, sliding-window hot items and windowed purchase counts.

Every operator is a plain function from DataFrames to a DataFrame built on
Spark SQL column expressions, so Catalyst sees the whole plan.  The
``plans`` package holds end-to-end jobs that read a folder of tables.
"""

__version__ = "0.1.0"
