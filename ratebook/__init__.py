"""ratebook: motor-insurance pricing analytics on Spark.

From a policy table and a claim table the package cleans and deduplicates the
data, caps large losses, and reports burning cost and relativities by risk
segment and accident year, with data-quality checks that gate publication.

Layout:

* ``functions``  column expressions: rating bands, rounding, text cleaning,
  the accident-year bucket and the bonus-malus step rule.
* ``sources``    declared schemas, raw-table readers, CSV import/export and
  the warehouse that stores staged tables and year-partitioned marts.
* ``operators``  ``DataFrame -> DataFrame`` building blocks: cleaning, fault
  injection, losses, experience marts, pricing analyses, reports and checks.
* ``plans``      jobs that read a folder of raw tables and compose operators,
  one function per published result, plus the build/refresh/publish jobs.
* ``streaming``  Structured Streaming versions of the incremental results.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
