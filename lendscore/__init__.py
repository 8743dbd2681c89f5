"""lendscore: consumer-loan portfolio analytics on Spark.

The library splits a wide loan extract into borrower, loan, repayment and
credit-history tables, cleans and profiles them, quarantines repeated
borrowers, scores loans with a configurable rule-based scorecard, grades them
A-F and reports on the portfolio.  Every transform is a lazy DataFrame
function built from Spark's own expressions, so Catalyst plans, prunes and
pushes down the whole job.

Layout:
  sources    reading and writing tables, the session catalog
  functions  Column builders: borrower key, cleaning rules, scoring rules, cards
  operators  DataFrame -> DataFrame transforms
  plans      multi-step jobs that write zones and publish tables
  streaming  Structured Streaming jobs over the status feed and extract drops
  queries    one function of (spark, data_dir) per named query
"""

__version__ = "0.1.0"
