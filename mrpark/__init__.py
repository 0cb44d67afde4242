"""mrpark: small-area estimation of vote choice on Spark.

The package rebuilds a multilevel regression and poststratification (MRP)
workflow as Spark DataFrame jobs:

* ``sources``   -- typed readers for the survey, returns, dimension and
  voter-file tables, CSV reading and writing, and the shared work folder.
* ``functions`` -- column expressions: code cleaning, recodes, age buckets,
  income bands, eligibility, strict sums and safe ratios.
* ``operators`` -- DataFrame transforms: dimensions, survey and voter
  frames, poststratification cells, households, reports, audits,
  splits, ROC metrics, the multilevel model and logit-shift calibration.
* ``plans``     -- whole jobs that read tables from a folder and return or
  write results (training, scoring, reporting and the audits).
"""

__version__ = "0.1.0"
