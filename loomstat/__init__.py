"""loomstat: Spark-native data jobs for three kinds of work.

* Classifier comparison on labelled tables: cleaning, categorical coding,
  exact class balancing, repeatable key-hash splits, decision trees, linear
  SVMs and random forests (``loomstat.operators.tables``, ``sampling``,
  ``features``, ``models``; ``loomstat.plans.classification``).
* Service monitoring: scrape logs and landed samples turned into health
  series, sustained-condition alerts, rollups and reports, in batch and on
  streams (``loomstat.operators.metrics``, ``scrapes``;
  ``loomstat.streaming``).
* Image jobs over tables of fetched photos: validation, decoding, face
  boxes, annotation and HTML publishing (``loomstat.operators.images``,
  ``requests``; ``loomstat.plans.faces``).

Every job is a function of DataFrames or of ``(spark, tables_dir)``; the
heavy lifting is Spark SQL, with small per-row Python helpers only for
image codecs and the stateful alert stream.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
