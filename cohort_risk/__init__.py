"""Recurrence-risk modelling on Spark.

Builds, evaluates and applies a binary risk model over a clinical registry:
cleaning and encoding of registry rows, cluster-distance features, class-weighted
boosted trees with repeated stratified cross-validation, isotonic calibration,
threshold selection for a target sensitivity, tree attributions, and scoring of
uploaded files with field alerts, risk bands and follow-up plans.

Sub-packages:

* ``sources``   reading registry tables, uploaded text files and model bundles
* ``operators`` fitted and stateless DataFrame operators (encoding, clustering,
                splits, trees, boosting, calibration, correlation)
* ``functions`` column-level metrics and decision rules
* ``plans``     whole jobs over a folder of tables, one function per report or job
* ``streaming`` Structured Streaming versions of ingestion, scoring and early stopping
"""

__version__ = "0.1.0"
