"""sanaflow: a Spark-native health-survey risk workflow.

The package takes a raw survey export through validation, cleaning, feature
derivation, a point-in-time feature store, classifier training and batch or
streaming scoring. Every step is a DataFrame transformation that Spark plans
and distributes; nothing is gathered on the driver except small fitted
parameters (medians, fences, vocabularies, thresholds).

Subpackages:

* ``sources``   -- table readers and writers (Parquet, CSV, model registry)
* ``functions`` -- reusable column expressions (NaN handling, bands, rounding)
* ``operators`` -- column-parameterised DataFrame operators
* ``plans``     -- the jobs built from the operators over the named tables
* ``streaming`` -- Structured Streaming versions of the stateful jobs
"""

__version__ = "0.1.0"
