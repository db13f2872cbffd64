"""fraudlens: Spark jobs for finding suspicious mobile-money payments.

The library is a set of ``DataFrame -> DataFrame`` functions grouped by role:

* ``fraudlens.sources``    loading and validating transaction tables and scoring-folder files
* ``fraudlens.functions``  column expressions (log amounts, hour of day, party kinds, flags)
* ``fraudlens.operators``  per-sender history, destination history, profiling, sampling, metrics
* ``fraudlens.model``      feature encoding, boosted-tree and random-forest training, tuning, scoring
* ``fraudlens.streaming``  the folder-watching scoring job on Structured Streaming
* ``fraudlens.plans``      ready-made jobs that read a folder of tables and return result frames
"""

__version__ = "0.1.0"
