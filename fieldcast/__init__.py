"""fieldcast: farm weather, irrigation and crop-photo analytics on Spark.

The library turns raw weather feeds and archive payloads into model-ready daily
tables per site, fits and compares irrigation regressions, searches feature
subsets with cross-validation, scores what-if scenarios, and prepares labelled
crop-photo datasets for a binary classifier. Every job is a DataFrame plan:

* ``fieldcast.sources``   - table readers, payload parsing, files, fetchers
* ``fieldcast.functions`` - column expressions (rounding, hashing, text, images)
* ``fieldcast.operators`` - reusable DataFrame -> DataFrame steps and models
* ``fieldcast.plans``     - end-to-end jobs built from the operators
* ``fieldcast.streaming`` - incremental and streaming maintenance of tables
* ``fieldcast.jobs``      - one function per job taking (spark, tables_dir)
"""

__version__ = "0.1.0"
