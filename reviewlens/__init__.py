"""reviewlens: Spark-native detection of abuse in product reviews.

The package is a library of ``DataFrame -> DataFrame`` operators grouped by
kind of work:

* ``sources``   - readers, decoders and writers for landed files and messages
* ``functions`` - Column-level helpers (text, time, lexicon expressions)
* ``operators`` - detectors, aggregations, joins, scoring and table merges
* ``plans``     - ready-made jobs that read the review tables and run operators
* ``streaming`` - Structured Streaming versions of the ingestion and detectors
"""

__version__ = "0.1.0"
