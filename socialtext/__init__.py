"""Cross-platform social text analytics on Spark.

The library compares what people say on a forum (threads of submissions and
comments) and on a short-post platform: it ingests landed records, keeps the
current version of re-crawled rows, cleans and tokenises text, fits TF-IDF per
community, finds similar post/comment pairs, ranks keywords, counts words,
summarises scores, trains paragraph vectors, clusters document vectors and lays
them out in two or three dimensions.

Layout:

* ``sources``   -- declared-schema readers for the raw tables and text files,
                   and the writers that emit the same formats.
* ``functions`` -- column expressions (text cleaning, tokenising, vectors).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- end-to-end jobs taking ``(spark, root)``, with command-line
                   entry points that write their results.
* ``streaming`` -- incremental ingest jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
