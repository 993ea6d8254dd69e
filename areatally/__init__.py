"""Spark-native analytics over published incident counts.

The package turns raw count files (already decoded into rows of text cells), a
published trend sheet, hotspot polygon layers and landed download files into
long monthly fact tables, yearly rollups, league tables, drill-downs, polygon
summaries and a data catalogue. Every operator is a function from DataFrames to
a DataFrame, so it composes with ``DataFrame.transform`` and runs unchanged on
a laptop or a cluster.

Subpackages:

* ``sources``   readers and writers: raw tables, count files, trend sheet,
                hotspot shapes, archives, GeoJSON, manifests.
* ``functions`` column expressions: header and cell parsing, labels, formats.
* ``operators`` rollups, leagues, drill-downs, releases, spatial, catalogue.
* ``plans``     end-to-end jobs: the dashboard build, its resume, and one
                runnable job per named query.
* ``streaming`` Structured Streaming ingest of count lines.
"""

__version__ = "0.1.0"
