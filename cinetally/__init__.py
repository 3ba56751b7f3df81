"""cinetally: movie popularity and rating reports on Apache Spark.

The package turns a movie catalog and a review log into two reports:

* the popularity report, every reviewed movie with its number of reviews,
  least reviewed first;
* the top-rated report, the movies with more than 10 reviews and an average
  rating above 4.0, lowest average first.

Every step (text ingest, per-movie aggregation, title lookup, filtering,
sorting and text export) is a DataFrame-to-DataFrame function built from
Spark's own column expressions, so Catalyst plans the whole report and the
same code runs on a laptop or on a cluster.

Layout:

* ``cinetally.functions``  column expressions (field splitting, number
  parsing, average formatting);
* ``cinetally.sources``    readers and writers (text lines with per-file
  header skip, typed tables, report text files);
* ``cinetally.operators``  per-movie aggregates, the title join, filters
  and sorts;
* ``cinetally.plans``      end-to-end reports, two-stage text jobs,
  line validation and the incremental totals store;
* ``cinetally.streaming``  the reports kept current over a review stream.
"""

__version__ = "0.1.0"
