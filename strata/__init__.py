"""strata: batch and streaming analytics over semi-structured records and text, on Spark.

The library is a set of plain functions from DataFrames to DataFrames, grouped as

* ``strata.sources``   readers and writers for JSON lines, text, TSV, CSV, Parquet and stored
                       API response pages, plus parameterised SQL over named views;
* ``strata.functions`` column expressions: tokenizers, emoji stripping, JSON helpers, HTML parsing;
* ``strata.operators`` reusable relational building blocks: latest-record selection, pair
                       counting, histograms, global positions, sampling, sketches, graph
                       iterations and versioned upserts;
* ``strata.plans``     the domain analyses (movies, text, n-grams, businesses, reviews, plays,
                       comments, crowd labels, web pages, text classifiers);
* ``strata.streaming`` incremental versions of some analyses on Structured Streaming.
"""

__version__ = "0.1.0"
