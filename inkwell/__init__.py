"""inkwell: a Spark-native warehouse and sentiment pipeline for news-archive search results.

The package turns landed article-search pages (raw JSON bodies) into a keyed,
quality-checked snowflake schema, labels and splits a headline corpus with a
sentiment lexicon, trains and applies an MLlib headline classifier, merges the
scores back into the fact table and reports sentiment by state, desk, person
and year. Every step is a DataFrame plan; nothing is pulled whole to the driver.

Layout:
  sources    readers and writers: landed pages, seeds, score exports, text store
  functions  Column -> Column helpers (ids, dates, names, page numbers, text)
  operators  DataFrame -> DataFrame building blocks (keys, matching, quality, model)
  plans      the jobs: ingest, sentiment training, reports, end-to-end refresh
  streaming  Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
