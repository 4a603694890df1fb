"""cinemetric: rating analytics and additive rating models on Spark.

The package reads rating logs and a film catalogue, cleans and enriches
them, draws a repeatable stratified holdout, profiles the training data and
fits, tunes and compares additive models of the form

    rating ~ mean + film effect + user effect + genres effect
                  + release-year effect + week effect

All work is expressed with the DataFrame API so that Catalyst plans it and
executors share it; only small, bounded tables ever reach the Python driver.

Layout:
    sources/    readers for the stored tables, text deliveries and zip archives
    functions/  column expressions (parsing, dates, clamping, errors)
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      the jobs that answer concrete questions over a data folder
    streaming/  Structured Streaming ingest of the delivery feed
"""

__all__ = ["workspace"]
