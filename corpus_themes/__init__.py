"""Topic mining over report corpora, written as Spark DataFrame jobs.

The library scores documents against an ontology (topic -> terms) by summed
TF-IDF weight, discovers latent topics with LDA, extracts visible text from
HTML pages and writes ranked text reports.  Every step is a function over
DataFrames so that Catalyst can prune, push down and pipeline the work.
"""

__version__ = "0.1.0"
