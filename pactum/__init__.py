"""pactum: Spark jobs for contract corpora.

Loads nested question-answer corpora of contracts, labels and splits them,
builds TF-IDF features and a logistic-regression contract-type classifier,
prepares and judges clause extraction, and chunks, indexes and searches
contract text to answer questions with cited sources. Every operator is a
function from DataFrames to DataFrames; jobs in :mod:`pactum.plans` read
the stored tables and compose them.
"""

__version__ = "0.1.0"
