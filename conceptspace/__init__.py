"""Latent semantic analysis on Spark.

Reads wiki category exports (or any table of documents), normalizes the text
to lemmas, weights it with TF-IDF, factorizes the document-term matrix with a
truncated SVD and answers importance, similarity and search questions in the
resulting concept space.  Every operator takes and returns Spark DataFrames;
nothing whose size grows with the number of documents is collected.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
