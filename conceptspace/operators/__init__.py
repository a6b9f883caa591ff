"""DataFrame-in, DataFrame-out operators of the concept engine.

corpus      latest revision per page, corpus assembly, export checks, text profile
numbering   dense 0..N-1 numbering in a total order without a single-partition window
normalize   clauses, tokens, stop words, lexicon tagging and lemmatizing
weighting   term counts, vocabularies, TF-IDF, sparse rows, hashed counts, co-occurrence, PPMI
factorize   TSQR and randomized truncated SVD of sparse rows; projection onto factors
ranking     importance by vector norm or largest coordinate, per-concept tops, reconstructed weights
similarity  the block-pair cosine engine: top pairs, neighbours, search, matrices, histograms, LSH
search      folding keyword queries into concept space and ranking documents
"""
