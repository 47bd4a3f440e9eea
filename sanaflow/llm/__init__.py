"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and the job that applies
it to the ``documents`` table of a data folder:

* ``fingerprints``: anchor-chain signatures and their likeness
* ``toxicity``: class-conditional language models
* ``exact_dedup``: a persistent digest index
* ``bpe``: byte-pair encoding and decoding by dynamic programming
* ``repeats``: removal of repeated passages found by recompression
* ``token_counts``: token totals from distinct pre-tokens
* ``packing``: conflict-constrained best-fit packing
* ``similarity``: near-duplicate join by MinHash banding
* ``personal_data``: validated spans of personal data
* ``quality``: a boosted-tree classifier over document statistics
* ``decontamination``: removal of benchmark passages
* ``vector_codes``: embeddings as short codes from fitted codebooks
* ``manifest``: a Merkle tree that shows which documents have changed
"""
