"""Text corpus preprocessing for language model training.

Operators take a DataFrame with the columns ``doc_id`` (an integer) and ``text``, and read no other
column unless documented. Each operator has its own module:

==========================  ==================================================================
``quality``                 Hashed n-gram logistic regression, trained with FTRL
``toxicity``                Calibrated boosted trees over lexicon and style features
``near_duplicates``         MinHash LSH, odd sketches and exact verification on shingle sets
``embedding_duplicates``    Multiprobe cross-polytope LSH and exact cosine verification
``passages``                Duplicate passage detection using content-defined chunking
``fingerprints``            Threshold-scaled sketches for resemblance and containment
``token_counts``            Token counts, cached by content hash
``mixing``                  Golden-ratio scheduling of equal-size blocks from weighted sources
``packing``                 Best-fit decreasing packing into fixed-capacity sequences
``shards``                  Fixed-stride token files in a keyed training order
==========================  ==================================================================

``jobs`` applies these operators to a directory of tables.
"""
