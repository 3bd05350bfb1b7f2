"""Preparing text corpora for training language models.

Every module holds one operator that takes and returns DataFrames:

* ``chat``               conversations to training text with a loss mask
* ``bpe``                byte-level BPE encoding and decoding
* ``merkle``             document fingerprints that locate edits
* ``url_rules``          URL verdicts from mined token rules
* ``main_text``          main text of web pages
* ``personal_data``      spans of personal data, and their redaction
* ``similar_documents``  near duplicates by shared word shingles
* ``quality``            text statistics and outlier rejection
* ``repeated_passages``  removal of passages seen earlier in the corpus
* ``mixture``            a corpus mixed to weights per source
* ``vector_clusters``    exact k-means over embeddings
* ``phrases``            phrases whose words stand together more often than by chance
* ``token_files``        token ids as files of equal-length sequences

Each also has a function that applies it to the tables of a folder. Nothing outside this
package imports it.
"""
