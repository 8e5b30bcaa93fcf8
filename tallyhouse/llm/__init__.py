"""Operators that prepare text corpora for language-model training.

=================== =======================================================================
``licences``        finds licence notices and licence texts inside documents
``top_k``           exact nearest vectors by inner product
``byte_bpe``        byte-level BPE encoding and decoding
``simhash``         groups of documents with near-equal SimHash fingerprints
``exact_dedup``     groups of documents with equal text
``line_dedup``      removes lines that repeat an earlier line
``mixing``          repeats and orders documents so that sources meet target weights
``quality``         keeps documents that read like a set of good ones
``hmm``             scores texts with a hidden Markov language model
``language``        predicts the language of a text
``manifest``        fixes a dataset by one digest, with a proof for every row
``fill_in_middle``  reorders texts so that a model learns to fill gaps
``sharding``        deals documents to shards of nearly equal size
``queries``         the operators applied to the tables of one folder
=================== =======================================================================

Tables may have any further columns, but names that begin with two underscores are reserved.
"""
