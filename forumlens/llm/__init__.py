"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to the stored ``documents``, ``benchmark``, ``labels`` and ``embeddings``
tables.

* ``simhash``         -- near-duplicate documents by fingerprint distance
* ``packing``         -- token sequences filled from length patterns
* ``decontamination`` -- benchmark passages inside training documents
* ``pii``             -- personal data, disguised forms included
* ``secrets``         -- credentials and random-looking tokens
* ``language``        -- language by compressed size
* ``embedding_links`` -- near-duplicate vectors
* ``quality``         -- document quality from attention over passages
* ``licenses``        -- licence notices inside documents
* ``sharding``        -- balanced shards of indivisible groups
* ``alignment``       -- tokens of two tokenizers that stand for the same text
* ``conversations``   -- repair of missing, repeated, cut or mislabelled turns
* ``language_model``  -- likelihood of texts under a word-pair model of the corpus
"""
