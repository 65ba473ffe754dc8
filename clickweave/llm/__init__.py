"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over whole tables, and the ready-made query
``(spark, root) -> DataFrame`` that applies it to the tables under ``root``:

- ``quality``: rule results of each document as a bit mask, and policies over it
- ``simhash``: near-duplicate documents by fingerprints of few differing bits
- ``repeats``: removal of long passages that occur more than once
- ``secrets``: a ledger of scanned text versions and the secrets in them
- ``toxicity``: a string-kernel classifier of toxic documents
- ``mixing``: how often to repeat each document to meet source targets
- ``packing``: documents packed into sequences of a fixed token count
- ``sharding``: balanced, stable placement of documents on shards
- ``chat``: conversations as token sequences with a loss mask
- ``vectors``: exact nearest vectors through a quantised scan
- ``runs``: periodic runs of words, and texts without their repetitions
- ``windows``: documents packed on the fly into sequences without padding
- ``whitening``: embeddings turned into uncorrelated components
"""
