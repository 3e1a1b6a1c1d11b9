"""Corpus operators: preparing large document collections for model training.

Each module holds one operator that takes and returns DataFrames, and the
``(spark, folder)`` query that applies it to the tables of a folder:

* ``language``      - language identification with byte context trees
* ``near_copies``   - near-duplicate groups from bottom-k sketches
* ``passages``      - passages repeated across documents
* ``benchmark``     - benchmark questions found in documents
* ``packing``       - packing token sequences into fixed-length rows
* ``sharding``      - shards of equal bytes from exact histograms
* ``urls``          - URL filtering by host rules and a weighted vocabulary
* ``chat``          - chat templates for differently shaped records
* ``lines``         - line-frequency quality rules
* ``archives``      - web archives with repeated payloads stored once
* ``personal``      - personal data in known formats and trusted contexts
* ``variants``      - spelling variants one letter apart
* ``whitening``     - embeddings along their principal components
"""
