"""Text corpus preprocessing for language model training.

Filtering (``quality``, ``language``), deduplication (``simhash``, ``embeddings``, ``fingerprints``),
token processing (``token_counts``, ``token_store``, ``packing``), ``mixing``, ``sharding``,
web archives (``warc``), embedding ``whitening`` and source auditing (``divergence``).
Nothing else in the library depends on this package.
"""
