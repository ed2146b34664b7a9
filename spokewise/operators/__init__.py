"""Algorithms for any graph stored as a vertex table (``id``) and an edge table (``src``, ``dst``)."""
