"""Preparation of text for language-model training.

Each module holds one operator over DataFrames of documents or web pages, and below it the job
that applies it to the stored tables:

- ``packing``      fixed-length token sequences with little padding
- ``bpe``          byte-level BPE encoding and decoding
- ``neardup``      near-duplicate groups by a chosen-path set similarity join
- ``simhash``      near-duplicate groups by fingerprints that differ in few bits
- ``repetitions``  stretches of a text that repeat themselves
- ``phrases``      phrases whose words belong together
- ``hosts``        quality rules with verdicts per host
- ``warc``         web archives in ZIP packages
- ``substrings``   repeated passages, found with FM-indexes
- ``quality``      quality scores by regularised quadratic discriminant analysis
- ``secrets``      credentials, by patterns and by learned formats
- ``fingerprints`` paragraph sketches whose difference can be read back
- ``extraction``   the main text of web pages by minimum cut
"""
