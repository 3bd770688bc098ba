"""Operators that turn raw text and vectors into training data.

Each module holds one operator with a general interface (DataFrames and parameters) and the thin
job ``(spark, data_dir)`` that applies it to a whole table:

- ``sharding``: near-equal shards from sampled splitters.
- ``hilbert``: approximate nearest neighbours along several Hilbert curves.
- ``mixing``: sources mixed to target weights.
- ``pages``: main text of web pages.
- ``simhash``: near-duplicate documents by SimHash distance.
- ``topk``: exact nearest rows by pivot bounds.
- ``surrogates``: personal data replaced by keyed surrogates.
- ``packing``: documents packed into fixed-length token sequences.
- ``toxicity``: toxicity scores from the nearest labelled examples.
- ``language``: language of a text, family first.
- ``manifest``: one digest for a dataset, and a proof for each row.
- ``phrases``: fixed phrases from word indexes of all shards.
- ``licenses``: licence notices by set similarity with known wording.
"""
