"""Preparing text corpora for language-model training.

Each module is one operator on DataFrames of documents or pages:

* ``quality_rules``   threshold table over text statistics, one projection
* ``simhash``         near-duplicate groups of SimHash fingerprints
* ``decontaminate``   benchmark passages found by greedy string tiling
* ``pii``             personal data, also when it is written in disguise
* ``packing``         documents packed into training sequences
* ``token_counts``    token counts from a table of frequent words
* ``token_store``     binary token ids with a keyed index
* ``ngram_lm``        n-gram scores from a log-frequency Bloom filter
* ``warc``            web archives as a Spark data source
* ``url_filters``     URL rules and host reputation
* ``licenses``        license notices found by set similarity
* ``alignment``       tokens of two tokenizers matched and counted
* ``periodic_runs``   stretches that repeat the same words

``reports`` applies them to a folder of tables.
"""
