"""Training-data operators for large text corpora.

Each module holds one operator over a ``documents`` table (doc_id, text, lang,
source, n_chars); :mod:`promolens.llm.jobs` applies them to the tables of a data
folder. Nothing outside this subpackage depends on it.
"""
