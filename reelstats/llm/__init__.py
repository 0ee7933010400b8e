"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a folder, and ``corpus_pipeline`` at the repository top
chains them. Models are trained here, tokenizers are read from files.
"""
