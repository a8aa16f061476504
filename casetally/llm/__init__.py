"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Document operators take a DataFrame with a ``text`` column and, if they compare documents, an integer ``doc_id``.
They return every input row with their output columns added, overwriting any input columns of the same name.
"""
