"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Text is always read whole; a NULL text counts as empty.
ASCII white space means space, tab, line feed, vertical tab, form feed and carriage return, and
lower-casing touches A-Z only, so results do not depend on a locale or a Unicode version.
"""
