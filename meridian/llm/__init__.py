"""Jobs that turn raw web text into training data for language models.

Every job takes and returns DataFrames.  Nothing else in the library imports
this subpackage.
"""
