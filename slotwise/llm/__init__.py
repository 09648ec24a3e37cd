"""Prepare a text corpus for training language models.

Nothing else in slotwise depends on this package. Its operators share these conventions:

* Documents have an integer ``doc_id`` and a ``text``. Both may contain nulls and duplicates;
  every input row gets a result. Null text is treated as an empty string.
* Other columns are passed through. A result column overwrites an input column of the same name.
* A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return.
* An operator may read its input more than once, so the input must be deterministic.
"""
