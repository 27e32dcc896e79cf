"""Operators for preparing language-model training text.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions
and a ``*_job(spark, root)`` function that applies it to a table under ``root``:

* ``warc``            web archives: one gzip member per record, written and read back
* ``passages``        long passages that repeat across documents
* ``personal_data``   e-mail addresses, numbers and identifiers learned from context
* ``simhash``         near-duplicate documents by fingerprint distance
* ``quality``         threshold rules on length, symbols, repetition and lines
* ``leaks``           benchmark questions inside documents, also re-parameterised ones
* ``packing``         documents packed into as few sequences as possible
* ``quotes``          quoted replies linked back into conversations
* ``urls``            address rules with a token index
* ``token_counts``    token counts of whole texts
* ``repair``          the cheapest edits that put conversations in order
* ``pieces``          SentencePiece ids of texts, and texts of ids
* ``resampling``      documents drawn by their likeness to a target collection

Nothing outside this package imports it.
"""
