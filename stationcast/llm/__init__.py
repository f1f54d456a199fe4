"""Text preprocessing for language-model training: filtering, deduplication, decontamination, packing and token files.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Those that add columns overwrite any
of the same name and preserve the rest. Empty input produces an empty result with the usual schema.

Operators that process each text independently need no shuffle and return one row per input row, regardless of its id.
Those that compare or order documents first deduplicate their input with ``tables.deduplicate_by_key``.

Texts are never truncated. Their length is limited only by task memory, at tens of bytes of memory per byte of text.

Embedding operators instead take an integer ``vec_id`` column and a numeric array column, ``embedding``.
"""
