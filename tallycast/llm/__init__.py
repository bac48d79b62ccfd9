"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Operators select their input columns by name, usually ``doc_id`` and ``text``. Other columns never
affect the result, and are overwritten if their name collides with an output column.
Each text is processed by a single task, so task memory scales with the longest text rather than
the corpus size. Nothing else in the library depends on this package.
"""
