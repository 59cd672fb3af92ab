"""Structured Streaming jobs over the event and order feeds.

Micro-batches are handled in foreachBatch with batch-id keyed outputs: every
batch writes its own folder, and a replayed batch (after a failure between
writing and committing the offset) rewrites the same folder with the same
rows, so restarts neither lose nor repeat rows. Progress lives in the
checkpoint folder, which must be on shared storage.
"""
