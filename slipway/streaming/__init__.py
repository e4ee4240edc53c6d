"""Structured Streaming versions of the loads and monitors.

Each job reads a raw table as a file stream, keeps its per-key state in Spark's
checkpointed state store, and upserts every micro-batch's changed keys into a stored
table (``slipway.sources.store``) inside ``foreachBatch``. A batch is committed together
with its batch id, so a restarted query that replays a batch changes nothing, and the
final table does not depend on where micro-batch boundaries fall.
"""
