"""Structured Streaming forms of the stage and warehouse loads.

Each stream runs the batch operators inside ``foreachBatch``.  A micro-batch
is identified by its epoch id; its outputs are written under a version named
after the epoch and published in one commit, and a replayed epoch whose
commit exists is skipped, so restarts after a failure never stage or load a
row twice.  The streaming checkpoint holds the source progress; the table
store holds all state (stage log, held rows, dimension versions, pending
facts).
"""
