"""Structured Streaming jobs over arriving trip and rating files.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` with idempotent steps (keyed "latest/greatest wins" merges and
per-batch partitions replaced on replay), so a query stopped at any point and
restarted from its checkpoint ends with the same tables: nothing lost, nothing
applied twice.
"""
