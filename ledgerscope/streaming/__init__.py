"""Structured Streaming jobs: incremental versions of batch jobs whose final tables equal the batch
results, with checkpointed progress so that a restart neither loses nor double counts rows."""
