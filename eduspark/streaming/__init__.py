"""Structured Streaming jobs: audit alerts, container log parsing and log
alerts, and attendance upserts and de-duplication.

Each job reads its source as a stream with a checkpoint and writes through
``foreachBatch`` sinks that are idempotent per batch, so a restart replays
from the checkpoint without duplicating output. Window logic is written
once as a DataFrame function and also serves batch runs over whole tables."""
