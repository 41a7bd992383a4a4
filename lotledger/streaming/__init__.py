"""Streaming queries that keep stored tables up to date.

Each ``maintain_*`` function returns a writer that is ready to start: set a trigger, or pass it to
``runner.run_available_now``. Checkpoints are kept in the store, so a restarted query resumes where
it stopped. Writes are idempotent, so replaying a micro-batch after a failure is safe.

No watermarks are used: contracts can be published years late and must still be counted.
"""
