"""Structured Streaming versions of the manifest, pending-transfer, log-audit
and mirror jobs, restartable from their checkpoints."""
