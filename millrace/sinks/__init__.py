"""Output sinks: record files, versioned outputs for idempotent reruns, and upsert tables."""
