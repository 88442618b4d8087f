"""Export: send events to an HTTP receiver as batched JSON with idempotency keys."""
