"""Structured Streaming jobs that incrementally update warehouse tables.

Reports can arrive days late and corrections weeks late, and all of them must be included. These
jobs therefore set no watermark, which would drop late data. Each micro-batch is logged by event
time, and only the affected time slots, trains or days are recomputed. All writes are idempotent,
so results do not depend on batch boundaries, arrival order or restarts.

Each job returns its running ``StreamingQuery``. By default it processes the available data and
stops. Pass an interval such as ``trigger_interval="5 seconds"`` to keep it running.
"""
