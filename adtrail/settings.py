"""Defaults shared by the batch and streaming jobs.

All times are epoch milliseconds held in long columns.
"""

# How long an unmatched click waits for its impression, counted from the
# click's own event time (5 minutes).
CLICK_TTL_MS = 300_000

# Trigger interval of the streaming jobs (3 seconds).
MICRO_BATCH_MS = 3_000

# Width of the arrival-time slices the as-of attribution works in.  A request
# id that carries a large share of all events is split into these slices so
# that no single task holds the whole key; a small request id normally sits
# in one slice.
ASOF_SLICE_MS = 10_000

# Largest value an unsigned 64-bit wire time may have and still fit a signed
# long column.
MAX_LONG = 9_223_372_036_854_775_807
