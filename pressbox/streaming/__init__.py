"""Streaming jobs that incrementally update stored tables.

Corrections to old games arrive years late, so no job uses a watermark. Late rows are never
dropped, and results do not depend on micro-batch boundaries or arrival order.
"""
