"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

Generators produce overlapping candidate spans (``candidates``). Boosted trees (``boosting``) score
each span on its format and context (``features``), and calibrated thresholds select the final spans
(``detector``). Spans that pass a strict rule are always selected. Each text is processed within its
own row, so no shuffle is needed.
"""
