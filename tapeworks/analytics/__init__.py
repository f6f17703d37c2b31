"""DataFrame transformations for bar and trade reports, and for feed and storage audits.

Functions that take ``trades`` accept the raw archive and filter it to usable rows. Symbols are
matched exactly, trades are not deduplicated, and trades are ordered by ``made_at``, then ``seq``.

Windows partitioned only by symbol are limited to data already aggregated to one row per period, so
the time range bounds the partition size. Trade-level ordering goes through ``tapeworks.skew``.
"""
