"""Job tests with hand-computed expected results, covering boundaries, ties, nulls and midnight."""
