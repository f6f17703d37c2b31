"""Byte-level byte-pair encoding (BPE) with a given vocabulary: encode, decode and count tokens."""
