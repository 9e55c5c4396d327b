"""Order-dependent operations that remain exact and parallel under heavy key skew.

A window partitioned only by symbol processes a hot symbol's entire history in one task. These
operators split each key's rows into blocks and propagate only small summaries between blocks.
"""
