"""Storage layer: shared scratch space, replaceable outputs and incrementally updated tables.

This package never deletes data written by earlier runs. Superseded output is retained until the
underlying storage's retention policy expires it.
"""
