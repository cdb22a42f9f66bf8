"""Skew handling for images with too many boxes for a single task.

A typical image has about a dozen boxes, which are cheapest to compare by collecting them into one
row. The number of boxes per image is unbounded, though: a camera that reuses an ID can accumulate
millions. These algorithms produce the same results for such images by distributing each one across
many tasks, without enumerating all pairs of boxes.
"""
