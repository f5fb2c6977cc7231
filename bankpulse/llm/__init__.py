"""Preparation of text corpora for training language models.

Quality scoring, near-duplicate joins, benchmark decontamination, repeated
passage removal, personal-data redaction, URL filtering, sharding and token
output. Nothing outside this package imports it.
"""
