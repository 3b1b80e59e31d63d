"""Preparation of language-model training text.

One module per step: language identification, near-duplicate and repeated
passage detection, benchmark decontamination, secret scanning, quality
scoring, tokenisation, conversation building and sharding.  ``queries`` holds
the jobs that apply each step to a folder of source tables.
"""
