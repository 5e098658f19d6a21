"""Operators that prepare text and web data for training language models.

Each module holds one operator; ``ledgerline.llm.jobs`` runs them over a
folder of tables.
"""
